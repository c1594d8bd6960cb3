"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tallystar.llm.token_files import read_tokens
from tests.llm.corpus import replace_random_words, generate_words
from tests.tables import values, write_parquet

ITEMS_SCHEMA = StructType().add("item_id", "long").add("text", "string")
EXPECTED_REPEAT_COUNTS = {doc_id: 2 - doc_id % 2 for doc_id in range(12)}


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    benchmark_item = generate_words(99, 20)
    texts = {doc_id: generate_words(doc_id, 100) for doc_id in range(12)}
    texts |= {
        20: ["12", "34"],
        21: replace_random_words(texts[0], 0, 1),
        22: generate_words(22, 80) + benchmark_item,
    }
    rows = [
        (doc_id, " ".join(words), "en", "ab"[doc_id % 2], 0)
        for doc_id, words in texts.items()
    ]
    ddl = "doc_id long, text string, lang string, source string, n_chars long"
    write_parquet(tmp_path / "documents.parquet", StructType.fromDDL(ddl), rows)
    write_parquet(
        tmp_path / "benchmark.parquet", ITEMS_SCHEMA, [(1, " ".join(benchmark_item))]
    )
    return str(tmp_path)


def stopped(*_arguments):
    raise InterruptedError


def test_token_files_reflect_every_stage(spark, corpus):
    ids, starts, sizes, _ = zip(*sorted(values(corpus_pipeline.run(spark, corpus))))
    assert Counter(ids) == EXPECTED_REPEAT_COUNTS
    assert starts == (0, *accumulate(sizes[:-1]))


def test_resumed_run_skips_completed_work(spark, corpus, tmp_path, monkeypatch):
    output_dir = tmp_path / "run"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("tallystar.llm.jobs.read_tokens", stopped)
        corpus_pipeline.run(spark, corpus, str(output_dir))
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in output_dir.rglob("part-*")
    }
    (output_dir / "token_ids").mkdir()
    (output_dir / "token_ids" / "part-0.parquet").write_bytes(
        b"half a file, made up for the test"
    )

    result = corpus_pipeline.run(spark, corpus, str(output_dir))
    assert Counter(row.doc_id for row in result.collect()) == EXPECTED_REPEAT_COUNTS
    assert {path: path.stat().st_mtime_ns for path in mtimes_before} == mtimes_before
    assert read_tokens(spark, str(output_dir / "tokens")).count() == sum(
        EXPECTED_REPEAT_COUNTS.values()
    )


def test_resume_fails_when_inputs_have_changed(spark, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", stopped)])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus, str(tmp_path / "run"))
    write_parquet(tmp_path / "benchmark.parquet", ITEMS_SCHEMA, [(2, "another item")])
    with pytest.raises(FileExistsError, match="other input files"):
        corpus_pipeline.run(spark, corpus, str(tmp_path / "run"))
