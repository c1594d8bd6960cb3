"""Test every job and stage with empty tables, nulls, duplicates and column name conflicts.

All rows are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pytest
from pyspark.sql.types import StructType

from corpus_pipeline import STAGES
from tallystar.llm import jobs
from tallystar.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_words
from tests.tables import write_parquet

LONG = " ".join(generate_words(0, 60_000))
LEAK = " ".join(generate_words(1, 20))
EMPTY_SHA256 = sha256(b"").hexdigest()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "size count score start length spans kept row id words label place found _slice a.b"
)

TABLES = {
    "documents": (
        "doc_id long, text string, lang string, source string, n_chars long",
        [
            (1, LONG, "en", "web", None),
            (2, LONG, None, "web", 5),
            *[(3, LEAK, "en", None, 0)] * 2,
            (4, None, "en", "web", None),
            (5, "", None, None, 0),
            (6, "aa", "en", None, 2),
            (6, "zz top", "en", None, 6),
            (None, "nameless", "en", "web", 8),
            (None, None, None, None, None),
        ],
    ),
    "labels": (
        "doc_id long, quality int, toxic int",
        [(1, 1, 0), (3, 1, 0), (3, 1, 0), (None, 1, 0), (2, None, None)],
    ),
    "benchmark": (
        "item_id long, text string",
        [(None, LEAK), (None, LEAK), (1, None), (1, "")],
    ),
    "pages": (
        "page_id long, url string, html string",
        [(1,), (2, "", ""), (2, "", ""), (None,)],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [
            (1, [1, 0]),
            (1, [1, 0]),
            (2, [2]),
            (3, None),
            (3, [0, 1]),
            (4, []),
            (None, [1, 0]),
        ],
    ),
}

# Output columns to check for each job and stage, and their expected rows.
ROW_IDS = [1, 2, 3, 3, 4, 5, 6, 6, None, None]
HAS_WORDS = [True] * 4 + [False] * 2 + [True] * 3 + [False]
EXPECTED = {
    jobs.language_id: (
        "doc_id lang_pred",
        zip(ROW_IDS, ["en" if has_words else "und" for has_words in HAS_WORDS]),
    ),
    jobs.token_ids: ("doc_id n_tokens>1", zip(ROW_IDS[:8], HAS_WORDS)),
    jobs.source_mix: ("doc_id size", enumerate([60_000, 60_000, 20, 0, 0, 2], 1)),
    jobs.substring_dedup: (
        f"doc_id n_removed kept_sha256='{EMPTY_SHA256}'",
        [(n, 60_000 * (n == 2), n in (2, 4, 5)) for n in range(1, 7)],
    ),
    jobs.quality_scores: (
        "doc_id expected_grade",
        [(doc_id, 2.0) for doc_id in ROW_IDS],
    ),
    jobs.minhash_dedup: ("doc_id component_id", enumerate([1, 1, 3, 4, 5, 6], 1)),
    jobs.suffix_dedup: ("doc_id n_removed", enumerate([len(LONG)] * 2 + [0] * 4, 1)),
    jobs.benchmark_leaks: ("doc_id n_items", enumerate([0, 0, 1, 0, 0, 0], 1)),
    jobs.page_archive: ("page_id refers_to", [(1, None), (2, 1), (2, 1), (None, 1)]),
    jobs.embedding_dedup: (
        "vec_id n_links component_id",
        [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4)],
    ),
}
EXPECTED_IDS_BY_STAGE = {
    "language_id": [1, 2, 3, 3, 6, 6, None],
    "minhash_dedup": [1, 3, 4, 5, 6],
    "decontamination": [1, 2, 4, 5, 6],
    "token_ids": ROW_IDS[:8],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all cases in a thread pool, since a single case leaves most cores idle."""
    input_dirs = {
        scenario: tmp_path_factory.mktemp(scenario) for scenario in ("odd", "empty")
    }
    for name, (ddl, rows) in TABLES.items():
        extra_ddl = "".join(
            f", `{column}` string" for column in CONFLICTING_COLUMN_NAMES.split()
        )
        schema = StructType.fromDDL(ddl + extra_ddl)
        write_parquet(input_dirs["odd"] / f"{name}.parquet", schema, rows)
        write_parquet(input_dirs["empty"] / f"{name}.parquet", schema, [])

    def run_case(case, input_dir: str):
        if case in EXPECTED:
            return (
                case(spark, input_dir).selectExpr(*EXPECTED[case][0].split()).collect()
            )
        docs = read_corpus_table(spark, input_dir, "documents")
        return dict(STAGES)[case](spark, docs, input_dir).collect()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case, scenario): pool.submit(run_case, case, str(input_dir))
        for scenario, input_dir in input_dirs.items()
        for case in [*EXPECTED, *dict(STAGES)]
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows_for_edge_cases(results, job):
    assert_same_rows(results[job, "odd"].result(), EXPECTED[job][1])


@pytest.mark.parametrize("stage", EXPECTED_IDS_BY_STAGE)
def test_stage_retains_expected_rows(results, stage):
    rows = results[stage, "odd"].result()
    assert_same_rows([row[:1] for row in rows], zip(EXPECTED_IDS_BY_STAGE[stage]))
    assert stage == STAGES[-1][0] or tuple(rows[0].asDict()) == DOCUMENT_COLUMNS


def test_mix_upsamples_small_source_and_drops_empty_texts(results):
    rows = results["source_mix", "odd"].result()
    small_source_rows = [(3, LEAK, "en", None, 0), (6, "zz top", "en", None, 6)]
    assert_same_rows([row for row in rows if row.text != LONG], small_source_rows * 2)
    assert sum(row.text == LONG for row in rows) == 3


@pytest.mark.parametrize("case", [*EXPECTED, *dict(STAGES)])
def test_empty_tables_produce_no_rows(results, case):
    assert results[case, "empty"].result() == []
