"""Test spaced-seed matching against brute-force alignment, using a synthetic benchmark."""

from itertools import combinations

import pytest

from tallystar.llm.decontamination import (
    OverlapConfig,
    find_overlaps,
    flag_contamination,
)
from tallystar.llm.jobs import benchmark_leaks
from tallystar.llm.tables import read_corpus_table
from tests.llm.brute_force import is_contaminated
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    assign_doc_ids,
    generate_words,
)
from tests.tables import create_dataframe, values

BENCHMARK_SCHEMA = "item_id long, text string"


def test_matching_tolerates_any_two_substitutions_but_not_three(spread_spark):
    window = generate_words(0, 13)
    long = generate_words(1, 40)
    short = generate_words(2, 8)
    tiny = generate_words(3, 6)
    texts = [
        [
            "before",
            *("other" if pos in positions else word for pos, word in enumerate(window)),
        ]
        for count in (2, 3)
        for positions in combinations(range(13), count)
    ]
    texts += [long[25:] + ["after"], ["before"] + long[:13], long[:12], long[12:24]]
    texts += [replace_random_words(long, n, n) for n in range(5, 25)] + [
        short,
        replace_random_words(short, 0, 1),
        tiny,
    ]
    texts = assign_doc_ids(
        [*map(" ".join, texts), "!\n".join(long).upper(), *EDGE_CASE_TEXTS]
    )
    items = [*map(" ".join, (window, long, long, short, tiny)), None, ""]
    benchmark = create_dataframe(
        spread_spark, BENCHMARK_SCHEMA, zip([1, None, None, 1, 2, 3, 4], items)
    )
    flagged = flag_contamination(documents(spread_spark, texts), benchmark)
    expected = {
        doc_id: sum(is_contaminated(text, item) for item in set(items))
        for doc_id, text in texts.items()
    }
    assert dict(values(flagged, "doc_id", "n_items")) == expected
    assert 78 + 4 < sum(expected.values()) < 78 + 24


def test_locates_overlaps_in_long_text(spark):
    item = generate_words(0, 30)
    text = " ".join(generate_words(1, 70_000) + item + generate_words(2, 5) + item)
    benchmark = create_dataframe(spark, BENCHMARK_SCHEMA, [(9, " ".join(item))])
    overlaps = find_overlaps(documents(spark, {5: text}), benchmark)
    assert sorted(values(overlaps)) == [(5, 9, 70_000, 30), (5, 9, 70_035, 30)]


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="masks miss"):
        OverlapConfig(masks=("111111",))


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def read_normalized_texts(table: str) -> dict[int, str]:
        rows = values(read_corpus_table(spark, sample_dir, table))
        return {row_id: " ".join(text.split()) for row_id, text, *_ in rows}

    items = read_normalized_texts("benchmark").values()
    texts = read_normalized_texts("documents")
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert (
        dict(values(benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"))
        == expected
    )
    assert any(expected.values())
