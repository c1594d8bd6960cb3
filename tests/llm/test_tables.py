"""Test the tie-breaking rule that operators use to deduplicate by ID, on synthetic rows."""

import pytest

from tallystar.llm.tables import deduplicate_by_id
from tallystar.operators import joins
from tests.comparison import assert_same_rows

TABLE_SCHEMA = "text string, doc_id long, `count` int, `a.b` string"


@pytest.mark.parametrize("broadcast_rows", [0, joins.BROADCAST_ROWS])
def test_deduplicate_keeps_max_row_per_id(spread_spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    unique_rows = [("only", 1, 0, "x"), (None, 2, None, None)]
    max_rows = [("z", 3, 1, "x"), ("same", 4, 2, "y"), (None, 5, None, None)]
    duplicates = [
        ("a", 3, 9, "z"),
        (None, 3, 9, "z"),
        ("same", 4, 1, "y"),
        (None, 5, None, None),
    ]
    rows = [*duplicates * 50, *unique_rows, *max_rows, ("nameless", None, 0, "x")]
    docs = spread_spark.createDataFrame(rows, TABLE_SCHEMA)

    deduplicated = deduplicate_by_id(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.collect(), unique_rows + max_rows)
