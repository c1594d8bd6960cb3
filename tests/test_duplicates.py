"""Test near-duplicate name detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

from tallystar.quality.duplicates import find_similar_name_pairs
from tallystar.sources.schemas import CUSTOMERS
from tests.comparison import assert_same_rows
from tests.tables import customer, create_dataframe, values


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def test_finds_all_pairs_within_edit_distance_one(spark):
    rng = random.Random(2)
    names = {
        f"C{n:03}": "".join(rng.choices("aé😀", k=rng.randint(4, 7)))
        for n in range(200)
    }
    rows = [
        customer(customer_id=key, customer_name=name) for key, name in names.items()
    ]
    expected = [
        (a, b, distance)
        for a, b in combinations([key for key in names if len(names[key]) >= 5], 2)
        if (distance := edit_distance(names[a], names[b])) <= 1
    ]
    assert_same_rows(
        values(find_similar_name_pairs(create_dataframe(spark, CUSTOMERS, rows * 2))),
        expected,
    )


def test_compares_long_names_without_truncation(spark):
    prefix = "".join(random.Random(4).choices("abcdef", k=20_000))
    suffixes = {"A": "xx", "B": "xy", "C": "zzz"}
    rows = [
        customer(customer_id=key, customer_name=prefix + suffix)
        for key, suffix in suffixes.items()
    ]
    assert values(
        find_similar_name_pairs(create_dataframe(spark, CUSTOMERS, rows))
    ) == [("A", "B", 1)]
