"""String helpers. Case conversion is ASCII-only so locale rules cannot merge distinct values."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions.columns import ColumnOrName


def ascii_upper(text: ColumnOrName) -> Column:
    """Convert ASCII letters to uppercase."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def ascii_lower(text: ColumnOrName) -> Column:
    """Convert ASCII letters to lowercase."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of true conditions in order, or an empty string if none."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
