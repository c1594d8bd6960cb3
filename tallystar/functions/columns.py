"""Helpers for column references and predicates."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Return a Column, quoting names because source headers may contain dots or backticks."""
    if isinstance(value, str):
        return F.col("`" + value.replace("`", "``") + "`")
    return value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions)


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(column(name).isNotNull() for name in names)
