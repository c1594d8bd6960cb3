"""The three standard summary tables of the order fact.

Every measure decomposes into additive parts; for example, a mean is a sum and a count. The same
definition therefore serves the full refresh, which aggregates all rows, and the incremental jobs,
which add new rows to stored totals and subtract retracted ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.money import (
    TOTAL_TYPE,
    divide_half_even,
    to_fixed_point,
    from_cents,
    overflows_fixed_point,
    safe_divide,
    total,
)
from tallystar.workspace import materialize

LINE_COUNT_COLUMN = "lines"
_SUMMARY_INDEX_COLUMN = "summary_no"


@dataclass(frozen=True)
class Measure:
    """A summary column, defined by additive parts of ``source`` and a function to finalize them."""

    name: str
    source: str
    parts: dict[str, Callable[[str], Column]]
    finish: Callable[..., Column]


def _non_null_indicator(source: str) -> Column:
    return F.col(source).isNotNull().cast("bigint")


def _count(name: str, source: str) -> Measure:
    return Measure(
        name, source, {f"{source}_count": _non_null_indicator}, lambda count: count
    )


def _sum(name: str, source: str) -> Measure:
    """Define an integer sum. On bigint overflow, the job fails with an error naming the measure."""

    def finalize(sum_col: Column) -> Column:
        message = F.concat(F.lit(f"{name} is too large: "), sum_col)
        return F.coalesce(sum_col.try_cast("bigint"), F.raise_error(message))

    parts = {f"{source}_sum": lambda value: F.col(value).cast(TOTAL_TYPE)}
    return Measure(name, source, parts, finalize)


def _decimal_parts(source: str, places: int) -> dict[str, Callable[[str], Column]]:
    """Define a fixed-point part, plus an unscaled part for values that overflow it."""
    return {
        f"{source}_sum": lambda value: to_fixed_point(value, 10**places).cast(
            TOTAL_TYPE
        ),
        f"{source}_oversized": lambda value: overflows_fixed_point(value, 10**places),
    }


def _money_measure(name: str, source: str) -> Measure:
    parts = _decimal_parts(source, places=2)
    return Measure(
        name, source, parts, lambda cents, overflow: from_cents(cents) + overflow
    )


def _mean_measure(name: str, source: str, places: int) -> Measure:
    """Define the exact mean of values at ``places`` decimal places, rounded to two."""
    parts = _decimal_parts(source, places) | {f"{source}_count": _non_null_indicator}

    def finalize(sum_col: Column, overflow: Column, count: Column) -> Column:
        return from_cents(
            divide_half_even(sum_col, count * 10 ** (places - 2))
        ) + safe_divide(overflow, count)

    return Measure(name, source, parts, finalize)


TOTAL_ORDERS = _count("total_orders", "order_id")
UNITS_SOLD = _sum("units_sold", "quantity")
TOTAL_REVENUE = _money_measure("total_revenue", "revenue")
TOTAL_PROFIT = _money_measure("total_profit", "gross_profit")
AVG_DISCOUNT = _mean_measure("avg_discount", "discount", places=6)
AVG_MARGIN = _mean_measure("avg_margin", "profit_margin_pct", places=2)


@dataclass(frozen=True)
class SummarySpec:
    """Fact table measures grouped by ``keys``. Rows with a null in any key are excluded."""

    name: str
    keys: tuple[str, ...]
    measures: tuple[Measure, ...]

    @property
    def part_names(self) -> list[str]:
        """The additive columns of :meth:`line_parts` and :meth:`add_up`."""
        return [
            LINE_COUNT_COLUMN,
            *(part for measure in self.measures for part in measure.parts),
        ]

    def within(self, columns: Sequence[str]) -> SummarySpec:
        """Return a copy with ``columns`` prepended to the grouping keys."""
        return replace(self, keys=(*columns, *self.keys))

    def line_parts(self, fact: DataFrame, *extra_columns: Column | str) -> DataFrame:
        """Project each fact row to ``extra_columns``, its grouping keys and its additive parts."""
        parts = [
            build_part(measure.source).alias(part)
            for measure in self.measures
            for part, build_part in measure.parts.items()
        ]
        return fact.select(
            *extra_columns,
            *self.keys,
            F.lit(1).cast("bigint").alias(LINE_COUNT_COLUMN),
            *parts,
        )

    def add_up(self, parts_df: DataFrame) -> DataFrame:
        """Sum the additive parts per group. The result can be re-aggregated with further parts."""
        sums = [total(part).alias(part) for part in self.part_names]
        return parts_df.where(all_not_null(*self.keys)).groupBy(*self.keys).agg(*sums)

    def finish(self, totals: DataFrame) -> DataFrame:
        """Compute the final measure values from the summed parts."""
        measure_columns = [
            measure.finish(*map(F.col, measure.parts)).alias(measure.name)
            for measure in self.measures
        ]
        return totals.select(*self.keys, *measure_columns)

    def of(self, fact: DataFrame) -> DataFrame:
        """Compute this summary over an entire fact table."""
        return self.finish(self.add_up(self.line_parts(fact)))


BY_REGION = SummarySpec(
    "summary_by_region",
    ("region", "order_year", "order_quarter"),
    (TOTAL_ORDERS, TOTAL_REVENUE, TOTAL_PROFIT, AVG_DISCOUNT),
)
BY_PRODUCT = SummarySpec(
    "summary_by_product",
    ("product_name", "category"),
    (UNITS_SOLD, TOTAL_REVENUE, TOTAL_PROFIT, AVG_MARGIN),
)
BY_REP = SummarySpec(
    "summary_by_rep",
    ("sales_rep", "region"),
    (TOTAL_ORDERS, TOTAL_REVENUE, TOTAL_PROFIT),
)
SUMMARIES = {summary.name: summary for summary in (BY_REGION, BY_PRODUCT, BY_REP)}


def build_summaries(
    fact: DataFrame, within: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Return all three summaries by name. Materialize ``fact``, or its joins run three times."""
    return {
        name: summary.within(within).of(fact) for name, summary in SUMMARIES.items()
    }


def _assign_shared_columns(
    names: Sequence[str], dtypes: Mapping[str, str], prefix: str
) -> dict[str, str]:
    """Map each name to a generic column that other summaries can reuse for the same data type."""
    column_types = [dtypes[name] for name in names]
    distinct_types = sorted(set(dtypes.values()))
    return {
        name: f"{prefix}_{distinct_types.index(dtype)}_{column_types[:index].count(dtype)}"
        for index, (name, dtype) in enumerate(zip(names, column_types))
    }


class SinglePassSummaries:
    """Compute all three summaries in a single scan of the fact table.

    Each summary uses its own measures unless ``measures`` overrides them for all summaries.

    Each task shuffles one partial sum per product it reads, so map-side aggregation becomes less
    effective as product cardinality grows. To keep shuffle rows narrow, each holds only its own
    summary's keys and parts, in columns shared across summaries.
    """

    def __init__(self, fact: DataFrame, measures: tuple[Measure, ...] | None = None):
        self._summaries = [
            summary if measures is None else replace(summary, measures=measures)
            for summary in SUMMARIES.values()
        ]
        grouping_sets = [summary.keys for summary in self._summaries]
        all_measures = {
            measure.name: measure
            for summary in self._summaries
            for measure in summary.measures
        }
        finest_grain = SummarySpec(
            "finest",
            tuple(sorted(set().union(*grouping_sets))),
            tuple(all_measures.values()),
        )
        parts_df = finest_grain.line_parts(fact)
        dtypes = dict(parts_df.dtypes)
        key_maps = [
            _assign_shared_columns(summary.keys, dtypes, "key")
            for summary in self._summaries
        ]
        part_maps = [
            _assign_shared_columns(summary.part_names, dtypes, "part")
            for summary in self._summaries
        ]
        self._columns = [
            key_map | part_map for key_map, part_map in zip(key_maps, part_maps)
        ]
        key_columns = sorted(
            {shared for key_map in key_maps for shared in key_map.values()}
        )
        part_columns = sorted(
            {shared for part_map in part_maps for shared in part_map.values()}
        )

        def build_summary_struct(index: int) -> Column:
            columns = {
                shared: F.col(name) for name, shared in self._columns[index].items()
            }
            fields = [
                columns.get(name, F.lit(None)).alias(name)
                for name in key_columns + part_columns
            ]
            return F.struct(F.lit(index).alias(_SUMMARY_INDEX_COLUMN), *fields).alias(
                f"share_{index}"
            )

        structs_df = parts_df.select(
            *map(build_summary_struct, range(len(self._summaries)))
        )
        self._groups = materialize(
            structs_df.unpivot([], structs_df.columns, "label", "share")
            .select("share.*")
            .groupBy(_SUMMARY_INDEX_COLUMN, *key_columns)
            .agg(*[total(part).alias(part) for part in part_columns])
        )

    def _totals(self, index: int) -> DataFrame:
        """Return one summary's totals under their original column names, including null keys."""
        columns = [
            F.col(shared).alias(name) for name, shared in self._columns[index].items()
        ]
        return self._groups.where(F.col(_SUMMARY_INDEX_COLUMN) == index).select(
            *columns
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the summary tables by name."""
        return {
            summary.name: summary.finish(
                self._totals(index).where(all_not_null(*summary.keys))
            )
            for index, summary in enumerate(self._summaries)
        }

    def line_count(self) -> int:
        """Return the fact row count. With null keys included, any summary counts each row once."""
        return self._totals(0).agg(total(LINE_COUNT_COLUMN)).first()[0]
