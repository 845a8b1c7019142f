"""Skew-resistant running aggregates over ordered groups of any size.

A plain window function sends a whole group to one task, which fails for hot keys (a shared account or a
busy location) and for global rankings. An ``Ordering`` range-partitions such groups into slices of bounded
size. Each slice is aggregated independently, then merged with a small table of per-slice totals that
accounts for the rest of the group.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    from_json,
    get,
    greatest,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from cardsieve.operators.keyed import lookup_join

ROWS_PER_SLICE = 1_000_000
SLICES_PER_CORE = 8
MAX_SLICES = 1 << 16
SAMPLES_PER_SLICE = 16
AMOUNT_BAND = 1000

SLICE_COLUMN = "_slice"
_MICROSECOND_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be merged. For empty input, sum is 0 and min and max are null."""

    kind: Literal["sum", "min", "max"]
    value: Column

    def of(self, column: Column | str) -> Column:
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.kind](column)

    def merge(self, left: Column | str, right: Column | str) -> Column:
        if self.kind == "sum":
            return zeroifnull(left) + zeroifnull(right)
        return least(left, right) if self.kind == "min" else greatest(left, right)


@dataclass(frozen=True)
class RunningAggregate(MergeableAggregate):
    """An aggregate over the rows strictly before the current row, strictly after it, or in its whole group."""

    over: Literal["before", "after", "all"] = "before"

    def frame(
        self,
        group_by: Sequence[Column | str],
        order_by: Sequence[str],
        allow_ties: bool = False,
    ) -> WindowSpec:
        # A preceding frame over the reversed order runs in linear time; Spark's following frame is quadratic.
        window = Window.partitionBy(*group_by).orderBy(
            *map(desc if self.over == "after" else asc, order_by)
        )
        if self.over == "all":
            return window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        return (window.rangeBetween if allow_ties else window.rowsBetween)(
            Window.unboundedPreceding, -1
        )

    def complete(self, within_slice: str, across_slices: Column | str) -> Column:
        """Return the group-level result. For "all", ``across_slices`` already includes the row's own slice."""
        if self.over == "all":
            return self.merge(coalesce(across_slices, within_slice), lit(None))
        return self.merge(within_slice, across_slices)


@dataclass(frozen=True)
class Ordering:
    """An ascending sort order within groups, range-partitioned into slices. Null is a valid group key.

    ``slice_steps`` are applied to the slice number column in sequence, and the result is non-decreasing in
    sort order. ``is_cut`` identifies the rows of the few groups that are sliced; if None, all groups are.
    """

    group_by: Sequence[str]
    order_by: Sequence[str]
    slice_steps: Sequence[Column]
    is_cut: Column | None = None
    tied_rows_id: str | None = None

    @classmethod
    def by_amount(cls, group_by: Sequence[str] = ()) -> "Ordering":
        """Slice by amount band. Rows must be unique by group and amount, which caps a slice at 100,000 rows."""
        return cls(
            group_by, ["amount"], [expr(f"floor(double(amount) / {AMOUNT_BAND})")]
        )

    @classmethod
    def balanced(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        per: str | None = None,
        tied_rows_id: str | None = None,
    ) -> "Ordering":
        """Split the whole table, or the hot keys of the id column ``per``, into slices of about equal size.

        The sort columns must uniquely identify a row within its group. Alternatively, sort by a single integer
        column and pass ``tied_rows_id`` to distinguish tied rows; tied rows do not precede one another.

        Slice boundaries are computed eagerly, at the cost of two column-pruned scans of ``df``. A row's slice
        then depends only on its own values, so it is deterministic across task retries. Boundaries affect only
        load balancing: the ordering is also correct for any other DataFrame with these columns.
        """
        group_by = [per] if per else []
        key_schema = df.select(*group_by, *order_by).schema
        boundaries = _sample_slice_boundaries(
            df,
            key_schema.names,
            per,
            [tied_rows_id] if tied_rows_id else key_schema.names,
        )
        is_sliced = (
            _null_safe_isin(
                per, {json.loads(boundary).get(per) for boundary in boundaries}
            )
            if per
            else lit(True)
        )
        steps = (
            [when(is_sliced, 0), *_build_binary_search_steps(boundaries, key_schema)]
            if boundaries
            else []
        )
        return cls(group_by, order_by, steps, is_sliced, tied_rows_id)

    def with_slices(self, df: DataFrame) -> DataFrame:
        for step in self.slice_steps:
            df = df.withColumn(SLICE_COLUMN, step)
        return df

    @property
    def piece(self) -> list[Column | str]:
        """The window partition key, for use after ``with_slices``."""
        if not self.slice_steps:
            return list(self.group_by)
        # Rows in an odd slice are all tied and excluded from each other's frames, so they need not be co-located.
        salt = (
            [expr(f"CASE WHEN {SLICE_COLUMN} % 2 = 1 THEN {self.tied_rows_id} END")]
            if self.tied_rows_id
            else []
        )
        return [*self.group_by, SLICE_COLUMN, *salt]

    def accumulate(self, df: DataFrame, **totals: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate. ``df`` is shuffled once; sliced groups are scanned twice."""
        sliced = self.with_slices(df)
        frame_args = (self.piece, self.order_by, self.tied_rows_id is not None)
        partials = sliced.withColumns(
            {
                name: agg.of(agg.value).over(agg.frame(*frame_args))
                for name, agg in totals.items()
            }
        )
        if not self.slice_steps:
            return partials.withColumns(
                {name: agg.complete(name, lit(None)) for name, agg in totals.items()}
            )
        merged_cols = [
            agg.complete(name, f"_carried_{name}").alias(name)
            for name, agg in totals.items()
        ]
        return lookup_join(
            partials, self._carried(sliced, totals), [*self.group_by, SLICE_COLUMN]
        ).select(*df.columns, *merged_cols)

    def _carried(self, df: DataFrame, totals: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the running aggregates across whole slices, with one row per group and slice."""
        sliced = df if self.is_cut is None else df.filter(self.is_cut)
        slice_aggs = [agg.of(agg.value).alias(name) for name, agg in totals.items()]
        # These windows process one pre-aggregated row per slice, never the input rows.
        running_aggs = [
            agg.of(name)
            .over(agg.frame(self.group_by, [SLICE_COLUMN]))
            .alias(f"_carried_{name}")
            for name, agg in totals.items()
        ]
        across_slices = (
            sliced.groupBy(*self.group_by, SLICE_COLUMN)
            .agg(*slice_aggs)
            .select(*self.group_by, SLICE_COLUMN, *running_aggs)
        )
        # Safe to broadcast: every slice is on a boundary or on either side of one, so there are at most 3 * MAX_SLICES.
        return across_slices if self.is_cut is None else broadcast(across_slices)


def _null_safe_isin(column: str, values: set) -> Column:
    return coalesce(col(column).isin(sorted(values - {None})), lit(False)) | (
        isnull(column) & (None in values)
    )


def _sample_slice_boundaries(
    df: DataFrame, key_cols: Sequence[str], per: str | None, id_cols: Sequence[str]
) -> list[str]:
    """Return up to MAX_SLICES sorted, evenly spaced boundary keys as JSON. Groups smaller than a slice get none."""
    row_count = df.count()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_slices = min(
        max(math.ceil(row_count / ROWS_PER_SLICE), SLICES_PER_CORE * num_cores),
        MAX_SLICES,
    )
    sample_fraction = num_slices * SAMPLES_PER_SLICE / max(row_count, 1)

    is_boundary = "(at + 1) % stride = 0" + (
        f" AND get(keys, at + 1 - stride).{per} <=> key.{per}" if per else ""
    )
    boundaries = (
        df.filter(
            f"xxhash64({', '.join(id_cols)}) / pow(2, 64) + 0.5 <= {sample_fraction}"
        )
        .agg(sort_array(collect_list(struct(*key_cols))).alias("keys"))
        .selectExpr("keys", f"int(ceil(size(keys) / {num_slices})) AS stride")
        .selectExpr(f"explode(filter(keys, (key, at) -> {is_boundary})) AS cut")
        .select(to_json("cut", _MICROSECOND_JSON_OPTIONS))
    )
    return list(dict.fromkeys(boundary for (boundary,) in boundaries.collect()))


def _build_binary_search_steps(
    boundaries: Sequence[str], key_schema: StructType
) -> list[Column]:
    """Build a binary search that runs in generated code, where each step adds one bit to the slice number.

    Each step embeds only the boundaries it may compare against. Keys between boundaries map to an even
    slice, and keys equal to a boundary map to an odd one.
    """
    key = struct(*key_schema.names)
    shifted_slice = expr(f"2 * {SLICE_COLUMN}")

    def get_boundary(candidates: Sequence[str]) -> Column:
        return get(
            from_json(
                lit(f"[{','.join(candidates)}]"),
                ArrayType(key_schema),
                _MICROSECOND_JSON_OPTIONS,
            ),
            SLICE_COLUMN,
        )

    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    comparisons = [
        *(
            key > get_boundary(boundaries[stride - 1 :: 2 * stride])
            for stride in strides
        ),
        key >= get_boundary(boundaries),
    ]
    return [
        shifted_slice + when(condition, 1).otherwise(0) for condition in comparisons
    ]
