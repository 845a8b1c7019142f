"""Joins and aggregations by key that tolerate data skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    expr,
    max_by,
    row_number,
    struct,
)

from cardsieve.functions.scores import holds

# With a few narrow columns, this many rows produce a broadcast hash table of tens of megabytes.
BROADCAST_ROWS = 500_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join of ``df`` to ``lookup_df``, which must have at most one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly
    from a shuffle, which is not the case when ``lookup_df`` was just aggregated by the join key. The null-safe
    condition forces a separate shuffle for it. That also gives Spark its actual size, so Spark
    broadcasts it if it is small and splits the skewed partitions otherwise.
    """
    key_aliases = {name: f"_fact_{name}" for name in key}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def lookup_join_small_batch(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Variant of ``lookup_join`` for a cached batch and a lookup table that may be much larger.

    Counts the batch's distinct keys and broadcasts them if there are few, so ``lookup_df`` is only scanned for matches.
    """
    batch_keys = df.select(*key).distinct()
    return lookup_join(
        df,
        lookup_join(
            lookup_df,
            broadcast_if_small(batch_keys, batch_keys.count()),
            key,
            "left_semi",
        ),
        key,
    )


def bloom_prefilter(df: DataFrame, members: DataFrame, id_column: str) -> DataFrame:
    """Prefilter ``df`` before an exact join, keeping all rows whose id is in ``members`` plus some false positives.

    Each member sets one bit in a bounded-size bitmap, which is broadcast so that ``df`` is not shuffled.
    The false positive rate grows with the number of members.
    """
    id_hash = f"xxhash64(bigint({id_column}))"
    word_index = f"pmod({id_hash} >> 6, {BROADCAST_ROWS})"
    bit_mask = f"shiftleft(1L, int({id_hash} & 63))"
    bitmap = members.groupBy(expr(word_index).alias("_word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    return df.join(
        broadcast(bitmap),
        expr(f"_word = {word_index} AND (_bits & {bit_mask}) <> 0"),
        "left_semi",
    )


def add_membership_flags(
    df: DataFrame, key: Sequence[str], **members: DataFrame
) -> DataFrame:
    """Add a boolean column per named table indicating whether it contains the row's key. Null keys never match.

    The tables are aggregated together to one row per key, so ``df`` is joined once and its rows are never duplicated.
    """
    return lookup_join(df, _aggregate_membership_flags(key, members), key).withColumns(
        {flag: holds(flag) for flag in members}
    )


def add_membership_flags_unique(
    df: DataFrame, key: Sequence[str], **members: DataFrame
) -> DataFrame:
    """Variant of ``add_membership_flags`` for unique keys. There is no skew, so both sides keep their partitioning."""
    return df.join(
        _aggregate_membership_flags(key, members), list(key), "left"
    ).withColumns({flag: holds(flag) for flag in members})


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow ``df`` if ``max_rows``, a known upper bound on its row count, is within ``BROADCAST_ROWS``."""
    return broadcast(df) if max_rows <= BROADCAST_ROWS else df


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Duplicates are partially aggregated before the shuffle."""
    return (
        df.groupBy(*key)
        .agg(max_by(struct(*df.columns), order_by).alias("_last"))
        .select("_last.*")
    )


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in column ``rank``.

    For limits of up to 1,000 rows, Spark applies the limit in each task before the shuffle, so a hot key
    shuffles at most ``count`` rows per task.
    """
    ranked = df.withColumn(
        rank, row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked.filter(col(rank) <= count)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the scan and keeps NaN."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def _aggregate_membership_flags(
    key: Sequence[str], members: Mapping[str, DataFrame]
) -> DataFrame:
    flagged_keys = union_by_name(
        filter_not_null(table, *key).selectExpr(*key, f"true AS {flag}")
        for flag, table in members.items()
    )
    return flagged_keys.groupBy(*key).agg(
        *(bool_or(flag).alias(flag) for flag in members)
    )
