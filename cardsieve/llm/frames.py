"""DataFrame utilities shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

from cardsieve.operators.keyed import broadcast_if_small, lookup_join
from cardsieve.session import materialize, get_scratch_root


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint directory.

    Prefer this for rows with full document text: with ``spark.cleaner.referenceTracking.cleanCheckpoints``, Spark
    deletes a checkpoint once it is no longer referenced, whereas ``materialize`` keeps data until the application ends.
    """
    sc = df.sparkSession.sparkContext
    scratch_root = get_scratch_root(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root)
    return df.checkpoint()


def with_unique_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique, uniformly distributed id column. The result is materialized so retries cannot change the ids."""
    # Hashing a single 64-bit integer is a bijection, so the ids cannot collide.
    return materialize(
        df.withColumn(id_col, xxhash64(monotonically_increasing_id())),
        compression="zstd",
    )


def join_by_size(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must be materialized, narrow and unique on ``join_keys``.

    The lookup table is counted first. A small one is broadcast to avoid shuffling ``df``; a large one uses
    a shuffle join, in which Spark splits skewed keys.
    """
    return lookup_join(
        df, broadcast_if_small(lookup_df, lookup_df.count()), join_keys, how
    )
