"""Best-fit packing of documents into training sequences, planned from a histogram of lengths.

Pieces of equal length are interchangeable, so best-fit decreasing runs on their counts (Krell et al.,
"Efficient sequence packing without cross-contamination", 2021). The size of the plan depends on the sequence
length, not on the corpus size. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from cardsieve.llm.batches import (
    to_little_endian_bytes,
    map_batches,
    slice_batches,
    select_id_and_text,
)
from cardsieve.llm.frames import with_unique_id
from cardsieve.llm.tokenizing import TextEncoder
from cardsieve.operators.keyed import broadcast_if_small
from cardsieve.operators.ordered import Ordering, RunningAggregate
from cardsieve.sources.tables import create_literal_df

SEQUENCE_LENGTH = 2048
ID_BYTES = 4
PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


class SlotRange(NamedTuple):
    """Slots for the pieces of one length with ``first_rank <= rank < end_rank``.

    The pieces fill consecutive sequences, with ``per_sequence`` adjacent pieces in each starting at ``first_offset``.
    """

    slot_length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split only the documents that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length``, ``ids``
    (unsigned 32-bit little-endian integers) and their checksum ``ids_crc32``. Only a document's first piece can be
    shorter than ``capacity``. A null or empty text yields one piece containing only ``end_id``. Each row is treated
    as a separate document, even if its id is duplicated or null. Other columns are ignored.
    """
    encoder = TextEncoder(documents.sparkSession, tokenizer_path, end_id)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_little_endian_bytes(encoder(batch["text"])),
                }
            )

    return (
        map_batches(
            select_id_and_text(documents), encode_batches, "doc_id bigint, ids binary"
        )
        .selectExpr("*", f"length(ids) DIV {ID_BYTES} AS total")
        .selectExpr(
            "*",
            f"posexplode(sequence((total - 1) % {capacity} + 1, total, {capacity}L)) AS (piece, end)",
        )
        .selectExpr(
            "*",
            f"greatest(end - {capacity}, 0) AS start",
            f"least(end, {capacity}) AS length",
        )
        .withColumn(
            "ids",
            expr(
                f"substring(ids, int(start * {ID_BYTES} + 1), int(length * {ID_BYTES}))"
            ),
        )
        .withColumn("ids_crc32", crc32("ids"))
        .select(*PIECE_COLUMNS, "ids")
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece from ``split_into_pieces`` a zero-based ``sequence_id`` and an ``offset`` in that sequence.

    A sequence holds at most ``capacity`` tokens, without gaps. Pieces of equal length are ranked by id, so the
    result does not depend on the partitioning; very common lengths are ranked in slices to handle skew. Empty input
    returns no rows. Drop ``ids`` first if only the layout is needed; otherwise that column is shuffled once.
    """
    payload_cols = ["ids"] if "ids" in pieces.columns else []
    with_row_id = with_unique_id(pieces.select(*PIECE_COLUMNS, *payload_cols), "row")
    metadata = with_row_id.drop(*payload_cols)

    # Count out-of-range lengths as 0, so at most capacity + 1 rows are collected to the driver.
    length_key = when(col("length").between(1, capacity), col("length")).otherwise(0)
    plan = plan_slots(dict(metadata.groupBy(length_key).count().collect()), capacity)
    slots = create_literal_df(
        pieces.sparkSession, dict.fromkeys(SlotRange._fields, "bigint"), plan
    )

    by_length = Ordering.balanced(
        metadata, ["doc_id", "piece", "ids_crc32", "row"], per="length"
    )
    ranked = by_length.accumulate(metadata, rank=RunningAggregate("sum", lit(1)))
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    assigned = ranked.join(
        broadcast_if_small(slots, len(plan)), join_condition
    ).selectExpr(
        "row",
        *PIECE_COLUMNS,
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    return (
        assigned.join(with_row_id.select("row", *payload_cols), "row")
        if payload_cols
        else assigned
    ).drop("row")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``pack`` output to one row per sequence: binary ``ids``, and per-piece ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing bin packing on ``histogram[length]`` pieces of each length.

    Sequences with the same layout so far are tracked as one run of consecutive ids. Each length adds at most
    two such runs, so neither time nor memory depends on the counts.
    """
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must hold between 1 and {capacity} tokens")
    runs_by_free_space: list[list[range]] = [[] for _ in range(capacity)] + [
        [range(sum(histogram.values()))]
    ]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        assigned, free_space = 0, length
        while assigned < count:
            while not runs_by_free_space[free_space]:
                free_space += 1
            # The best-fit sequence remains the best fit as long as it has space for another piece.
            per_sequence = min(free_space // length, count - assigned)
            run = runs_by_free_space[free_space].pop()
            filled = run[: (count - assigned) // per_sequence]
            num_pieces = len(filled) * per_sequence
            plan.append(
                SlotRange(
                    length,
                    assigned,
                    assigned + num_pieces,
                    run[0],
                    per_sequence,
                    capacity - free_space,
                )
            )
            assigned += num_pieces
            runs_by_free_space[free_space - per_sequence * length].append(filled)
            if remaining := run[len(filled) :]:
                runs_by_free_space[free_space].append(remaining)
    return plan
