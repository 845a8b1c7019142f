"""Format conversations with typed content parts as training text with a loss mask.

A turn is rendered as ``<|im_start|>role\\ncontent<|im_end|>\\n``. Its content is the concatenation of its parts: text
is escaped, and an image, audio clip or document becomes a placeholder such as ``<|image|>``. The output also includes
a reference to each attachment and the number of tokens its placeholder will expand to.

Every control token starts with ``<|``. Escaping inserts a backslash after each ``<`` that is followed by a pipe, a
backslash or the end of the part. This prevents control token injection, even across adjacent parts, and is reversed
by removing the backslash after each ``<``. Only built-in DataFrame functions are used.
"""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
    xxhash64,
    zip_with,
)

from cardsieve.llm.text import null_to_empty
from cardsieve.operators.ordered import Ordering, RunningAggregate

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
SEGMENT_CHARS = 1 << 17

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
ATTACHMENT_TYPES = ("image", "audio", "document")


class PartVisitor(ABC):
    """Build an expression that dispatches on a content part's type. Null or unknown types are treated as text."""

    def visit(self, part: Column) -> Column:
        return (
            when(part.type == "image", self.image(part))
            .when(part.type == "audio", self.audio(part))
            .when(part.type == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


class PartRenderer(PartVisitor):
    """Render a content part as escaped text or an attachment placeholder."""

    def text(self, part: Column) -> Column:
        return escape(part.text)

    def image(self, part: Column) -> Column:
        return lit("<|image|>")

    def audio(self, part: Column) -> Column:
        return lit("<|audio|>")

    def document(self, part: Column) -> Column:
        return lit("<|document|>")


@dataclass(frozen=True)
class TokenCosts(PartVisitor):
    """Compute the number of tokens a placeholder expands to. Missing or invalid sizes fall back to the minimum."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return lit(0)

    def image(self, part: Column) -> Column:
        return _ceil_size_or_one(part.width / self.patch_pixels) * _ceil_size_or_one(
            part.height / self.patch_pixels
        )

    def audio(self, part: Column) -> Column:
        return _ceil_size_or_one(part.seconds * self.tokens_per_second)

    def document(self, part: Column) -> Column:
        return _ceil_size_or_one(part.pages) * self.tokens_per_page


DEFAULT_TOKEN_COSTS = TokenCosts()


def escape(text: Column) -> Column:
    return regexp_replace(null_to_empty(text), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def as_text_parts(turns_df: DataFrame) -> DataFrame:
    """Convert each turn's plain ``text`` column to a ``parts`` array with a single text part."""
    part = struct(lit("text"), col("text"), *[lit(None)] * 5).cast(PART_SCHEMA)
    return turns_df.select("conv_id", "turn", "role", array(part).alias("parts"))


def format_conversations(
    turns_df: DataFrame,
    token_costs: TokenCosts = DEFAULT_TOKEN_COSTS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_SCHEMA``) as training text.

    Returns one row per segment. Long conversations are split at turn boundaries: a segment contains the turns that
    start in the same range of ``segment_chars`` code points. The output columns are ``conv_id``, ``start`` (the
    segment's offset in the conversation, in code points), ``text``, ``loss_spans`` (``start`` and ``length`` in
    ``text`` of each assistant text part), ``attachments`` (``number`` within the conversation, ``type``, ``uri``,
    ``start`` of the placeholder and ``n_tokens``) and ``attachment_tokens`` (the sum of ``n_tokens``).

    A null text, role or parts array is treated as empty. Null turn numbers sort first, ties are broken by role and
    content, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input produces empty output.
    """
    rendered_df = _render_turns(turns_df, token_costs)
    ordering = Ordering.balanced(
        rendered_df, ["turn", "opening", "content_hash"], per="conv_id"
    )
    with_offsets_df = ordering.accumulate(
        rendered_df,
        start=RunningAggregate("sum", length("text")),
        first_number=RunningAggregate("sum", F.size("attachments")),
    )
    turn = struct("start", "first_number", "text", "loss_spans", "attachments")
    segments_df = with_offsets_df.groupBy(
        "conv_id", expr(f"start DIV {segment_chars}")
    ).agg(F.min("start").alias("start"), sort_array(collect_list(turn)).alias("turns"))

    def rebase_offset(turn: Column, item: Column) -> Column:
        return item.withField("start", item.start + turn.start - col("start"))

    def rebase_loss_spans(turn: Column) -> Column:
        return transform(turn.loss_spans, lambda span: rebase_offset(turn, span))

    def rebase_attachments(turn: Column) -> Column:
        return transform(
            turn.attachments,
            lambda item: rebase_offset(
                turn, item.withField("number", item.number + turn.first_number)
            ),
        )

    return segments_df.select(
        "conv_id",
        "start",
        array_join("turns.text", "").alias("text"),
        flatten(transform("turns", rebase_loss_spans)).alias("loss_spans"),
        flatten(transform("turns", rebase_attachments)).alias("attachments"),
    ).withColumn("attachment_tokens", _array_sum(col("attachments.n_tokens")))


def read_back(segments_df: DataFrame) -> DataFrame:
    """Parse formatted segments into their ``turns`` (``role``, ``text``) and the unescaped ``loss_text``."""
    turn_pattern = f"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"
    roles, texts = (
        regexp_extract_all("text", lit(turn_pattern), group) for group in (1, 2)
    )
    turns = zip_with(
        roles, texts, lambda role, text: struct(url_decode(role), unescape(text))
    )
    loss_texts = transform(
        "loss_spans", lambda span: substring("text", span.start + 1, span.length)
    )
    return segments_df.select(
        "conv_id",
        "start",
        length("text").alias("length"),
        turns.cast("array<struct<role: string, text: string>>").alias("turns"),
        unescape(array_join(loss_texts, "")).alias("loss_text"),
    )


def compute_conversation_digests(turns_df: DataFrame) -> DataFrame:
    """Format plain ``text`` turns, then compute per-conversation counts and digests from the formatted output alone.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated, and ``loss_sha256`` hashes the text
    selected by the loss mask. A digest needs its whole input at once, so unlike formatting, this check collects each
    conversation into a single row.
    """
    transcript = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    segment = struct(
        "start", array_join(transcript, "").alias("transcript"), "loss_text"
    )
    return (
        read_back(format_conversations(as_text_parts(turns_df)))
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(length("loss_text")).alias("loss_chars"),
            F.sum("length").alias("formatted_chars"),
            sort_array(collect_list(segment)).alias("segments"),
        )
        .select(
            "conv_id",
            "n_turns",
            sha2(array_join("segments.transcript", ""), 256).alias("turns_sha256"),
            "loss_chars",
            sha2(array_join("segments.loss_text", ""), 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def _render_turns(turns_df: DataFrame, token_costs: TokenCosts) -> DataFrame:
    """Render each turn's ``text``, with turn-relative ``loss_spans`` and ``attachments`` and tie-breaking sort keys."""
    parts = coalesce(col("parts").cast(f"array<{PART_SCHEMA}>"), array())

    def locate_part(part: Column, index: Column) -> Column:
        start = length("header") + _array_sum(F.slice("lengths", 1, index))
        return struct(
            coalesce(part.type.isin(*ATTACHMENT_TYPES), lit(False)).alias(
                "is_attachment"
            ),
            struct(start.alias("start"), col("lengths")[index].alias("length")).alias(
                "span"
            ),
            part.alias("part"),
        )

    def build_attachment(item: Column, index: Column) -> Column:
        return struct(
            index.alias("number"),
            item.part.type.alias("type"),
            item.part.uri.alias("uri"),
            item.span.start.alias("start"),
            token_costs.visit(item.part).alias("n_tokens"),
        )

    return (
        turns_df.select(
            "conv_id",
            "turn",
            col("role").eqNullSafe(TRAINED_ROLE).alias("is_trained"),
            concat(lit(TURN_START), url_encode(null_to_empty("role")), lit("\n")).alias(
                "header"
            ),
            parts.alias("parts"),
        )
        .withColumn(
            "pieces", transform("parts", lambda part: PartRenderer().visit(part))
        )
        .withColumn("lengths", transform("pieces", lambda piece: length(piece)))
        .withColumn("items", transform("parts", locate_part))
        .select(
            "conv_id",
            "turn",
            concat("header", array_join("pieces", ""), lit(TURN_END)).alias("text"),
            F.filter(
                "items", lambda item: col("is_trained") & ~item.is_attachment
            ).span.alias("loss_spans"),
            transform(
                F.filter("items", lambda item: item.is_attachment), build_attachment
            ).alias("attachments"),
        )
        .withColumns(
            {
                "opening": substring("text", 1, 100),
                "content_hash": xxhash64("text", "attachments"),
            }
        )
    )


def _ceil_size_or_one(size: Column) -> Column:
    return when(size.between(1, 1 << 31), ceil(size)).otherwise(1)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)
