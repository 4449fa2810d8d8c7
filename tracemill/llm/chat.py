"""Apply a chat template to messages with typed content parts, using only built-in Spark functions.

A turn is rendered as ``<|im_start|>role\\ncontent<|im_end|>\\n``. Its parts are flattened in order: text is inlined,
and an attachment becomes a placeholder such as ``<|image|>``, which the trainer later expands into its tokens. Every
control token starts with ``<|``. Pipes and backslashes in text and roles are backslash-escaped, so content cannot
inject a turn or a placeholder, even across two parts. ``unescape`` restores the original content.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.llm.corpus import bind_once

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
TURNS_PER_SEGMENT = 10_000

# Seeking to a character offset takes linear time, so spans are looked up in blocks of this length.
_BLOCK_CHARS = 512


class FlattenedPart(NamedTuple):
    """A content part's rendered text and expanded token count. ``tokens`` is null for plain text."""

    text: Column
    tokens: Column


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a content part by dispatching to ``visit_<type>``. Subclasses add such methods to support new types.

    An attachment with a missing or non-positive size expands to ``default_tokens``. So does a part of an
    unknown type, which uses the placeholder ``<|attachment|>``. A part with a null type is treated as text.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    default_tokens: int = 256

    def visit(self, part: Column) -> Column:
        """Flatten the part into a struct of ``text``, ``tokens``, ``type`` and ``uri``."""
        part_type = F.coalesce(part["type"], F.lit("text"))
        text, tokens = self.placeholder("attachment", F.lit(None))
        for type_name in (
            attr.removeprefix("visit_")
            for attr in dir(self)
            if attr.startswith("visit_")
        ):
            flattened = getattr(self, f"visit_{type_name}")(part)
            text = F.when(part_type == type_name, flattened.text).otherwise(text)
            tokens = F.when(part_type == type_name, flattened.tokens).otherwise(tokens)
        return F.struct(
            text.alias("text"),
            tokens.alias("tokens"),
            part_type.alias("type"),
            part["uri"].alias("uri"),
        )

    def visit_text(self, part: Column) -> FlattenedPart:
        return FlattenedPart(escape(F.coalesce(part["text"], F.lit(""))), F.lit(None))

    def visit_image(self, part: Column) -> FlattenedPart:
        patches_x, patches_y = (
            F.ceil(F.greatest(part[dim], F.lit(0)) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self.placeholder("image", patches_x * patches_y)

    def visit_audio(self, part: Column) -> FlattenedPart:
        return self.placeholder(
            "audio", F.ceil(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> FlattenedPart:
        return self.placeholder(
            "document", part["pages"].cast("long") * self.tokens_per_page
        )

    def placeholder(self, name: str, tokens: Column) -> FlattenedPart:
        count = tokens.try_cast("int")
        return FlattenedPart(
            F.lit(f"<|{name}|>"),
            F.when(count > 0, count).otherwise(self.default_tokens).cast("long"),
        )


def text_to_parts(text: Column) -> Column:
    """Wrap ``text`` in a ``parts`` array containing a single text part."""
    field_values = {"type": F.lit("text"), "text": text}
    fields = (
        field_values.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    )
    return F.array(F.struct(*fields))


def escape(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|")
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int | None = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format ``messages`` (``conv_id``, ``turn``, ``role`` and ``parts``, an array of ``PART_FIELDS`` structs).

    Each output row has ``conv_id``, ``segment``, ``n_turns``, the ``formatted`` text, and

    - ``loss_spans``: the ``start`` and ``length``, in characters, of each text part from ``trained_role``;
    - ``attachments``: the ``type``, ``uri``, ``start`` and expanded ``tokens`` of each placeholder, in order;
    - ``attachment_tokens``: the sum of those tokens.

    A typical conversation is a single row, segment 0. To keep rows small enough for one task, each further range of
    ``turns_per_segment`` turn numbers gets its own row. Concatenating the segments in order gives the full text.
    Pass None to disable segmentation.

    Null texts, parts and roles are treated as empty. Null turns sort first, ties are broken by role and content, and
    duplicate rows are kept as separate turns. Null ids form one conversation. Extra columns are ignored.
    """
    segment = (
        F.lit(0)
        if turns_per_segment is None
        else F.floor(F.greatest("turn", F.lit(0)) / turns_per_segment)
    )
    flattened = messages.select(
        "conv_id",
        segment.cast("long").alias("segment"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.transform(F.coalesce("parts", F.array()), visitor.visit).alias("parts"),
    )
    escaped_role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\\n"))
    with_headers = flattened.withColumn(
        "header", F.concat(F.lit(TURN_START), escaped_role, F.lit("\n"))
    )
    turn_text = F.concat(
        "header", F.array_join("parts.text", ""), F.lit(f"{TURN_END}\n")
    )

    turn_window = Window.partitionBy("conv_id", "segment").orderBy(
        "turn", "role", "parts"
    )
    preceding_chars = F.sum(F.length(turn_text)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = with_headers.withColumn(
        "start", F.coalesce(preceding_chars, F.lit(0))
    )
    turn = F.struct(
        "start",
        turn_text.alias("text"),
        _part_spans(F.col("role") == trained_role).alias("spans"),
    )
    segments = with_offsets.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    spans = F.flatten("turns.spans")
    attachments = F.filter(spans, lambda span: span["tokens"].isNotNull())
    attachment_tokens = F.aggregate(
        attachments, F.lit(0).cast("long"), lambda acc, span: acc + span["tokens"]
    )
    return segments.select(
        "conv_id",
        "segment",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.text", "").alias("formatted"),
        _select_struct_fields(
            F.filter(spans, lambda span: span["in_loss"]), "start", "length"
        ).alias("loss_spans"),
        _select_struct_fields(attachments, "type", "uri", "start", "tokens").alias(
            "attachments"
        ),
        attachment_tokens.alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of structs with the unescaped ``role`` and ``text``."""
    turn_pattern = rf"(?s){re.escape(TURN_START)}((?:[^\\\n]++|\\.)*+)\n(.*?){re.escape(TURN_END)}\n"
    roles, contents = (
        F.regexp_extract_all(formatted, F.lit(turn_pattern), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        contents,
        lambda role, text: F.struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_span_text(spans: Column, formatted: Column) -> Column:
    """Extract, unescape and concatenate the substrings of ``formatted`` covered by ``spans``, in order."""

    def extract_span(blocks: Column, span: Column) -> Column:
        first, last = (
            F.floor(pos / _BLOCK_CHARS).cast("int")
            for pos in (span["start"], span["start"] + span["length"])
        )
        block_text = F.array_join(
            F.transform(F.sequence(first, last), lambda index: F.get(blocks, index)), ""
        )
        return unescape(
            F.substring(
                block_text,
                (span["start"] % _BLOCK_CHARS + 1).cast("int"),
                span["length"].cast("int"),
            )
        )

    all_blocks = F.regexp_extract_all(
        formatted, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0
    )
    return bind_once(
        all_blocks,
        lambda blocks: F.array_join(
            F.transform(spans, lambda span: extract_span(blocks, span)), ""
        ),
    )


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute SHA-256 digests of their turns and loss-span text.

    Compare these with digests of the source messages to verify that formatting lost and leaked nothing. SHA-256
    digests cannot be merged, so each covers one row: disable segmentation to get one digest per conversation.
    """
    parsed = conversations.withColumns(
        {
            "turns": parse_turns(F.col("formatted")),
            "loss": extract_span_text(F.col("loss_spans"), F.col("formatted")),
        }
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        "attachment_tokens",
    )


def _part_spans(is_trained_role: Column) -> Column:
    """Compute the character span of each of a turn's parts within its segment, based on the turn's ``start`` offset."""
    content_start = F.col("start") + F.length("header")

    def build_span(part: Column, index: Column) -> Column:
        start = F.aggregate(
            F.slice("parts", 1, index),
            content_start,
            lambda acc, prev: acc + F.length(prev["text"]),
        )
        return F.struct(
            start.alias("start"),
            F.length(part["text"]).cast("long").alias("length"),
            (is_trained_role & part["tokens"].isNull()).alias("in_loss"),
            *(part[name].alias(name) for name in ("type", "uri", "tokens")),
        )

    return F.transform("parts", build_span)


def _select_struct_fields(structs: Column, *field_names: str) -> Column:
    return F.transform(
        structs,
        lambda struct: F.struct(*(struct[name].alias(name) for name in field_names)),
    )
