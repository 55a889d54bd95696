"""Format chat turns made of typed content parts as training text with a loss mask.

Each turn renders as ``<|im_start|>role<|im_sep|>content<|im_end|>`` plus a newline. A visitor
flattens its parts in order: text is escaped, and an image, audio clip or document produces a
placeholder, a URI and the number of tokens it expands to. Only built-in Spark functions are used.

Turns are ordered by ``turn`` with nulls last, then by role and content. Duplicate rows are kept,
and rows with a null ``conv_id`` form one conversation. A null role, text or parts array is treated
as empty, a part of unknown kind is treated as text, and other columns are ignored. Offsets are
zero-based and measured in code points.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.llm.expressions import let
from cartload.operators.joins import lookup_join
from cartload.operators.ranking import POSITION_COL, with_position_and_previous
from cartload.storage.scratch import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
PART_FIELDS = {
    "kind": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
_PAGE_CHARS = 1024
_TURN_ORDER = ("turn", "role", "said", "content")


def part(kind: str, **fields: Column) -> Column:
    """Build a content part struct of kind ``text``, ``image``, ``audio`` or ``document``."""
    if unknown := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"a content part has no {', '.join(sorted(unknown))}")
    values = {"kind": F.lit(kind), **fields}
    typed = {
        name: values.get(name, F.lit(None)).cast(dtype)
        for name, dtype in PART_FIELDS.items()
    }
    return F.struct(*(value.alias(name) for name, value in typed.items()))


def escape(text: Column) -> Column:
    """Insert a backslash after each ``<`` that could start a special token, even across parts."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


@dataclass(frozen=True)
class PartVisitor:
    """Defines how each kind of part is rendered and how many tokens the model encodes it as.

    An attachment of unknown size counts as one tile, second or page.
    """

    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def visit(self, content: Column) -> Column:
        kind = content["kind"]
        return (
            F.when(kind == "image", self.image(content))
            .when(kind == "audio", self.audio(content))
            .when(kind == "document", self.document(content))
            .otherwise(self.text(content))
        )

    def text(self, content: Column) -> Column:
        return _build_piece("text", escape(content["text"]), F.lit(None), F.lit(0))

    def image(self, content: Column) -> Column:
        tiles_x, tiles_y = (
            _whole(content[dim] / self.tile_pixels) for dim in ("width", "height")
        )
        return _placeholder_piece(
            "image", content, tiles_x * tiles_y * self.tokens_per_tile
        )

    def audio(self, content: Column) -> Column:
        return _placeholder_piece(
            "audio", content, _whole(content["seconds"]) * self.tokens_per_second
        )

    def document(self, content: Column) -> Column:
        return _placeholder_piece(
            "document", content, _whole(content["pages"]) * self.tokens_per_page
        )


def _whole(amount: Column) -> Column:
    return F.greatest(F.ceil(amount).try_cast("int"), F.lit(1)).cast("long")


def _placeholder_piece(kind: str, content: Column, num_tokens: Column) -> Column:
    return _build_piece(kind, F.lit(f"<|{kind}|>"), content["uri"], num_tokens)


def _marker_piece(rendered: Column) -> Column:
    return F.array(_build_piece("marker", rendered, F.lit(None), F.lit(0)))


def _build_piece(
    kind: str, rendered: Column, uri: Column, num_tokens: Column
) -> Column:
    return F.struct(
        rendered.alias("rendered"),
        F.lit(kind).alias("kind"),
        uri.cast("string").alias("uri"),
        num_tokens.cast("long").alias("tokens"),
    )


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a ``parts`` column that wraps each turn's ``text`` in a single text part."""
    return turns.withColumn("parts", F.array(part("text", text=F.col("text"))))


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
    turns_per_segment: int = 1000,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` as training text.

    Returns ``conv_id``, a zero-based ``segment``, the ``formatted`` text, the ``loss_spans``
    (start, end) covering text from ``loss_role``, the ``attachments`` (start, kind, uri, tokens)
    and their token total, ``attachment_tokens``. A conversation longer than ``turns_per_segment``
    is split into segments, which are numbered and assembled by separate tasks.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    content = F.coalesce(F.transform("parts", lambda x: visitor.visit(x)), F.array())
    raw_text = F.array_join(F.col("parts")["text"], "")
    rendered_turns = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        raw_text.alias("said"),
        content.alias("content"),
    )
    turn_window = Window.partitionBy("conv_id", "segment").orderBy(
        *map(F.asc_nulls_last, _TURN_ORDER)
    )
    numbered_turns = _assign_segments(rendered_turns, turns_per_segment).withColumn(
        POSITION_COL, F.row_number().over(turn_window)
    )

    header = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR))
    delimited_content = F.concat(
        _marker_piece(header), "content", _marker_piece(F.lit(END))
    )
    pieces = numbered_turns.select(
        "conv_id",
        "segment",
        POSITION_COL,
        (F.col("role") == loss_role).alias("learned"),
        F.posexplode(delimited_content).alias("index", "piece"),
    ).select("*", "piece.*")

    piece_window = Window.partitionBy("conv_id", "segment").orderBy(
        POSITION_COL, "index"
    )
    end = F.sum(F.length("rendered")).over(
        piece_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    pieces_with_offsets = pieces.withColumns(
        {"start": end - F.length("rendered"), "end": end}
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("start", *fields)))
        )

    is_non_empty = F.col("rendered") != ""
    is_loss_span = is_non_empty & F.col("learned") & (F.col("kind") == "text")
    is_attachment = ~F.col("kind").isin("text", "marker")
    return pieces_with_offsets.groupBy("conv_id", "segment").agg(
        F.array_join(collect_sorted(is_non_empty, "rendered")["rendered"], "").alias(
            "formatted"
        ),
        collect_sorted(is_loss_span, "end").alias("loss_spans"),
        collect_sorted(is_attachment, "kind", "uri", "tokens").alias("attachments"),
        F.sum("tokens").alias("attachment_tokens"),
    )


def _assign_segments(turns: DataFrame, turns_per_segment: int) -> DataFrame:
    """Assign each turn a ``segment``. Only long conversations need to be sorted."""
    keyed_turns = turns.withColumn("chat", F.xxhash64("conv_id"))
    long_chats = materialize(
        keyed_turns.groupBy("chat").count().filter(F.col("count") > turns_per_segment)
    )
    if long_chats.isEmpty():
        return turns.withColumn("segment", F.lit(0).cast("long"))
    numbered_turns = with_position_and_previous(
        lookup_join(keyed_turns, long_chats, "chat", "left_semi"),
        ["conv_id"],
        _TURN_ORDER,
    )
    segment = F.floor((F.coalesce(POSITION_COL, F.lit(1)) - 1) / turns_per_segment)
    all_turns = lookup_join(keyed_turns, long_chats, "chat", "left_anti").unionByName(
        numbered_turns, allowMissingColumns=True
    )
    return all_turns.select(*turns.columns, segment.alias("segment"))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of (role, text) structs, leaving placeholders intact."""
    raw_turns = F.filter(F.split(formatted, re.escape(END)), lambda turn: turn != "")

    def parse_turn(turn: Column) -> Column:
        body = F.substr(turn, F.lit(len(START) + 1))
        role, text = (
            unescape(F.substring_index(body, SEPARATOR, side)) for side in (1, -1)
        )
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(raw_turns, parse_turn)


def extract_span_text(formatted: Column, spans: Column) -> Column:
    """Return the text covered by the spans, unescaped and concatenated.

    Spark scans from the start of a string to find a code point, so the text is split into
    fixed-size pages for span lookups.
    """

    def extract_span(pages: Column, span: Column) -> Column:
        first_page, last_page = (
            F.floor(span[bound] / _PAGE_CHARS) for bound in ("start", "end")
        )
        page_text = F.array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        length = span["end"] - span["start"]
        return unescape(F.substr(page_text, span["start"] % _PAGE_CHARS + 1, length))

    return let(
        F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0),
        lambda pages: F.array_join(
            F.transform(spans, lambda span: extract_span(pages, span)), ""
        ),
    )


def audit_chats(segments: DataFrame) -> DataFrame:
    """Parse formatted segments and compute counts and checksums per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the text in the loss spans. Partial SHA-256 digests cannot be merged, so unlike
    formatting, the final aggregation holds a whole conversation in a single task.
    """
    turns = F.col("turns")
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parsed_segments = segments.withColumn(
        "turns", parse_turns(F.col("formatted"))
    ).withColumns(
        {
            "transcript": F.array_join(lines, ""),
            "learned": extract_span_text(F.col("formatted"), F.col("loss_spans")),
        }
    )

    def checksum(col_name: str) -> Column:
        sorted_segments = F.sort_array(F.collect_list(F.struct("segment", col_name)))
        return F.sha2(F.array_join(sorted_segments[col_name], ""), 256)

    return parsed_segments.groupBy("conv_id").agg(
        F.sum(F.size(turns)).alias("n_turns"),
        checksum("transcript").alias("turns_sha256"),
        F.sum(F.length("learned")).alias("loss_chars"),
        checksum("learned").alias("loss_sha256"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.sum(F.size("attachments")).alias("n_attachments"),
        F.sum("attachment_tokens").alias("attachment_tokens"),
    )
