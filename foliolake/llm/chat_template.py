"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

    ### user:
    Is <\\/turn> special?</turn>
    ### assistant:
    Not in there.</turn>

Text is escaped by inserting a backslash into any control string it contains and doubling existing
backslashes. This stops a text from closing its turn or injecting another, and is fully reversible.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    length,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from foliolake.functions.columns import let

_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Template:
    """Control strings that delimit a turn's role and text, and the roles included in the loss."""

    opening: str = "### "
    separator: str = ":\n"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for control in (self.opening, self.separator, self.closing):
            overlaps_itself = any(
                control.endswith(control[:n]) for n in range(1, len(control))
            )
            if len(control) < 2 or "\\" in control or overlaps_itself:
                raise ValueError(
                    f"{control!r} cannot be told apart from the text around it"
                )

    def header(self, role: Column) -> Column:
        """Build the role header that precedes a turn's text."""
        role = _escape(role, self.opening, self.separator, self.closing)
        return concat(lit(self.opening), role, lit(self.separator))

    def escape(self, text: Column) -> Column:
        """Escape ``text`` so it contains neither the opening nor the closing control string."""
        return _escape(text, self.opening, self.closing)

    def read_turns(self, formatted_text: Column) -> Column:
        """Parse formatted text into an array of turns with their original ``role`` and ``text``."""

        def parse_turn(fields: Column) -> Column:
            role = substr(fields[0], lit(len(self.opening) + 1))
            return struct(
                unescape(role).alias("role"), unescape(fields[1]).alias("text")
            )

        turns = array_remove(split(formatted_text, re.escape(f"{self.closing}\n")), "")
        separator = re.escape(self.separator)
        return transform(turns, lambda text: let(split(text, separator, 2), parse_turn))


def unescape(text: Column) -> Column:
    """Remove backslash escapes to restore the original text."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def extract_masked_texts(text: Column, loss_spans: Column) -> Column:
    """Return an array with the unescaped text of each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape(text.substr(span.start + 1, span.end - span.start)),
    )


def format_conversations(
    records_df: DataFrame, template: Template = Template(), turns_per_part: int = 1024
) -> DataFrame:
    """Render rows of ``conv_id``, ``record_no`` and ``turns`` as one ``text`` per conversation.

    ``loss_spans`` locates the text of trained roles as zero-based, end-exclusive code point
    offsets. To bound row size without truncating, a conversation that exceeds ``turns_per_part``
    turns or record numbers is split across rows, which are rendered in parallel. Concatenate them
    in ``part`` order to get the full text.

    Records with a null ``record_no`` sort first, and ties are broken by content. Duplicates are
    retained, records without turns are dropped, and all records with a null ``conv_id`` form one
    conversation. Null roles and texts become empty strings. Other columns are ignored.
    """
    block = floor(greatest("record_no", lit(0)) / turns_per_part).alias("block")
    window = Window.partitionBy("conv_id", "block").orderBy("record_no", "turns")
    turn_offset = F.sum(size("turns")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    role, text = (coalesce(col(f"turn.{name}"), lit("")) for name in ("role", "text"))
    rendered_turn = struct(
        (col("before") + col("index")).alias("position"),
        template.header(role).alias("header"),
        template.escape(text).alias("body"),
        role.isin(*template.trained_roles).alias("is_trained"),
    )
    parts_df = (
        records_df.filter(size("turns") > 0)
        .select("conv_id", block, "record_no", "turns")
        .withColumn("before", coalesce(turn_offset, lit(0)))
        .select(
            "conv_id", "block", "before", posexplode("turns").alias("index", "turn")
        )
        .select("conv_id", "block", rendered_turn.alias("turn"))
        .groupBy(
            "conv_id",
            "block",
            floor(col("turn.position") / turns_per_part).alias("row"),
        )
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )
    suffix = f"{template.closing}\n"
    texts = transform("turns", lambda turn: concat(turn.header, turn.body, lit(suffix)))
    return parts_df.select(
        "conv_id",
        struct("block", "row").alias("part"),
        array_join(texts, "").alias("text"),
        _loss_spans(col("turns"), len(suffix)).alias("loss_spans"),
    )


def _escape(text: Column, *controls: str) -> Column:
    patterns = (
        f"(?<={re.escape(control[0])})(?={re.escape(control[1:])})"
        for control in controls
    )
    return regexp_replace(text, "|".join([r"(?=\\)", *patterns]), r"\\")


def _loss_spans(turns: Column, suffix_length: int) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn.header)
        end = start + length(turn.body)
        appended = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.is_trained, appended).otherwise(acc.spans)
        return struct((end + suffix_length).alias("length"), spans.alias("spans"))

    initial = struct(lit(0).alias("length"), array().cast(_SPANS_TYPE).alias("spans"))
    return aggregate(turns, initial, add_turn).spans
