"""Format conversations for training with a loss mask, and parse them back, using only built-in DataFrame functions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Brackets are allowed only at the ends, so a control string cannot form across the boundary of a text and a marker.
_MARKER_PATTERN = re.compile(r"<[^<>\[\]\\]+>|\[[^<>\[\]\\]+\]")

# Appending to an array copies it, and substring scans from the start of the string. Processing turns and code points
# in chunks of this size keeps both cheap for very long conversations.
_STEP = 1024


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats a conversation as ``begin``, then per turn ``role_start``, role, ``role_end``, text, ``turn_end``.

    These markers and the ``reserved`` ones are escaped in roles and texts: a backslash is inserted after their first
    character, as in ``<\/s>``, and existing backslashes are doubled. This prevents a text from injecting a turn.
    """

    begin: str = "<s>"
    role_start: str = "[ROLE]"
    role_end: str = "[/ROLE]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")

    def __post_init__(self) -> None:
        all_distinct = len(set(self.control_strings)) == len(self.control_strings)
        if not all_distinct or not all(
            map(_MARKER_PATTERN.fullmatch, self.control_strings)
        ):
            raise ValueError(
                "control strings must differ, and look like <name> or [name]"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.role_start,
            self.role_end,
            self.turn_end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        start_patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.control_strings
        )
        return F.regexp_replace(text, "|".join([r"\\", *start_patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation back into its original turns."""

        def parse_turn(segment: Column) -> Column:
            parts = F.split(
                segment, f"{re.escape(self.role_end)}|{re.escape(self.turn_end)}"
            )
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.filter(
                F.split(formatted, re.escape(self.role_start)), lambda _, i: i > 0
            ),
            parse_turn,
        )


def format_conversations(
    conversations_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Replace ``turns``, an array of ``(role, text)`` structs, with the ``formatted`` string and its ``loss_spans``.

    The spans are ``[start, end)`` offsets in code points and cover exactly the texts of ``trained_role``. Null turns,
    roles and texts are treated as empty. Other columns are preserved unless they have one of the two output names.
    """

    def escape_turn(turn: Column) -> Column:
        role, text = (
            template.escape(F.coalesce(turn[field], F.lit("")))
            for field in ("role", "text")
        )
        header = F.concat(F.lit(template.role_start), role, F.lit(template.role_end))
        return F.struct(
            header.alias("head"),
            text.alias("text"),
            turn["role"].eqNullSafe(trained_role).alias("trained"),
        )

    def accumulate_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["head"])
        end = start + F.length(turn["text"])
        extended_spans = F.concat(
            acc["spans"], F.array(F.struct(start.alias("start"), end.alias("end")))
        )
        spans = F.when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return F.struct(
            (end + len(template.turn_end)).alias("length"), spans.alias("spans")
        )

    turns = F.col("turns")
    empty_spans = F.array().cast("array<struct<start int, end int>>")
    initial_acc = F.struct(
        F.lit(len(template.begin)).alias("length"), empty_spans.alias("spans")
    )
    chunks = F.transform(
        F.sequence(F.lit(1), F.size(turns) + 1, F.lit(_STEP)),
        lambda pos: F.slice(turns, pos, _STEP),
    )

    def accumulate_chunk(acc: Column, chunk: Column) -> Column:
        def prepend_previous_spans(chunk_acc: Column) -> Column:
            return chunk_acc.withField(
                "spans", F.concat(acc["spans"], chunk_acc["spans"])
            )

        return F.aggregate(
            chunk,
            acc.withField("spans", empty_spans),
            accumulate_turn,
            prepend_previous_spans,
        )

    formatted_turns = F.transform(
        turns,
        lambda turn: F.concat(turn["head"], turn["text"], F.lit(template.turn_end)),
    )
    output_cols = {
        "formatted": F.concat(F.lit(template.begin), F.array_join(formatted_turns, "")),
        "loss_spans": F.aggregate(chunks, initial_acc, accumulate_chunk)["spans"],
    }
    escaped_df = conversations_df.withColumn(
        "turns", F.transform(F.coalesce(turns, F.array()), escape_turn)
    )
    return escaped_df.withColumns(output_cols).drop("turns")


def extract_loss_texts(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text of each of the ``loss_spans`` in a ``formatted`` conversation."""

    def extract_span(chunks: Column, span: Column) -> Column:
        chunk_indices = F.sequence(
            *((span[bound] / _STEP).cast("int") for bound in ("start", "end"))
        )
        enclosing_text = F.array_join(
            F.transform(chunk_indices, lambda i: F.get(chunks, i)), ""
        )
        return template.unescape(
            F.substring(
                enclosing_text, span["start"] % _STEP + 1, span["end"] - span["start"]
            )
        )

    wrapped_chunks = F.array(
        F.regexp_extract_all("formatted", F.lit(f"(?s).{{1,{_STEP}}}+"), 0)
    )
    return F.transform(
        wrapped_chunks,
        lambda chunks: F.transform(
            "loss_spans", lambda span: extract_span(chunks, span)
        ),
    )[0]
