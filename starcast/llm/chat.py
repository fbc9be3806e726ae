r"""Format conversations for fine-tuning, using a chat template with round-trip validation.

    conversation = "<s>" turn*
    turn         = "[SYS]" text "[/SYS]"                  (system)
                 | "[INST]" text "[/INST]"                (user)
                 | "[REPLY]" text "</s>"                  (assistant)
                 | "[ROLE]" role "[TEXT]" text "[/ROLE]"  (any other role)

Each turn is rendered, parsed and compared with the original. On a mismatch, fields are escaped
until the turn round-trips. Escaping inserts a backslash after the first character of a control
string, as in ``<\/s>``, or adds one to any backslashes already there. This keeps tokenizers from
matching control strings inside the content and leaves text with no conflicts unchanged.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, length, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from starcast.llm.arrays import iter_text_blocks
from starcast.llm.tables import text_or_empty
from starcast.operators.skew import with_running_totals
from starcast.sources.scratch import stage

BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(delimiter for delimiters in ROLE_DELIMITERS.values() for delimiter in delimiters),
    *CUSTOM_ROLE_DELIMITERS,
)

_ROLE_BY_DELIMITER = {
    delimiters[0]: role for role, delimiters in ROLE_DELIMITERS.items()
}
_CONTROL_PATTERN = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_ESCAPE_POINT_PATTERN = "|".join(
    rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS
)
_ESCAPABLE = re.compile(f"({_ESCAPE_POINT_PATTERN})")
_ESCAPED = re.compile(rf"({_ESCAPE_POINT_PATTERN})\\")
_BLOCK_CHARS = 2**22
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": _SPANS_TYPE,
        "escaped_turns": pa.int64(),
    }
)


class Turn(NamedTuple):
    """A single conversation turn: the speaker's role and message text."""

    role: str
    text: str


class GrammarError(ValueError):
    """Raised when text does not conform to the chat template."""


def escape(text: str) -> str:
    """Escape control strings in ``text`` with a backslash."""
    return _ESCAPABLE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


def parse(formatted: str) -> list[Turn]:
    """Parse a formatted conversation into turns in one pass; raise ``GrammarError`` if malformed."""
    delimiters = _CONTROL_PATTERN.findall(formatted)
    segments = _CONTROL_PATTERN.split(formatted)
    if delimiters[:1] != [BOS_TOKEN] or segments[0] or segments[1]:
        raise GrammarError(f"A conversation starts with {BOS_TOKEN} and a turn.")
    turns, pos = [], 1
    while pos < len(delimiters):
        role = _ROLE_BY_DELIMITER.get(delimiters[pos])
        expected = ROLE_DELIMITERS.get(role, CUSTOM_ROLE_DELIMITERS)
        end = pos + len(expected)
        if tuple(delimiters[pos:end]) != expected or segments[end]:
            raise GrammarError(
                f"Turn {len(turns)} is not enclosed in {' '.join(expected)}."
            )
        fields = map(unescape, segments[pos + 1 : end])
        turns.append(Turn(role, *fields) if role else Turn(*fields))
        pos = end
    return turns


def format_conversations(
    conversations: DataFrame, part_chars: int = 2**24
) -> DataFrame:
    """Render rows of (``conv_id``, ``turn``, ``role``, ``text``) as one ``text`` per conversation.

    ``loss_spans`` are the code-point ranges of assistant messages, and ``escaped_turns`` counts
    the turns that needed escaping. Conversations over ``part_chars`` characters are split at turn
    boundaries into rows of about that size, with increasing ``part`` numbers, to limit memory usage.

    Null roles and texts become empty strings. Rows are ordered by turn (nulls last), then role and
    text. Duplicate rows are kept as separate turns. Rows with a null id form one conversation with
    a null id.
    """
    turns_df = conversations.select(
        col("conv_id").cast("long"),
        isnull("turn").alias("unnumbered"),
        "turn",
        text_or_empty("role"),
        text_or_empty(),
    )
    key_columns = ["conv_id", "part"]
    sorted_df = (
        _with_parts(turns_df, part_chars)
        .repartition(*key_columns)
        .sortWithinPartitions(*key_columns, *_TURN_SORT_COLUMNS)
    )

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for (conv_id, part), group in grouped_rows(batches, *key_columns):
            rendered = render([Turn(row["role"], row["text"]) for row in group])
            buffer.append({"conv_id": conv_id, "part": part, **rendered})
            buffered_chars += len(rendered["text"])
            if buffered_chars >= _BLOCK_CHARS:
                yield pa.RecordBatch.from_pylist(buffer, _FORMATTED_SCHEMA)
                buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _FORMATTED_SCHEMA)

    return sorted_df.mapInArrow(format_partition, from_arrow_schema(_FORMATTED_SCHEMA))


def grouped_rows(
    batches: Iterable[pa.RecordBatch], *key_columns: str
) -> Iterator[tuple[Any, Iterator]]:
    """Stream rows one group at a time. Batches must already be sorted by ``key_columns``."""
    rows = (
        row
        for block in iter_text_blocks(batches, _BLOCK_CHARS)
        for row in block.to_pylist()
    )
    return groupby(rows, itemgetter(*key_columns))


def render(turns: list[Turn]) -> dict:
    """Apply the chat template and return ``text``, ``loss_spans`` and ``escaped_turns``."""
    segments = [BOS_TOKEN]
    loss_spans = []
    offset = len(BOS_TOKEN)
    escaped_turns = 0
    for turn in turns:
        safe_turn = next(
            candidate
            for candidate in _escape_candidates(turn)
            if _round_trips(candidate, turn)
        )
        escaped_turns += safe_turn != turn
        if turn.role == "assistant":
            start = offset + len(ROLE_DELIMITERS["assistant"][0])
            loss_spans.append({"start": start, "end": start + len(safe_turn.text)})
        segments.append(_format_turn(safe_turn))
        offset += len(segments[-1])
    text = "".join(segments)
    if parse(text) != turns:
        raise GrammarError("The turns read back one by one, but not together.")
    return {"text": text, "loss_spans": loss_spans, "escaped_turns": escaped_turns}


def _escape_candidates(turn: Turn) -> Iterator[Turn]:
    yield turn
    yield Turn(turn.role, escape(turn.text))
    yield Turn(escape(turn.role), escape(turn.text))


def _round_trips(candidate: Turn, original: Turn) -> bool:
    try:
        return parse(BOS_TOKEN + _format_turn(candidate)) == [original]
    except GrammarError:
        return False


def _format_turn(turn: Turn) -> str:
    if turn.role in ROLE_DELIMITERS:
        return turn.text.join(ROLE_DELIMITERS[turn.role])
    prefix, separator, suffix = CUSTOM_ROLE_DELIMITERS
    return prefix + turn.role + separator + turn.text + suffix


def _with_parts(turns_df: DataFrame, part_chars: int) -> DataFrame:
    """Add the ``part`` column, computing running totals only for oversized conversations."""
    turn_size = length("role") + length("text") + len("".join(CUSTOM_ROLE_DELIMITERS))
    # Wrap the id in a struct to make the join key null-safe.
    sized_df = turns_df.withColumns({"id": struct("conv_id"), "size": turn_size})
    totals_df = sized_df.groupBy("id").agg(F.sum("size").alias("total"))
    oversized_ids_df = stage(totals_df.where(col("total") > part_chars).select("id"))
    if oversized_ids_df.isEmpty():
        return turns_df.withColumn("part", lit(0))
    running_totals_df = with_running_totals(
        sized_df.join(oversized_ids_df, "id"), ["id"], _TURN_SORT_COLUMNS, "size"
    )
    single_part_df = sized_df.join(oversized_ids_df, "id", "left_anti").selectExpr(
        *turns_df.columns, "0L AS part"
    )
    return single_part_df.union(
        running_totals_df.selectExpr(*turns_df.columns, f"preceding DIV {part_chars}")
    )
