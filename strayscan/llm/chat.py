r"""Render conversations as training text that parses back into exactly the same turns.

    conversation = turn*
    turn         = "### " role ": " body "</turn>\n"
    role         = "System" | "User" | "Assistant" | any other role as a JSON string
    body         = ("\\" | "\### " | "\</turn>" | any other character)*

Each turn is first rendered unescaped, then parsed and compared with its source. If the round trip
fails, its control tokens are escaped, and if it still fails, so are its backslashes. This leaves
ordinary text and code unchanged while preventing text from ending its turn or injecting another.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from strayscan.llm.frames import text_or_empty
from strayscan.llm.hashing import iter_text_chunks

TURN_START, TURN_END = "### ", "</turn>"
ROLE_LABELS = {"system": "System", "user": "User", "assistant": "Assistant"}
TRAINED_ROLE = "assistant"
# Longer conversations are split into sections, formatted in parallel, and span multiple rows.
SECTION_TURNS = 1_000
PART_CHARS = 2**22

_ROLE_BY_LABEL = {label: role for role, label in ROLE_LABELS.items()}
_CONTROL_TOKEN_PATTERN = f"{re.escape(TURN_START)}|{re.escape(TURN_END)}"
_HEADER = re.compile(
    rf'{re.escape(TURN_START)}({"|".join(_ROLE_BY_LABEL)}|"(?:[^"\\]|\\.)*"): '
)
_ESCAPED = re.compile(rf"\\(\\|{_CONTROL_TOKEN_PATTERN})")
_TOKEN = re.compile(f"{_ESCAPED.pattern}|{_CONTROL_TOKEN_PATTERN}")
# Patterns to escape on each attempt: nothing, control tokens, then backslashes as well.
_ESCAPE_LEVELS = [
    re.compile(pattern)
    for pattern in (r"\A(?!)", _CONTROL_TOKEN_PATTERN, rf"\\|{_CONTROL_TOKEN_PATTERN}")
]

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_mask": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_escaped_turns": pa.int64(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_escaped_turns": pa.int64(),
    }
)


class ChatSyntaxError(ValueError):
    """Raised when text does not follow the chat grammar."""


@dataclass(frozen=True)
class Turn:
    """A parsed turn, with the code point offsets of its body in the rendered text."""

    role: str
    text: str
    start: int
    end: int


def parse_turns(rendered: str) -> list[Turn]:
    """Parse a conversation in one pass from left to right."""
    turns, position = [], 0
    while position < len(rendered):
        header = _HEADER.match(rendered, position)
        tokens = _TOKEN.finditer(rendered, header.end()) if header else ()
        control_token = next((token for token in tokens if not token[1]), None)
        if not control_token or not rendered.startswith(
            f"{TURN_END}\n", control_token.start()
        ):
            raise ChatSyntaxError(f"no whole turn begins at character {position}")
        try:
            role = _ROLE_BY_LABEL.get(header[1]) or json.loads(header[1])
        except json.JSONDecodeError as error:
            raise ChatSyntaxError(
                f"the turn at character {position} has no valid role"
            ) from error
        start = header.end()
        end = control_token.start()
        position = control_token.end() + 1
        turns.append(Turn(role, unescape(rendered[start:end]), start, end))
    return turns


def unescape(body: str) -> str:
    return _ESCAPED.sub(r"\1", body)


def render_turn(role: str, text: str) -> str:
    """Render a turn at the lowest escape level that round-trips through the parser."""
    header = (
        f"{TURN_START}{ROLE_LABELS.get(role) or json.dumps(role, ensure_ascii=False)}: "
    )
    for escape_pattern in _ESCAPE_LEVELS:
        rendered = header + escape_pattern.sub(r"\\\g<0>", text) + f"{TURN_END}\n"
        try:
            if [(turn.role, turn.text) for turn in parse_turns(rendered)] == [
                (role, text)
            ]:
                return rendered
        except ChatSyntaxError:
            continue
    raise ChatSyntaxError(
        "a turn does not survive the round trip even when fully escaped"
    )


def format_conversations(
    turns: DataFrame, section_turns: int = SECTION_TURNS, part_chars: int = PART_CHARS
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text`, normally as one row per conversation.

    Returns `conv_id`, `section`, `part`, `text`, `loss_mask` and `n_escaped_turns`. The mask holds
    the code point span of each assistant body (zero-based `start`, exclusive `end`). Very long
    conversations are split at turn boundaries into rows that concatenate in section and part order.

    Null text and roles become empty strings, and null ids form one conversation. Turns with a null
    number sort last, in a null section. Ties are broken by role, then text, and duplicate rows are
    kept as separate turns. Other columns are ignored. Empty input produces empty output.
    """
    df = turns.select(
        col("conv_id").cast("bigint"),
        expr(f"turn div {section_turns}").alias("section"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    sort_cols = map(asc_nulls_last, df.columns)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for key, group in groupby(
            _iter_rows(batches), lambda row: (row["conv_id"], row["section"])
        ):
            for part_index, part in enumerate(_chunk_rows(group, part_chars)):
                yield dict(
                    zip(
                        _FORMATTED_SCHEMA.names,
                        (*key, part_index, *_format_turns(part)),
                    )
                )

    sections = df.repartition("conv_id", "section").sortWithinPartitions(*sort_cols)
    return sections.mapInArrow(
        lambda batches: _to_record_batches(
            format_partition(batches), _FORMATTED_SCHEMA
        ),
        from_arrow_schema(_FORMATTED_SCHEMA),
    )


def _format_turns(rows: list[dict]) -> tuple[str, list[tuple[int, int]], int]:
    """Return the rendered text, loss mask (from the parsed body offsets) and escaped turn count."""
    source = [(row["role"], row["text"]) for row in rows]
    text = "".join(render_turn(*turn) for turn in source)
    turns = parse_turns(text)
    if [(turn.role, turn.text) for turn in turns] != source:
        raise ChatSyntaxError(
            f"conversation {rows[0]['conv_id']} does not survive the round trip"
        )
    loss_mask = [(turn.start, turn.end) for turn in turns if turn.role == TRAINED_ROLE]
    return (
        text,
        loss_mask,
        sum(turn.end - turn.start != len(turn.text) for turn in turns),
    )


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Compute digests of formatted conversations for validation against their source.

    Returns per `conv_id`: `n_turns` and `turns_sha256` of the parsed roles and texts, each followed
    by a newline; `loss_chars` and `loss_sha256` of the unescaped text covered by the loss mask;
    `formatted_chars` and `n_escaped_turns`. Each conversation is hashed incrementally, one row at a
    time.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, parts in groupby(_iter_rows(batches), lambda row: row["conv_id"]):
            yield {"conv_id": conv_id, **_digest_conversation(parts)}

    sort_cols = map(asc_nulls_last, ("conv_id", "section", "part"))
    conversations = formatted.repartition("conv_id").sortWithinPartitions(*sort_cols)
    return conversations.mapInArrow(
        lambda batches: _to_record_batches(digest_partition(batches), _DIGEST_SCHEMA),
        from_arrow_schema(_DIGEST_SCHEMA),
    )


def _digest_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = Counter()
    for part in parts:
        text, turns = part["text"], parse_turns(part["text"])
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in part["loss_mask"]
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        counts.update(n_turns=len(turns), n_escaped_turns=part["n_escaped_turns"])
        counts.update(loss_chars=len(loss_text), formatted_chars=len(text))
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for chunk in iter_text_chunks(batches):
        yield from chunk.to_pylist()


def _chunk_rows(rows: Iterable[dict], target_chars: int) -> Iterator[list[dict]]:
    """Group consecutive rows into chunks of about `target_chars`, with an overhead of 100 per row."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += 100 + len(row.get("text", ""))
        if size >= target_chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_rows(rows, PART_CHARS):
        yield pa.RecordBatch.from_pylist(chunk, schema)
