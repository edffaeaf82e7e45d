"""Reconstruct conversations from an event log and format them with a chat template.

The log has one row per event: ``conv_id``, ``turn``, ``seq`` (the sequence number within the conversation), ``kind``,
``role`` and ``text``. The supported event kinds are:

``message``     start a new message with this role and text
``delta``       append streamed text to the message
``edit``        replace the message text
``regenerate``  restart the message with this text and invalidate earlier events of all later turns
``delete``      remove the message

The log is partitioned by conversation and sorted. Events are then replayed in a single streaming pass, and the final
messages are rendered with a template. Long conversations are split into parts that are processed in parallel.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from platewatch.functions.sql import aliased_columns
from platewatch.llm.tasks import BATCH_BYTES, Columns, map_batches, sanitize_text

TURNS_PER_PART = 1024
TRAINED_ROLE = "assistant"

FORMATTED_SCHEMA = "part bigint, n_parts bigint, formatted string, loss_mask array<struct<start: bigint, stop: bigint>>"
DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


class Message(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, role, ``divider``, text, ``closing`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
    marker. This prevents message content from injecting a turn and is fully reversible.
    """

    opening: str = "<turn>"
    divider: str = "<says>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        first_chars = {marker[:1] for marker in self._markers}
        if any(
            len(marker) < 2 or "\\" in marker or first_chars & set(marker[1:])
            for marker in self._markers
        ):
            raise ValueError(
                "markers need two characters, no backslash, and first characters that are not used inside"
            )

    @property
    def _markers(self) -> tuple[str, ...]:
        return self.opening, self.divider, self.closing

    @cached_property
    def _turn(self) -> re.Pattern:
        return re.compile("(.*?)".join(map(re.escape, self._markers)) + "\n", re.DOTALL)

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for marker in self._markers:
            text = text.replace(marker, f"{marker[0]}\\{marker[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def render(self, messages: Iterable[Message]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and the ``(start, stop)`` code point offsets of each assistant message in it."""
        turns, loss_mask, offset = [], [], 0
        for role, text in messages:
            prefix = f"{self.opening}{self.escape(role)}{self.divider}"
            body = self.escape(text)
            if role == TRAINED_ROLE:
                loss_mask.append(
                    (offset + len(prefix), offset + len(prefix) + len(body))
                )
            turns.append(f"{prefix}{body}{self.closing}\n")
            offset += len(turns[-1])
        return "".join(turns), loss_mask

    def parse(self, formatted: str) -> list[Message]:
        """Parse formatted text back into messages."""
        return [
            Message(*map(self.unescape, turn)) for turn in self._turn.findall(formatted)
        ]


DEFAULT_TEMPLATE = ChatTemplate()


def turns_to_events(turns_df: DataFrame) -> DataFrame:
    """Convert completed turns ``(conv_id, turn, role, text)`` to an event log with one ``message`` event per row."""
    return turns_df.selectExpr(
        "conv_id",
        "turn",
        "CAST(NULL AS BIGINT) AS seq",
        "'message' AS kind",
        "role",
        "text",
    )


def _assemble_turn_messages(events: Iterable[dict]) -> Iterator[Message]:
    role, fragments = None, []
    for event in events:
        kind = event["kind"]
        if kind == "message" and role is not None:
            yield Message(role, "".join(fragments))
        if kind == "delete":
            role = None
        elif kind == "message" or role is None:
            role, fragments = event["role"], [event["text"]]
        elif kind == "delta":
            fragments.append(event["text"])
        else:
            fragments = [event["text"]]
    if role is not None:
        yield Message(role, "".join(fragments))


def _filter_active_events(
    events: Iterable[dict], min_valid_seq: int | None
) -> Iterator[dict]:
    """Drop duplicate events and events invalidated by the regeneration of an earlier turn."""
    prev_event, last_regen_seq = None, min_valid_seq
    for event in events:
        seq = event["seq"]
        if prev_event and event["turn"] != prev_event["turn"]:
            min_valid_seq = last_regen_seq
        if seq is None or (
            event != prev_event and (min_valid_seq is None or seq >= min_valid_seq)
        ):
            yield event
        if event["kind"] == "regenerate" and seq is not None:
            last_regen_seq = seq if last_regen_seq is None else max(seq, last_regen_seq)
        prev_event = event


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _to_column_batches(rows: Iterable[tuple]) -> Iterator[Columns]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) if isinstance(value, str) else 64 for value in row
        )
        if buffer_size >= BATCH_BYTES:
            yield list(zip(*buffer, strict=True))
            buffer, buffer_size = [], 0
    if buffer:
        yield list(zip(*buffer, strict=True))


def format_conversations(
    log_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part`` (1 to ``n_parts``) with its ``formatted`` text and ``loss_mask``.

    Each part covers ``turns_per_part`` turn numbers, so most conversations fit in one row. The loss mask lists the
    spans of assistant text.

    Null texts and roles become empty strings, null turns and sequence numbers sort last, and a null ``conv_id`` is
    treated as a regular conversation. Ties are broken by kind, role and text. Identical events are deduplicated only
    if they have a sequence number. An event for a turn with no message starts one. Unknown kinds are ignored.
    """
    events_df = log_df.filter(
        "kind IN ('message', 'delta', 'edit', 'regenerate', 'delete')"
    ).select(
        "conv_id",
        *aliased_columns(
            turn="BIGINT(turn)",
            seq="BIGINT(seq)",
            block=f"BIGINT(turn) DIV {turns_per_part}",
            kind="kind",
        ),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    # Pass cross-part metadata in a header row sorted before each part's events, so the text is shuffled only once.
    window_spec = "PARTITION BY conv_id ORDER BY block NULLS LAST"
    headers_df = (
        events_df.groupBy("conv_id", "block")
        .agg(*aliased_columns(restart="max(IF(kind = 'regenerate', seq, NULL))"))
        .selectExpr(
            "conv_id",
            "block",
            f"row_number() OVER ({window_spec}) AS part",
            "count(*) OVER (PARTITION BY conv_id) AS n_parts",
            f"max(restart) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS void_before",
        )
    )
    sort_cols = [
        *map(asc_nulls_last, ("conv_id", "block", "part", "turn", "seq")),
        desc("kind"),
        "role",
        "text",
    ]
    partitioned_df = events_df.unionByName(
        headers_df, allowMissingColumns=True
    ).repartition("conv_id", "block")

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv_id, _), rows in groupby(
            _rows(batches), itemgetter("conv_id", "block")
        ):
            header = next(rows)
            turns = groupby(
                _filter_active_events(rows, header["void_before"]), itemgetter("turn")
            )
            messages = (
                message
                for _, turn_events in turns
                for message in _assemble_turn_messages(turn_events)
            )
            yield conv_id, header["part"], header["n_parts"], *template.render(messages)

    schema = f"conv_id {dict(events_df.dtypes)['conv_id']}, {FORMATTED_SCHEMA}"
    return map_batches(
        partitioned_df.sortWithinPartitions(*sort_cols),
        lambda batches: _to_column_batches(render_parts(batches)),
        schema,
    )


def _digest(parts: Iterable[dict], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted = part["formatted"]
        formatted_chars += len(formatted)
        for role, text in template.parse(formatted):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_mask"]:
            loss_text = template.unescape(formatted[span["start"] : span["stop"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def fingerprint_conversations(
    formatted_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse and hash formatted conversations to verify that formatting neither dropped nor added content.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss mask. SHA-256 is sequential, so the parts of a long
    conversation are streamed in order through a single task. Single-part conversations are not shuffled.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        conversations = groupby(_rows(batches), itemgetter("conv_id"))
        return _to_column_batches(
            (conv_id, *_digest(parts, template)) for conv_id, parts in conversations
        )

    multipart_df = (
        formatted_df.filter("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = f"conv_id {dict(formatted_df.dtypes)['conv_id']}, {DIGEST_SCHEMA}"
    return map_batches(
        formatted_df.filter("n_parts = 1").union(multipart_df), compute_digests, schema
    )
