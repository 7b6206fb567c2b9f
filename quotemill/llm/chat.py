"""Format conversations as training text, with a loss mask flag on each segment.

A template defines the turn delimiters, the roles to train on, and a finite-state machine of allowed role transitions.
Formatting uses built-in functions only. Long conversations are split into chunks of turns (the ``stretch`` column)
that are formatted in parallel; each chunk gets its initial state from a summary of the previous chunk.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby, islice, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    lag,
    lead,
    lit,
    make_valid_utf8,
    regexp_replace,
    row_number,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.llm.batches import iter_rows
from quotemill.operators.groups import broadcast_if_small

STRETCH_TURNS = 256

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_problems long"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as ``opening``, role, ``separator``, text, ``closing``.

    Role order is validated by a state machine whose state is the last role seen. A conversation must start with one
    of ``first_roles``, follow ``transitions`` and end with one of ``last_roles``. After an invalid turn, validation
    resumes from that turn's role.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of every
    marker and ``reserved`` string, so that a tokenizer cannot mistake them for control tokens.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>\n"
    reserved: tuple[str, ...] = ("<|endoftext|>", "###")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_closing: bool = False
    first_roles: tuple[str, ...] = ("system", "user")
    last_roles: tuple[str, ...] = ("assistant",)
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "Markers and reserved strings need two visible characters or more, and no backslash"
            )
        for marker, other in product(self.controls[:3], repeat=2):
            if any(
                other.startswith(marker[i:]) or marker[i:].startswith(other)
                for i in range(1, len(marker))
            ):
                raise ValueError(
                    f"The end of a text and the marker {other!r} could be read as {marker!r}"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """Control strings that must be escaped in roles and texts: the three markers, then the reserved strings."""
        return (
            self.opening.strip(),
            self.separator.strip(),
            self.closing.strip(),
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in the text."""
        control_pattern = "|".join(
            f"\\Q{control[0]}\\E(?=\\Q{control[1:]}\\E)" for control in self.controls
        )
        return regexp_replace(text, rf"\\|{control_pattern}", r"$0\\")

    def unescape(self, text: str) -> str:
        """Reverse the escaping applied by ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into (role, text) pairs, using only the markers."""
        markers = map(re.escape, (self.opening, self.separator, self.closing))
        turns = re.findall("(.*?)".join(markers), formatted, re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def format_chats(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Validate and format rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    No rows are dropped. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Turns are ordered by number (nulls last), then by role and text, so a duplicate row counts as an
    out-of-order turn.

    Returns:
        One row per turn: ``conv_id``, zero-based ``position``, ``role``, ``segments`` (each a ``text`` and its ``loss``
        flag) and ``problem``: null, ``unknown_role``, ``out_of_order``, or ``unfinished`` if the last turn's role
        cannot end a conversation. ``stretch`` is the chunk index, or null for single-chunk conversations.
    """
    normalized_df = turns_df.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        coalesce("role", lit("")).alias("role"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    ).withColumn(
        "place", struct("conv_id", expr(f"turn div {STRETCH_TURNS} AS stretch"))
    )

    window = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
    state_df = normalized_df.join(
        broadcast_if_small(_compute_chunk_context(normalized_df)), "place", "left"
    ).withColumns(
        {
            "position": coalesce("turns_before", lit(0))
            + row_number().over(window)
            - 1,
            "state": coalesce(lag("role").over(window), "entry_state"),
            "is_last": lead("role").over(window).isNull()
            & coalesce("is_last_stretch", lit(True)),
        }
    )
    return state_df.select(
        "conv_id",
        "stretch",
        "position",
        "role",
        _build_segments(template),
        _validate_turn(template),
    )


def audit_formatted_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Audit the output of ``format_chats`` by parsing it back and computing counts and digests per conversation.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, with a newline after each value.
    ``loss_chars`` and ``loss_sha256`` are the length and hash of the unescaped text included in the loss,
    ``formatted_chars`` is the total text length, and ``n_problems`` counts the turns that failed validation.

    Hashing requires ordered input, so each conversation is streamed through a single task in constant memory.
    """
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(iter_rows(batches), lambda row: row["conv_id"])
        results = (
            dict(zip(arrow_schema.names, (key, *_compute_digests(rows, template))))
            for key, rows in conversations
        )
        while batch_rows := list(islice(results, 1_000)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    def sort_and_digest(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("conv_id", "position").mapInArrow(
            digest_partition, schema
        )

    # Single-chunk conversations are already co-located, so Spark eliminates the first of these two shuffles.
    single_chunk_df = formatted_df.where("stretch IS NULL").repartition(
        "conv_id", "stretch"
    )
    return sort_and_digest(single_chunk_df).union(
        sort_and_digest(
            formatted_df.where("stretch IS NOT NULL").repartition("conv_id")
        )
    )


def _compute_chunk_context(turns_df: DataFrame) -> DataFrame:
    """Compute the turn offset, initial state and last-chunk flag for each chunk of a multi-chunk conversation."""
    chunks_df = turns_df.groupBy("place").agg(
        count("*").alias("turns"), F.max(struct("turn", "role")).alias("last")
    )
    window = Window.partitionBy("place.conv_id").orderBy("place.stretch")
    return chunks_df.select(
        "place",
        "place.stretch",
        (F.sum("turns").over(window) - col("turns")).alias("turns_before"),
        lag("last.role").over(window).alias("entry_state"),
        lead("turns").over(window).isNull().alias("is_last_stretch"),
    ).where("turns_before > 0 OR NOT is_last_stretch")


def _build_segments(template: ChatTemplate) -> Column:
    def make_segment(text: Column, loss: Column) -> Column:
        return struct(text.alias("text"), loss.alias("loss"))

    is_trained_role = col("role").isin(*template.trained_roles)
    header = concat(
        lit(template.opening), template.escape(col("role")), lit(template.separator)
    )
    return array(
        make_segment(header, lit(False)),
        make_segment(template.escape(col("text")), is_trained_role),
        make_segment(
            lit(template.closing), is_trained_role & lit(template.train_on_closing)
        ),
    ).alias("segments")


def _validate_turn(template: ChatTemplate) -> Column:
    role, state = col("role"), col("state")
    is_valid_transition = when(state.isNull(), role.isin(*template.first_roles))
    for source, targets in template.transitions.items():
        is_valid_transition = is_valid_transition.when(
            state == source, role.isin(*targets)
        )
    known_roles = set(template.first_roles).union(
        template.transitions, *template.transitions.values()
    )
    return (
        when(~role.isin(*sorted(known_roles)), "unknown_role")
        .when(~is_valid_transition.otherwise(False), "out_of_order")
        .when(col("is_last") & ~role.isin(*template.last_roles), "unfinished")
        .alias("problem")
    )


def _compute_digests(rows: Iterable[dict], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_problems = 0
    for row in rows:
        formatted = "".join(segment["text"] for segment in row["segments"])
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = template.unescape(
            "".join(segment["text"] for segment in row["segments"] if segment["loss"])
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
        n_problems += row["problem"] is not None
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_problems,
    )
