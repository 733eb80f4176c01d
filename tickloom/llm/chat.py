"""Format conversations of typed content parts as training text, with a loss mask and token counts.

The template is in `chat_template`. Long conversations are split into multiple rows at turn boundaries and formatted
by separate tasks. Concatenate the rows in (`section`, `piece`) order to reconstruct the full text.
"""

import hashlib
import itertools
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, call_function, coalesce, col, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.chat_template import (
    MARKER_TOKENS,
    PlaceholderExpansion,
    TurnFlattener,
    parse_turns,
    unescape,
)
from tickloom.llm.columns import sanitize_text
from tickloom.llm.tasks import ROW_BYTES, Batches, map_batches, sizes_to_offsets
from tickloom.llm.tokenizer import load_tokenizer

PARTS = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"

Rows = Iterable[dict]

_SPAN_FIELDS = {"start": pa.int64(), "stop": pa.int64()}
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "piece": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct(_SPAN_FIELDS)),
        "attachments": pa.list_(
            pa.struct(
                {
                    **_SPAN_FIELDS,
                    "type": pa.string(),
                    "uri": pa.string(),
                    "n_tokens": pa.int64(),
                }
            )
        ),
        "n_turns": pa.int64(),
        "n_tokens": pa.int64(),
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
        "n_attachments": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_LAST_SECTION = 2**63 - 1
_BATCH_CHARS = 4 << 20
_BATCH_ROWS = 512


def text_to_parts(text: str | Column) -> Column:
    """Wrap plain text in a single-element `parts` array."""
    return array(struct(lit("text").alias("type"), sanitize_text(text).alias("text")))


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    expansion: PlaceholderExpansion = PlaceholderExpansion(),
    loss_roles: tuple[str, ...] = ("assistant",),
    section_turns: int = 1024,
    piece_chars: int = 1 << 20,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` as training text. Parts may omit unused fields of `PARTS`.

    Each output row has the `text` of one `section` of `section_turns` turn numbers, with a new `piece` started once
    `piece_chars` is reached. `loss_spans` are the code point ranges of the text parts of `loss_roles`. `attachments` lists
    the placeholders in order, with span, type, URI and token count. `n_tokens` counts markers, text and attachments.

    Null parts, texts and roles are treated as empty. Null turns sort last, ties are broken by role and then parts, and
    duplicate rows are kept. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    section = coalesce(
        call_function("div", col("turn"), lit(section_turns)), lit(_LAST_SECTION)
    )
    role = sanitize_text("role").alias("role")
    df = turns.select(
        col("conv_id").cast("bigint"), section.alias("section"), "turn", role, "parts"
    )
    ordered = df.repartition("conv_id", "section").sortWithinPartitions(*df.columns)

    def format_rows(sorted_rows: Rows) -> Rows:
        return _concatenate_turns(
            _flatten_turns(sorted_rows, tokenizer_path, expansion, loss_roles),
            piece_chars,
        )

    return _map_rows(ordered, format_rows, _FORMATTED_SCHEMA)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted text into one row of counts and SHA-256 digests per conversation, for auditing an export.

    `turns_sha256` covers the role and the text of each turn, each followed by a newline. `loss_sha256` and
    `loss_chars` cover the unescaped text in the loss spans. Digests are order-dependent, so each conversation is
    streamed through a single task, which keeps only a few rows in memory at a time.
    """
    partitioned = formatted.select(_FORMATTED_SCHEMA.names).repartition("conv_id")
    return _map_rows(
        partitioned.sortWithinPartitions("conv_id", "section", "piece"),
        _compute_digests,
        _DIGEST_SCHEMA,
    )


def _map_rows(
    df: DataFrame, func: Callable[[Rows], Rows], schema: pa.Schema
) -> DataFrame:
    """Stream each partition's rows through `func` as dictionaries, converting them in small batches."""

    def process_batches(batches: Batches) -> Batches:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_BATCH_ROWS)
        )
        results = func(row for chunk in chunks for row in chunk.to_pylist())
        return (
            pa.RecordBatch.from_pylist(batch, schema)
            for batch in _batch_by_chars(results, _BATCH_CHARS)
        )

    return map_batches(df, process_batches, from_arrow_schema(schema))


def _batch_by_chars(rows: Rows, target_chars: int) -> Iterator[list[dict]]:
    """Batch consecutive rows, flushing each batch once its text size reaches `target_chars`."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += max(len(row.get("text", "")), ROW_BYTES)
        if size >= target_chars:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _flatten_turns(
    rows: Rows,
    tokenizer_path: str,
    expansion: PlaceholderExpansion,
    loss_roles: tuple[str, ...],
) -> Rows:
    flattened = (
        row
        | vars(TurnFlattener(row["role"], expansion).flatten(row.pop("parts") or []))
        for row in rows
    )
    for turns in _batch_by_chars(flattened, _BATCH_CHARS):
        texts = pa.array(
            [text for turn in turns for text in turn["plain"]], pa.large_string()
        )
        offsets = (
            load_tokenizer(tokenizer_path, plain_specials=True).encode(texts).offsets
        )
        token_counts = np.diff(
            offsets[sizes_to_offsets([len(turn["plain"]) for turn in turns])]
        )
        for turn, num_tokens in zip(turns, token_counts.tolist()):
            turn["n_tokens"] = (
                MARKER_TOKENS
                + num_tokens
                + sum(attachment["n_tokens"] for attachment in turn["attachments"])
            )
            turn["loss_spans"] = (
                turn["text_spans"] if turn["role"] in loss_roles else []
            )
            yield turn


def _concatenate_turns(turns: Rows, piece_chars: int) -> Rows:
    for (conv_id, section), section_rows in itertools.groupby(
        turns, itemgetter("conv_id", "section")
    ):
        for piece, piece_turns in enumerate(_batch_by_chars(section_rows, piece_chars)):
            yield {
                "conv_id": conv_id,
                "section": section,
                "piece": piece,
                "text": "".join(turn["text"] for turn in piece_turns),
                "loss_spans": list(_shift_spans(piece_turns, "loss_spans")),
                "attachments": list(_shift_spans(piece_turns, "attachments")),
                "n_turns": len(piece_turns),
                "n_tokens": sum(turn["n_tokens"] for turn in piece_turns),
            }


def _shift_spans(turns: Rows, span_field: str) -> Rows:
    """Yield the spans in `span_field` with offsets relative to the start of the first turn."""
    offset = 0
    for turn in turns:
        for span in turn[span_field]:
            yield span | {
                "start": span["start"] + offset,
                "stop": span["stop"] + offset,
            }
        offset += len(turn["text"])


def _compute_digests(pieces: Rows) -> Rows:
    for conv_id, conv_pieces in itertools.groupby(pieces, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = dict.fromkeys(
            ("n_turns", "loss_chars", "formatted_chars", "n_attachments", "n_tokens"), 0
        )
        for piece in conv_pieces:
            for role, text in parse_turns(piece["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                counts["n_turns"] += 1
            loss_text = "".join(
                unescape(piece["text"][span["start"] : span["stop"]])
                for span in piece["loss_spans"]
            )
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
            counts["formatted_chars"] += len(piece["text"])
            counts["n_attachments"] += len(piece["attachments"])
            counts["n_tokens"] += piece["n_tokens"]
        yield counts | {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
