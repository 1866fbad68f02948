"""Pack examples into training sequences under three limits using vector bin packing.

Each piece consumes tokens, one segment and loss tokens. A sequence is filled greedily with the piece
whose demand has the largest dot product with the remaining capacity, both normalised by the limits.
This uses the most available resource first, so long prompts are packed together with long answers.

Each task packs its own rows using a bounded buffer. No tokens are shuffled, and adjacent input rows
stay close together. The output therefore depends on the input's partitioning and order.

A null text or prompt is treated as empty, and an empty example contains only the end token. An
example that exceeds a limit is split into pieces. Every row is packed, including duplicates and rows
with a null id. Ties go to the earlier piece. Other columns are ignored.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, make_valid_utf8
from tokenizers import Tokenizer

from hailmill.llm import arrays
from hailmill.llm.frames import DOC_ID, TEXT
from hailmill.llm.tokens import ID_TYPE, Encoder

_SEGMENT_FIELDS = ("doc_id", "start", "length", "loss_tokens", "doc_tokens", "offset")
_SEQUENCES = f"""sequence_id bigint, token_ids binary,
    segments array<struct<{", ".join(f"{name}: bigint" for name in _SEGMENT_FIELDS)}>>"""
_SLICE_BYTES = 1 << 24
_BATCH_BYTES = 1 << 22


@dataclass(frozen=True)
class PackingLimits:
    """Per-sequence capacity limits and the number of candidate pieces to buffer.

    If no whole piece fits and more than ``max_padding`` tokens of capacity remain, a piece is split
    to fill the gap. ``None`` disables this, which suits examples that must stay intact.
    """

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048
    max_padding: int | None = None
    pool_pieces: int = 1024

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens, self.pool_pieces) < 1:
            raise ValueError("every limit must be at least 1")


class Piece(NamedTuple):
    """A contiguous span of an example's token ids. The last ``loss_tokens`` count towards the loss."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray
    loss_tokens: int

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix that fits both limits and the remainder."""
        prompt_tokens = len(self.ids) - self.loss_tokens
        size = min(max_tokens, prompt_tokens + max_loss_tokens, len(self.ids))
        head_loss_tokens = max(size - prompt_tokens, 0)
        return self._replace(
            ids=self.ids[:size], loss_tokens=head_loss_tokens
        ), self._replace(
            start=self.start + size,
            ids=self.ids[size:],
            loss_tokens=self.loss_tokens - head_loss_tokens,
        )


def _split_to_limits(
    examples: Iterable[Piece], limits: PackingLimits
) -> Iterator[Piece]:
    for piece in examples:
        while len(piece.ids) > limits.tokens or piece.loss_tokens > limits.loss_tokens:
            head, piece = piece.cut(limits.tokens, limits.loss_tokens)
            yield head
        yield piece


class _PieceBuffer:
    """A fixed-size buffer of pieces to pack, refilled from the input as pieces are removed."""

    def __init__(self, pieces: Iterator[Piece], limits: PackingLimits):
        self._supply, self._limits = pieces, limits
        self._pieces: list[Piece | None] = [None] * limits.pool_pieces
        self._tokens, self._loss = np.zeros((2, limits.pool_pieces))
        for index in range(limits.pool_pieces):
            self._put(index, next(pieces, None))

    def _put(self, index: int, piece: Piece | None) -> None:
        self._pieces[index] = piece
        demand = (len(piece.ids), piece.loss_tokens) if piece else (0, 0)
        self._tokens[index], self._loss[index] = demand

    def take(self, token_budget: int, loss_budget: int) -> Piece | None:
        """Remove and return the best piece for the remaining capacity, or ``None`` if none can fit.

        Every piece uses one segment, so that dimension does not affect the ranking.
        """
        limits = self._limits
        scores = self._tokens * (token_budget / limits.tokens**2)
        scores += self._loss * (loss_budget / limits.loss_tokens**2)
        feasible_scores = scores * (
            (self._tokens <= token_budget) & (self._loss <= loss_budget)
        )
        index = feasible_scores.argmax()
        if feasible_scores[index] > 0:
            piece = self._pieces[index]
            self._put(index, next(self._supply, None))
            return piece
        index = scores.argmax()
        can_split = limits.max_padding is not None and token_budget > limits.max_padding
        if not (can_split and loss_budget and scores[index]):
            return None
        head, remainder = self._pieces[index].cut(token_budget, loss_budget)
        self._put(index, remainder)
        return head


def pack_pieces(
    examples: Iterable[Piece], limits: PackingLimits
) -> Iterator[list[Piece]]:
    """Yield greedily filled sequences until all tokens are packed."""
    buffer = _PieceBuffer(_split_to_limits(examples, limits), limits)
    while True:
        sequence = []
        token_budget = limits.tokens
        loss_budget = limits.loss_tokens
        while token_budget and len(sequence) < limits.segments:
            piece = buffer.take(token_budget, loss_budget)
            if piece is None:
                break
            sequence.append(piece)
            token_budget = token_budget - len(piece.ids)
            loss_budget = loss_budget - piece.loss_tokens
        if not sequence:
            return
        yield sequence


def _tokenize_examples(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_token_id: int
) -> Iterator[Piece]:
    eos = np.array([eos_token_id], ID_TYPE)
    for batch in batches:
        byte_offsets = (
            arrays.to_byte_buffer(batch["prompt"])[1]
            + arrays.to_byte_buffer(batch["text"])[1]
        )
        for start, end in arrays.iter_slice_bounds(byte_offsets, _SLICE_BYTES):
            rows = batch[start:end]
            encoded = (encoder.encode(rows[column]) for column in ("prompt", "text"))
            prompts, texts = (np.split(ids, offsets[1:-1]) for ids, offsets in encoded)
            for doc_id, prompt, text in zip(rows["doc_id"].to_pylist(), prompts, texts):
                ids = np.concatenate([prompt, text, eos])
                yield Piece(doc_id, len(ids), 0, ids, len(text) + 1)


def _build_sequence_batch(
    sequences: tuple[list[Piece], ...], first_id: int
) -> pa.RecordBatch:
    doc_ids, doc_tokens, starts, ids, loss_tokens = zip(
        *(p for pieces in sequences for p in pieces)
    )
    lengths = np.array([len(piece_ids) for piece_ids in ids])
    positions = arrays.lengths_to_offsets(lengths)
    sequence_bounds = arrays.lengths_to_offsets(
        np.array([len(pieces) for pieces in sequences])
    )
    offsets = (
        positions[:-1] - positions[sequence_bounds][arrays.owners(sequence_bounds)]
    )
    fields = (doc_ids, starts, lengths, loss_tokens, doc_tokens, offsets)
    segments = pa.StructArray.from_arrays(
        [pa.array(f, pa.int64()) for f in fields], _SEGMENT_FIELDS
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(sequences)),
            "token_ids": arrays.to_binary_array(
                np.concatenate(ids), positions[sequence_bounds]
            ),
            "segments": pa.ListArray.from_arrays(
                sequence_bounds.astype(np.int32), segments
            ),
        }
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    limits: PackingLimits = PackingLimits(),
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize and pack ``docs``, returning ``sequence_id, token_ids, segments`` for each sequence.

    An example consists of the ``prompt`` column's tokens (excluded from the loss), then the ``text``
    tokens, then ``eos_token_id``. ``token_ids`` holds little-endian unsigned 32-bit ids without
    padding. Sequence ids increase with input order but are not consecutive. Executors do not need
    access to the tokenizer file.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    # Each tokenizer that is built and used leaks a few megabytes, so broadcast one per worker.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, Tokenizer.from_str(tokenizer_json))
    )
    batch_size = max(1, _BATCH_BYTES // (limits.tokens * ID_TYPE.itemsize))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        sequences = pack_pieces(
            _tokenize_examples(
                batches, Encoder(*tokenizer_broadcast.value), eos_token_id
            ),
            limits,
        )
        first_id = TaskContext.get().partitionId() << 32
        for batch_index, sequence_batch in enumerate(batched(sequences, batch_size)):
            yield _build_sequence_batch(
                sequence_batch, first_id + batch_index * batch_size
            )
        # The worker outlives the task, and Arrow's memory pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    prompts = coalesce(make_valid_utf8(prompt), lit("")) if prompt else lit("")
    rows = docs.select(expr(DOC_ID), prompts.alias("prompt"), expr(TEXT).alias("text"))
    return rows.mapInArrow(pack_partition, _SEQUENCES)


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, each with its own ``token_ids``."""
    bytes_per_id = ID_TYPE.itemsize
    token_ids_sql = f"substring(token_ids, int(offset * {bytes_per_id} + 1), int(length * {bytes_per_id})) AS token_ids"
    segments = sequences.selectExpr("sequence_id", "token_ids", "inline(segments)")
    return segments.selectExpr("sequence_id", *_SEGMENT_FIELDS, token_ids_sql)
