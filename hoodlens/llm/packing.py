"""Packing token pieces into fixed-length training sequences.

A sequence has three limits at once: tokens, segments (pieces that attention keeps
apart) and loss-bearing tokens.  That is vector bin packing, solved here with the
dot-product heuristic: the open sequence always takes the waiting piece whose demand
best matches the capacity it has left.  Texts may be cut, so a sequence that no waiting
piece fits is topped up with the beginning of one.

Every task packs the documents it reads, so nothing is shuffled; each task leaves at
most a few sequences that are not full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodlens.llm.tokens import END_ID, encoder

#: Pieces that wait for a sequence in one task; also bounds a task's memory.
WAITING = 1024
_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
           "`offset` long, ids binary")


class Packer:
    """Fills sequences one after another from the pieces that wait."""

    def __init__(self, tokens: int, segments: int, loss: int, first_sequence: int):
        self.limits = np.array([tokens, segments, loss], float)
        self.sequence = first_sequence
        self.demand = np.zeros((0, 3))
        self.pieces: list[tuple] = []
        self.placed: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes, loss_from: int) -> None:
        """Queue a document; stretches that fill a sequence alone are placed at once."""
        total, at = len(ids) // 4, 0
        step = int(min(self.limits[0], self.limits[2]))
        while total - at >= step:
            self._place((doc_id, at, step, total, ids, loss_from), 0)
            self.sequence += 1
            at += step
        if at < total:
            self.pieces.append((doc_id, at, total - at, total, ids, loss_from))

    def _place(self, piece: tuple, offset: int) -> None:
        doc_id, start, length, total, ids, _ = piece
        self.placed.append((doc_id, start, length, total, self.sequence, offset,
                            ids[4 * start:4 * (start + length)]))

    @staticmethod
    def _needs(piece: tuple) -> tuple[int, int, int]:
        _, start, length, _, _, loss_from = piece
        return length, 1, max(0, start + length - max(start, loss_from))

    def fill(self, leave: int) -> None:
        """Close sequences until at most ``leave`` pieces wait."""
        demand = np.array([self._needs(p) for p in self.pieces], float).reshape(-1, 3)
        waiting = np.ones(len(demand), bool)
        count = len(demand)
        while count > leave:
            room, offset = self.limits.copy(), 0
            while count and room[0] >= 1 and room[1] >= 1:
                fits = waiting & (demand <= room).all(axis=1)
                match = demand @ (room / self.limits ** 2)
                if fits.any():
                    best = int(np.argmax(np.where(fits, match, -1)))
                    piece = self.pieces[best]
                    waiting[best] = False
                    count -= 1
                else:
                    best = int(np.argmax(np.where(waiting, match, -1)))
                    doc_id, start, length, total, ids, loss_from = self.pieces[best]
                    cut = int(min(room[0], length - 1, max(0, loss_from - start) + room[2]))
                    if cut < 1:
                        break
                    piece = (doc_id, start, cut, total, ids, loss_from)
                    self.pieces[best] = (doc_id, start + cut, length - cut, total, ids, loss_from)
                    demand[best] = self._needs(self.pieces[best])
                self._place(piece, offset)
                offset += piece[2]
                room -= self._needs(piece)
            self.sequence += 1
        self.pieces = [p for p, waits in zip(self.pieces, waiting) if waits]

    def take(self) -> pa.RecordBatch:
        """The placements since the last call."""
        columns = list(zip(*self.placed)) or [[]] * 7
        self.placed = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(columns[6], pa.binary())],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack(documents: DataFrame, tokenizer: str, tokens: int = 2048, segments: int = 64,
         loss_tokens: int | None = None, loss_from: str | None = None) -> DataFrame:
    """Pack ``documents(doc_id, text)`` into sequences of at most ``tokens`` ids.

    Returns a row per piece: ``doc_id``; ``start`` and ``length`` within its document's
    ids (the text's, then an end id); ``doc_tokens``, their number; ``sequence_id`` and
    the ``offset`` there; and ``ids`` as little-endian unsigned 32-bit integers.  Each id
    lies in exactly one piece, and a sequence's pieces follow each other without gaps.

    ``segments`` and ``loss_tokens`` (default: no further limit) bound the pieces and the
    loss-bearing tokens of a sequence.  ``loss_from`` names a column with the number of a
    row's leading tokens that bear no loss, such as an instruction; null counts as 0.

    A null or empty text is just its end id.  Rows with a null or repeated ``doc_id`` are
    packed like any other.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = END_ID.to_bytes(4, "little")
        packer = Packer(tokens, segments, loss_tokens or tokens, TaskContext.get().partitionId() << 40)
        for batch in batches:
            keys, texts, free = batch.columns
            for doc_id, ids, loss_free in zip(keys.to_pylist(), encode(texts), free.to_pylist()):
                packer.add(doc_id, ids + end, loss_free)
                if len(packer.pieces) >= WAITING:
                    packer.fill(WAITING // 2)
                if len(packer.placed) >= WAITING:
                    yield packer.take()
        packer.fill(0)
        yield packer.take()

    free = F.coalesce(F.col(loss_from).cast("long"), F.lit(0)) if loss_from else F.lit(0).cast("long")
    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), free.alias("free"))
            .mapInArrow(run, _SCHEMA))
