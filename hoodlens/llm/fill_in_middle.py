"""Fill-in-middle examples: texts cut in three, with the middle moved to the end.

Texts are cut into chunks, each keyed by its document and its position in the output.  A
secondary sort (repartition by document, sort by position within partitions) brings every
output together in order, so digests are computed as its chunks stream past and no task
holds a text.  Sorting the same partitions again, by the sections that the markers name,
restores the originals without another shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks what follows: the prefix, the suffix or the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The original order of what the markers announce.
SECTIONS = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
#: Code points of a chunk.
CHUNK = 8192
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

#: What tells documents apart: rows that agree in all three are copies of one another.
KEY = ["task", "doc_id", "text_hash"]
ABOUT = ["n", "form", "prefix_chars", "middle_chars"]
_TYPES = {"task": pa.int32(), "doc_id": pa.int64(), "text_hash": pa.int64(), "n": pa.int64(), "form": pa.string(),
          "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "position": pa.int64(), "piece": pa.string(),
          "section": pa.int32(), "copies": pa.int64(), "output_sha256": pa.string(), "restored_sha256": pa.string()}
_SQL = {pa.int32(): "int", pa.int64(): "long", pa.string(): "string"}


def _schema(names: list[str]) -> str:
    return ", ".join(f"{n} {_SQL[_TYPES[n]]}" for n in names)


def _batches(rows: Iterator[tuple], names: list[str], size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded length."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, names)
            held = []
    if held:
        yield _batch(held, names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[n]) for c, n in zip(zip(*rows), names)], names)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def plan(doc_id: int | None, text: str, seed: int = 1) -> tuple[str, int, int]:
    """Form of a text's output, and the lengths of its prefix and middle, by a hash of its id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, plain, order = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    first, second = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if not text or any(m in text for m in SECTIONS) or plain % 100 >= 100 - PLAIN_PERCENT:
        return "plain", 0, 0
    return "spm" if order % 100 < SUFFIX_FIRST_PERCENT else "psm", first, second - first


def _cut(seed: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for task, doc_id, text in _rows(batches):
            text = text or ""
            form, prefix, middle = plan(doc_id, text, seed)
            about = (task, doc_id, int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "big", signed=True),
                     len(text), form, *((None, None) if form == "plain" else (prefix, middle)))
            sections = {PREFIX: (0, prefix), SUFFIX: (prefix + middle, len(text)), MIDDLE: (prefix, prefix + middle)}
            order = {"plain": "", "psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}[form]
            position = 0
            for marker in order:
                yield *about, position, marker
                position += 1
                for at in range(*sections[marker], CHUNK):
                    yield *about, position, text[at:min(at + CHUNK, sections[marker][1])]
                    position += 1
            for at in range(0, max(1, len(text)), CHUNK) if form == "plain" else ():
                yield *about, at, text[at:at + CHUNK]
    names = KEY + ABOUT + ["position", "piece"]
    return lambda batches: _batches(pieces(batches), names)


def output_pieces(documents: DataFrame, seed: int = 1) -> DataFrame:
    """Every output of ``documents(doc_id, text)`` as pieces, in order within partitions.

    ``position`` orders a document's pieces; ``form`` is ``plain`` (the text itself), ``psm``
    or ``spm`` (which of prefix and suffix comes first).  Texts that are empty or hold a
    marker stay plain, as does a share of the others.

    A null text counts as empty and a null id as one of its own.  Rows that agree in id and
    text give the same pieces as often as they occur.  Other columns are ignored.
    """
    return (documents.select(F.spark_partition_id().alias("task"), F.col("doc_id").cast("long"), "text")
            .mapInArrow(_cut(seed), _schema(KEY + ABOUT + ["position", "piece"]))
            .repartition(*KEY).sortWithinPartitions(*KEY, "position"))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[list]]]:
    """Each document's key and facts, with its pieces grouped by position."""
    width = len(KEY + ABOUT)
    for about, rows in groupby(_rows(batches), lambda row: row[:width]):
        yield about, (list(same) for _, same in groupby(rows, itemgetter(width)))


def output_texts(pieces: DataFrame) -> DataFrame:
    """Whole outputs, ``(doc_id, form, output)``, one row per document of :func:`output_pieces`."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for about, groups in _documents(batches):
            found = [(len(same), same[0][-1]) for same in groups]
            text = "".join(piece for _, piece in found)
            for _ in range(found[0][0]):
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array([about[1]], pa.int64()), "form": [about[4]], "output": [text]})
    return pieces.mapInArrow(joined, "doc_id long, form string, output string")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Digest each output, and label its pieces by the section that the markers put them in."""
    for about, groups in _documents(batches):
        digest, section, copies = hashlib.sha256(), 0, 0
        for same in groups:
            position, piece = same[0][-2:]
            copies = copies or len(same)
            digest.update(piece.encode())
            if about[4] != "plain" and piece in SECTIONS:
                section = SECTIONS[piece]
            else:
                yield *about, section, position, piece, None, None
        # Sorts after all sections.
        yield *about, len(SECTIONS), 0, None, copies, digest.hexdigest()


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    width = len(KEY + ABOUT)
    for about, rows in groupby(_rows(batches), lambda row: row[:width]):
        digest = hashlib.sha256()
        for *_, piece, copies, output in rows:
            if output is None:
                digest.update(piece.encode())
            else:
                yield from [(*about[1:2], *about[3:], output, digest.hexdigest())] * copies


def digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of each output and of the text restored from it, one row per document.

    Takes :func:`output_pieces`; returns ``doc_id``, ``n`` (code points), ``form``,
    ``prefix_chars``, ``middle_chars`` (null if plain), ``output_sha256`` and
    ``restored_sha256``.
    """
    labelled = KEY + ABOUT + ["section", "position", "piece", "copies", "output_sha256"]
    results = ["doc_id", *ABOUT, "output_sha256", "restored_sha256"]
    return (pieces.mapInArrow(lambda b: _batches(_read_back(b), labelled), _schema(labelled))
            .sortWithinPartitions(*KEY, "section", "position")
            .mapInArrow(lambda b: _batches(_restore(b), results), _schema(results)))
