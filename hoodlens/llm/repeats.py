"""Long passages that repeat anywhere in a corpus, found with suffix arrays.

A passage is a string of ``width`` bytes that starts at two places or more, in one text or
in different ones.  Suffix arrays bring equal passages together, but one array over a whole
corpus would have to live on one machine.  So texts are first cut into fragments that can be
sorted apart:

- The anchor of a passage is the part of it with the smallest hash.  Equal passages have
  equal anchors, so repeats are only to be looked for among fragments of one anchor.
- Neighbouring passages mostly share their anchor.  A fragment holds such a run of them.
- Anchors that occur once are dropped, and fragments of equal content are sorted once.

The fragments that remain are sorted group by group in two stages: only suffixes smaller
than their successors are sorted directly, and scans over the buckets of first bytes put all
others in their places.  Neighbours in that order with a common prefix of ``width`` bytes
are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodlens.llm.components import stored
from hoodlens.session import checkpoint_root

#: Bytes of an anchor.
ANCHOR = 64
#: Passages of a text that are looked at together (a power of two).
SLICE = 1 << 18
#: Bytes of fragments that are sorted together; a larger group is sorted alone.
BATCH_BYTES = 1 << 18
#: Groups with more bytes are compared passage by passage instead, spread over all tasks.
GROUP_BYTES = 1 << 20
#: Suffixes whose first bytes are held as sort keys at once.
SORT_KEYS = 1 << 15
_BASE = 0x9E3779B97F4A7C15


@cache
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte value, and powers of the hash's base and its inverse."""
    powers = [np.cumprod(np.full(size, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
    return np.random.default_rng(13).integers(0, 1 << 64, 256, np.uint64), *powers


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def fragments(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Runs of passages with one anchor, in texts that follow one another in ``data``.

    ``offsets`` says where each text begins, and where the last one ends.  Yields rows of the
    text's number, the anchor's hash, the content's hash, begin in the text, and length.
    Hashes are sums over powers of a base; fragments are shorter than the strings on which
    such sums are known to collide.
    """
    anchor = min(ANCHOR, width)
    numbers, powers, inverse = _tables(SLICE + width)
    place = np.uint64(SLICE * 2 - 1)
    for begin in range(0, len(data) - width + 1, SLICE):
        part = data[begin:begin + SLICE + width - 1]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(numbers[part] * powers[:len(part)], dtype=np.uint64)))
        hashes = _mixed((sums[anchor:] - sums[:-anchor]) * inverse[:len(part) - anchor + 1])
        # With their places as last bits, the leftmost of equal hashes is the smallest.
        least = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
        span, wanted = 1, width - anchor + 1
        while span < wanted:
            step = min(span, wanted - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        at = (least & place).astype(np.int64)
        # Runs also end where a text does, and where passages would reach into the next one.
        edges = np.concatenate((offsets, offsets - width + 1)) - begin
        first = np.unique(np.concatenate(([0], np.flatnonzero(at[1:] != at[:-1]) + 1, edges[(edges > 0) & (edges < len(at))])))
        end = np.concatenate((first[1:], [len(at)])) + width - 1
        text = np.searchsorted(offsets, first + begin, "right") - 1
        inside = first + begin + width <= offsets[text + 1]
        first, end, text = first[inside], end[inside], text[inside]
        content = _mixed((sums[end] - sums[first]) * inverse[first])
        yield np.stack([text, hashes[at[first]].view(np.int64), content.view(np.int64), first + begin - offsets[text], end - first])


def _sorted_directly(text: bytes, padded: np.ndarray, starts: np.ndarray, depth: int, skip: int = 0) -> Iterator[np.ndarray]:
    """``starts``, equal in ``skip`` bytes, in the order of the ``depth`` bytes that follow them.

    Sort keys are long, so only few are made at once: the next eight bytes split the suffixes
    into parts first.  ``padded`` is the text with ``depth`` zeros or more after it.
    """
    numbers = np.zeros(len(starts), np.uint64)
    for k in range(skip, min(skip + 8, depth)):
        numbers = (numbers << np.uint64(8)) | padded[starts + k]
    order = np.argsort(numbers, kind="stable")
    starts, numbers = starts[order], numbers[order]
    # Equal numbers stay together; only they can be more than SORT_KEYS in a part.
    bounds = np.concatenate(([0], np.flatnonzero(numbers[1:] != numbers[:-1]) + 1, [len(numbers)]))
    leaps = np.diff(bounds // SORT_KEYS) > 0
    for part in np.split(starts, bounds[1:-1][leaps[1:] | leaps[:-1]]):
        if len(part) <= SORT_KEYS:
            # They are nearly sorted now, which makes the sort itself quick.
            yield np.array(sorted(part.tolist(), key=lambda i: text[i + skip:i + depth]), np.int64)
        elif skip + 8 < depth:
            yield from _sorted_directly(text, padded, part, depth, skip + 8)
        else:
            yield part


def suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Positions of all suffixes, in the order of their first ``depth`` bytes at least.

    The end of the text is smaller than any byte.
    """
    data = np.frombuffer(text, np.uint8)
    total = len(data)
    if not total:
        return np.zeros(0, np.int64)
    # A suffix compares with its successor as the next two bytes that differ do.
    rises = np.append(data[1:] > data[:-1], False)
    differs = np.append(data[1:] != data[:-1], True)
    smaller = rises[np.minimum.accumulate(np.where(differs, np.arange(total), total)[::-1])[::-1]]

    # In each bucket the larger suffixes come first: they go on with smaller bytes.
    larger = np.bincount(data[~smaller], minlength=256)
    begins = np.concatenate(([0], np.bincount(data, minlength=256).cumsum()))
    order = np.full(total, -1)
    slots = np.ones(total, bool)
    for byte in np.flatnonzero(larger).tolist():
        slots[begins[byte]:begins[byte] + larger[byte]] = False
    # Of suffixes that differ only in where the text ends, the shorter is the smaller.
    direct = np.flatnonzero(smaller)[::-1]
    order[slots] = np.concatenate(list(_sorted_directly(text, np.append(data, np.zeros(depth, np.uint8)), direct, depth)))

    heads = begins[:-1].copy()

    def induce(found: np.ndarray) -> None:
        """Put the larger predecessors of sorted suffixes next in their buckets."""
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        before = before[np.argsort(data[before], kind="stable")]
        counts = np.bincount(data[before], minlength=256)
        within = np.arange(len(before)) - np.repeat(counts.cumsum() - counts, counts)
        order[heads[data[before]] + within] = before
        heads[:] += counts

    induce(np.array([total]))
    for byte in np.unique(data).tolist():
        done = begins[byte]
        while done < heads[byte]:
            done, new = heads[byte], order[done:heads[byte]]
            induce(new)
        induce(order[begins[byte] + larger[byte]:begins[byte + 1]])
    return order


def repeated_starts(pieces: list[bytes], width: int) -> list[np.ndarray]:
    """For each piece, where strings of ``width`` bytes start that start elsewhere, too."""
    text = b"".join(pieces)
    ends = np.cumsum([len(p) for p in pieces])
    inside = np.zeros(len(text), bool)
    for piece, end in zip(pieces, ends):
        inside[end - len(piece):max(end - len(piece), end - width + 1)] = True
    order = suffix_array(text, width)
    order = order[inside[order]]
    repeated = np.zeros(len(text), bool)
    last, last_at = None, -1
    for at in memoryview(order):
        prefix = text[at:at + width]
        if prefix == last:
            repeated[at] = repeated[last_at] = True
        last, last_at = prefix, at
    return [np.flatnonzero(repeated[end - len(piece):end]) for piece, end in zip(pieces, ends)]


def _runs(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last of each run of consecutive numbers."""
    for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else ():
        yield int(run[0]), int(run[-1])


def _fragment_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
            for text, *found in fragments(data, offsets - offsets[0], width):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), *map(pa.array, found)],
                                                 ["text_key", "anchor", "content", "begin", "length"])
    return run


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the fragments asked for of each text."""
    for batch in batches:
        for text, asked in zip(batch.column(0), batch.column(1).to_pylist()):
            data = text.as_py()
            yield pa.RecordBatch.from_pylist(
                [{"anchor": a["anchor"], "content": a["content"], "copies": a["copies"],
                  "data": data[a["begin"]:a["begin"] + a["length"]]} for a in asked],
                pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("copies", pa.int64()), ("data", pa.binary())]))


def _sorted_groups(width: int):
    """Repeats within each anchor's fragments, several groups to a suffix array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        held, size = [], 0

        def repeats() -> pa.RecordBatch:
            found = repeated_starts([data for *_, data in held], width)
            # Content that occurs more than once repeats as a whole.
            runs = [(anchor, content, low, high + width) for (anchor, content, copies, data), starts in zip(held, found)
                    for low, high in (_runs(starts) if copies == 1 else [(0, len(data) - width)])]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in runs], pa.int64()) for k in range(4)],
                                              ["anchor", "content", "low", "high"])

        for _, group in groupby(rows, key=lambda row: row[0]):
            group = list(group)
            more = sum(len(row[-1]) for row in group)
            if held and size + more > BATCH_BYTES:
                yield repeats()
                held, size = [], 0
            held += group
            size += more
        if held:
            yield repeats()
    return run


def _passages(width: int):
    """Every passage of each fragment, by a digest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, copies, data in zip(*(c.to_pylist() for c in batch.columns)):
                count = len(data) - width + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v] * count, pa.int64()) for v in (anchor, content, copies)]
                    + [pa.array(range(count), pa.int64()),
                       pa.array([blake2b(data[i:i + width], digest_size=16).digest() for i in range(count)])],
                    ["anchor", "content", "copies", "low", "passage"])
    return run


def _repeats_in_large_groups(contents: DataFrame, width: int) -> DataFrame:
    """As :func:`_sorted_groups`, for anchors too frequent to be sorted in one task."""
    passages = contents.mapInArrow(_passages(width), "anchor long, content long, copies long, low long, passage binary")
    shared = passages.groupBy("passage").agg(F.sum("copies").alias("n")).where("n > 1").select("passage")
    starts = F.col("starts")
    edge = lambda step: F.filter(starts, lambda x, i: ~F.coalesce(F.get(starts, i + step) == x + step, F.lit(False)))
    return (passages.join(shared, "passage").groupBy("anchor", "content")
            .agg(F.array_sort(F.collect_list("low")).alias("starts"))
            .select("anchor", "content", F.explode(F.arrays_zip(edge(-1).alias("low"), edge(1).alias("high"))).alias("run"))
            .select("anchor", "content", "run.low", (F.col("run.high") + width).alias("high")))


def text_key(text: str | Column) -> Column:
    """128 bits that stand for a text."""
    return F.substring(F.sha2(text, 256), 1, 32)


def repeated_ranges(texts: DataFrame, width: int = 400) -> DataFrame:
    """Ranges of repeated passages, ``(text_key, low, high)``, of ``texts(text_key, text)``.

    ``text`` is binary.  Together the ranges cover exactly the bytes of all passages that
    also start elsewhere; they may overlap.  Copies of a text have one set of ranges.
    """
    found = texts.mapInArrow(_fragment_rows(width), "text_key string, anchor long, content long, begin long, length long")
    shared = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"))
    found = stored(found.join(shared, "anchor"))
    distinct = found.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_key", "begin", "length")).alias("sample"))
    groups = distinct.groupBy("anchor").agg((F.sum("sample.length") > GROUP_BYTES).alias("large"))
    asked = stored(distinct.join(groups, "anchor").select("anchor", "content", "copies", "large", "sample.*"))

    def contents(part: DataFrame) -> DataFrame:
        wanted = part.groupBy("text_key").agg(
            F.collect_list(F.struct("anchor", "content", "copies", "begin", "length")).alias("asked"))
        return (texts.dropDuplicates(["text_key"]).join(wanted, "text_key").select("text", "asked")
                .mapInArrow(_contents, "anchor long, content long, copies long, data binary"))

    ranges = (contents(asked.where("not large")).repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_sorted_groups(width), "anchor long, content long, low long, high long"))
    large = asked.where("large")
    if not large.isEmpty():
        ranges = ranges.union(_repeats_in_large_groups(contents(large), width))
    return (found.join(ranges, ["anchor", "content"])
            .select("text_key", (F.col("begin") + F.col("low")).alias("low"), (F.col("begin") + F.col("high")).alias("high")))


def _cut_out(text: pd.Series, low: pd.Series, high: pd.Series) -> pd.DataFrame:
    """Merge ranges that touch or overlap, and join up what lies between them."""
    rows = []
    for data, lows, highs in zip(text, low, high):
        if lows is None or not len(lows):
            rows.append(([], [], data))
            continue
        order = np.argsort(lows)
        lows, ends = np.asarray(lows)[order], np.maximum.accumulate(np.asarray(highs)[order])
        new = np.flatnonzero(lows[1:] > ends[:-1]) + 1
        starts, ends = lows[np.concatenate(([0], new))].tolist(), ends[np.concatenate((new - 1, [-1]))].tolist()
        rows.append((starts, ends, b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))))
    return pd.DataFrame(rows, columns=["starts", "ends", "kept"])


def without_repeats(documents: DataFrame, width: int = 400) -> DataFrame:
    """``documents(doc_id, text)`` without passages of ``width`` bytes that start anywhere else.

    Returns ``doc_id``, ``n_bytes`` of the UTF-8 text, ``starts`` and ``ends`` of the removed
    ranges, and ``kept``, the remaining bytes (a cut may split a character).  All occurrences
    go, the first one too, judged on the texts as they came.

    A null text counts as empty; texts under ``width`` bytes stay whole; rows with a null or
    repeated ``doc_id`` are documents like any other, so a repeated row repeats its text.
    Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")) \
        .withColumn("text_key", text_key("text"))
    ranges = (repeated_ranges(texts.where(F.octet_length("text") >= width).select("text_key", "text"), width)
              .groupBy("text_key").agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high")))
    cut_out = F.pandas_udf(_cut_out, "struct<starts: array<long>, ends: array<long>, kept: binary>")
    return (texts.join(ranges, "text_key", "left")
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut_out("text", "low", "high").alias("cut"))
            .select("doc_id", "n_bytes", "cut.*"))
