"""Repeated passages against a search over every string of the width."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from hoodlens.llm import repeats


@pytest.mark.parametrize("letters", [b"a", b"ab", b"abc\xff", b"\x00\x01", bytes(range(256))])
def test_suffix_arrays_are_in_order(letters):
    rng = random.Random(len(letters))
    for length in [0, 1, 2, 3, 20, 300]:
        text = bytes(rng.choice(letters) for _ in range(length))
        assert repeats.suffix_array(text, length + 1).tolist() == sorted(range(length), key=lambda i: text[i:])


@pytest.mark.parametrize("keys", [1, 5, 64])
def test_suffixes_are_split_until_few_are_left(monkeypatch, keys):
    monkeypatch.setattr(repeats, "SORT_KEYS", keys)
    rng = random.Random(keys)
    passage = bytes(rng.choice(b"ab\x00") for _ in range(60))
    for text in [passage * 5, b"ab" * 90, b"\x00\x01" * 40 + b"\x00", passage + b"\x00\x01", b"\x00\x01\x00\x00" * 9]:
        assert repeats.suffix_array(text, len(text) + 1).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_sorting_a_large_group_needs_little_memory():
    rng = random.Random(5)
    passage = bytes(rng.choices(b"abcdefgh ", k=3000))
    pieces = [passage + bytes([i]) for i in range(200)]
    tracemalloc.start()
    try:
        found = repeats.repeated_starts(pieces, 400)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert all(f.tolist() == list(range(2601)) for f in found)
    assert peak < 100 * sum(map(len, pieces))


def _texts(width: int) -> list[str | None]:
    """Made-up texts with passages in common, at their ends, within one text, and overlapping."""
    rng = random.Random(width)
    word = lambda: "".join(rng.choice("abcdé ") for _ in range(rng.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(width // 3) for _ in range(4)]
    texts = [f"{prose(30)}{s[rng.randrange(5):]}{prose(20)}" for s in shared for _ in range(5)]
    texts += [shared[0], shared[0] * 3, "a" * 3 * width, "ab" * width, "x" * width, "y" * (width - 1), "y" * (width - 1)]
    texts += [None, "", "short", prose(3000), texts[0], texts[0]]
    edited = list(texts[1])
    edited[len(edited) // 2] = "#"
    return texts + ["".join(edited)]


def _expected(texts, width):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + width] for d in data for i in range(len(d) - width + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - width + 1):
            if seen[d[i:i + width]] > 1:
                gone[i:i + width] = b"\x01" * width
        spans = bytes(gone).replace(b"\x00", b" ").split()
        yield len(d), sum(gone), len(spans), bytes(b for b, g in zip(d, gone) if not g)


@pytest.mark.parametrize("size", [64, 1 << 18])
def test_every_passage_is_in_one_fragment(monkeypatch, size):
    monkeypatch.setattr(repeats, "SLICE", size)  # a small one cuts texts into many slices
    width, anchors = 80, {}
    data = [(t or "").encode() for t in _texts(width)]
    starts = {i: [] for i in range(len(data))}
    offsets = np.cumsum([0] + [len(d) for d in data])
    for found in repeats.fragments(np.frombuffer(b"".join(data), np.uint8), offsets, width):
        for text, anchor, _, begin, length in found.T.tolist():
            for at in range(begin, begin + length - width + 1):
                starts[text].append(at)
                assert anchors.setdefault(data[text][at:at + width], anchor) == anchor
    assert starts == {i: list(range(len(d) - width + 1)) for i, d in enumerate(data)}


@pytest.mark.parametrize("width, group_bytes", [(100, 1 << 20), (40, 1 << 20), (100, 300)])
def test_removed_ranges_equal_all_strings(spark, monkeypatch, width, group_bytes):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)  # a small one compares passages by digest
    texts = _texts(width)
    rows = [(None if i % 7 == 3 else i // 2, t, "clash", 1) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, text_key string, low int").repartition(4)
    got = Counter((r.doc_id, r.n_bytes, sum(r.ends) - sum(r.starts), len(r.starts), bytes(r.kept))
                  for r in repeats.without_repeats(documents, width).collect())
    assert got == Counter((row[0], *e) for row, e in zip(rows, _expected(texts, width)))


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.without_repeats(none).collect() == []
