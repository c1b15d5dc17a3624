"""Fill-in-middle outputs against a version that works on whole texts."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from hoodlens.llm import fill_in_middle

# Made-up texts: empty, with a marker, longer than a chunk, with characters of several bytes.
TEXTS = [None, "", "a", "has a <S> marker", "<P", "S><S" * 3, "héé 𝄞 ß\n" * 40, "long text " * 3000] + [f"text {i} " * 9 for i in range(60)]
ROWS = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(6, TEXTS[6], "x"), (None, "no id", "x"), (None, "no id", "y"),
                                                        (None, "other", "x"), (9, "other text of a repeated id", "x")]


def _expected(doc_id, text):
    text = text or ""
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i * 8:i * 8 + 8], 16) for i in range(4))
    a, b = sorted([h1 % (len(text) + 1), h2 % (len(text) + 1)])
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def _sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


@pytest.fixture(scope="module")
def pieces(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, form string").repartition(3, "doc_id")
    return fill_in_middle.output_pieces(rows)


def test_digests_equal_whole_texts(pieces):
    expected = Counter()
    for doc_id, text, _ in ROWS:
        form, prefix, middle, output = _expected(doc_id, text)
        expected[doc_id, len(text or ""), form, prefix, middle, _sha(output), _sha(text)] += 1
    assert {k[2] for k in expected} == {"plain", "psm", "spm"}
    assert Counter(map(tuple, fill_in_middle.digests(pieces).collect())) == expected


def test_outputs_are_whole_texts(pieces):
    expected = Counter((i, *[_expected(i, t)[k] for k in (0, 3)]) for i, t, _ in ROWS)
    assert Counter(map(tuple, fill_in_middle.output_texts(pieces).collect())) == expected


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.digests(fill_in_middle.output_pieces(none)).collect() == []
