"""Merkle manifests against trees built by hand in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from hoodlens.llm import merkle


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(digests):
    """Root of a list of digests, and each one's siblings from its level upwards."""
    proofs, places, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        runs = [level[i:i + 8] for i in range(0, len(level), 8)]
        for leaf, place in enumerate(places):
            run = runs[place // 8]
            proofs[leaf] += run[:place % 8] + run[place % 8 + 1:]
        places, level = [p // 8 for p in places], [_h(*run) for run in runs]
    return level[0], proofs


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 5}, {None: 1, "de": 1}, {"en": 64}, {"en": 65, None: 9, "de": 8, "fr": 1},
                                   {"en": 600, **{f"l{i:02}": 1 + i % 3 for i in range(9)}}])
def test_manifest_equals_plain_trees(spark, sizes):
    rows = [(lang, None if i == 3 else i - 2, f"text é {lang} {i}", i % 2 == 0) for lang, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    leaves = {row: _h(*map(_field, row[1::-1]), _field(row[2])) for row in rows}
    trees, langs = {}, sorted(sizes, key=lambda x: (x is not None, x))
    for lang in langs:
        own = sorted((r for r in rows if r[0] == lang), key=lambda r: (r[1] is not None, r[1] or 0, leaves[r]))
        trees[lang] = own, *_tree([leaves[r] for r in own])
    root, upper = _tree([trees[lang][1] for lang in langs])
    expected = {(*row, leaves[row], subroot, root, _h(*proof, *above), root)
                for (own, subroot, proofs), above in zip(trees.values(), upper) for row, proof in zip(own, proofs)}

    # "size" is a name that the trees use themselves.
    documents = spark.createDataFrame(rows, "lang string, doc_id long, text string, size boolean").repartition(5)
    found = merkle.manifest(documents.withColumn("leaf", merkle.record_digest("doc_id", "lang", "text")))
    got = found.select("lang", "doc_id", "text", "size", "leaf", "subroot", "root", merkle.proof_digest(), merkle.folded_root("leaf"))
    assert {tuple(r) for r in got.collect()} == expected
    assert found.where(merkle.folded_root(F.sha2("leaf", 256)) == F.col("root")).isEmpty()


def test_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([("en", 1, "same")] * 20, "lang string, doc_id long, leaf string")
    found = merkle.manifest(rows)
    assert found.count() == 20 and found.where(merkle.folded_root("leaf") != F.col("root")).isEmpty()
    assert merkle.manifest(rows.limit(0)).collect() == []
