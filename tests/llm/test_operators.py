"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hoodlens.llm import (embedding_links, jobs, licences, mixing, near_duplicates, packing, quality, revisits,
                          token_files, tokens, tool_calls, toxicity)
from hoodlens.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "a b c d e", "A b\tC  d e", "x  y\n z ", "é  É ß", "w " * 30_000, "a | b # c $ d"]


def _texts(seed: int = 1) -> list[str | None]:
    """Random texts, copies with a few words changed, and odd texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(40, 120))]
        for edits in (0, 0, 1, 2, 4):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts + ODD_TEXTS + ["a b c d e"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, ["en", None][i % 7 == 0], ["s1", "s2", None][i % 3], "clash", "clash")
            for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, label string, "
                                       "component string").repartition(3).cache()


def _components(links: dict[int, set[int]]) -> dict[int, int]:
    found = {}
    for start in sorted(links):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting.extend(links[node])
    return found


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (200, 201)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}


@pytest.mark.parametrize("block", [1 << 20, 300])
def test_near_duplicates_equal_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)  # small blocks split every group
    sets = {}
    for i, text in enumerate(_texts()):
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = {i: {j for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])} for i in sets}
    expected = _components(links)
    got = near_duplicates.near_duplicates(documents, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == \
        {i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()}


def test_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK", 16)  # several blocks
    rng = np.random.default_rng(3)
    rows = []
    for label in (0, 1):
        centres = rng.normal(size=(6, 5))
        rows += [((centres[k % 6] + rng.normal(size=5) * 0.25).tolist(), label) for k in range(70)]
    rows += [rows[0], rows[0], (None, 0), ([0.0] * 5, 0), ([float("nan")] * 5, 0), (rows[0][0], None), ([1.0, None], 1), ([], 1)]
    rows = [(i, *r) for i, r in enumerate(rows)]
    usable = {i: np.array(v) for i, v, label in rows if v and None not in v and np.isfinite(v).all() and any(v)
              and label is not None}
    near = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93
    links = {i: {j for j in usable if i in usable and rows[i][2] == rows[j][2] and j != i and near(usable[i], usable[j])}
             for i, *_ in rows}
    expected = _components(links)
    got = embedding_links.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == {i: (len(links[i]), expected[i]) for i in links}


def test_near_vectors_meet_in_one_cell_and_few_are_copied():
    rng, count = np.random.default_rng(4), 600
    vectors = rng.normal(size=(count, 64))
    vectors[count // 2:] = vectors[:count // 2] + rng.normal(size=(count // 2, 64)) * 0.3
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    batch = pa.RecordBatch.from_pydict({
        "class_id": list(range(count)), "copies": [1] * count, "label": ["a"] * count, "dims": [64] * count,
        "embedding": vectors.tolist(), "pivots": [vectors[:4].tolist()] * count})
    (found,) = embedding_links._cells(np.sqrt(2 - 2 * 0.93))([batch])
    # Even where no cell can be left out, each two cells are compared in one of them only.
    assert len(found) <= 2.6 * count
    cells = {}
    for row in found.select(["class_id", "cell", "home"]).to_pylist():
        cells.setdefault(row["class_id"], {})[row["cell"]] = row["home"]
    near = [(a, b) for a, b in zip(*np.nonzero(vectors @ vectors.T >= 0.93)) if a < b]
    assert len(near) > 200
    for a, b in near:
        assert sum(cells[a][c] or cells[b][c] for c in cells[a].keys() & cells[b].keys()) == 1


def test_vectors_that_repeat_an_id_stay_single_rows(spark):
    rows = [(1, [1.0, 0.0], 0)] * 3 + [(2, [0.0, 1.0], 0), (2, None, 0), (None, [1.0, 0.0], 0)]
    got = embedding_links.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in got.collect()) == \
        [(0, 0, 0), (1, 2, 1), (1, 2, 1), (1, 2, 1), (2, 0, 2), (2, 0, 2)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piece_encoder_equals_whole_texts(name, monkeypatch):
    path = jobs.tokenizer_file(name)
    encoder, whole = tokens.PieceEncoder(path, limit=50), Tokenizer.from_file(path)
    rng = random.Random(5)
    alphabet = [" ", " ", "\n", "\t", "a", "It's", "don't", "é", "é", "　", "\x1c", "12", "!?", "\0", "b\nc", "<|endoftext|>", "Ω"]
    texts = ODD_TEXTS + ["".join(rng.choices(alphabet, k=12)) for _ in range(3000)]
    monkeypatch.setattr(tokens, "SLICE_BYTES", 400)
    found = list(encoder.encode(pa.array(texts)))
    assert len(found) == len(texts) and not list(encoder.encode(pa.array([], pa.string())))
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids, text


def _ids(name: str) -> dict[int, list[int]]:
    whole = Tokenizer.from_file(jobs.tokenizer_file(name))
    return {i: whole.encode(t or "", add_special_tokens=False).ids + [tokens.END_ID] for i, t in enumerate(_texts())}


def test_packing_places_every_id_once(documents):
    ids = _ids("byte_bpe_50k.json")
    rows = packing.pack(documents.withColumn("prompt", F.lit(7)), jobs.tokenizer_file("byte_bpe_50k.json"), tokens=256,
                        segments=4, loss_tokens=250, loss_from="prompt").collect()
    rebuilt, sequences = {i: [] for i in ids}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(rebuilt[r.doc_id]) and r.doc_tokens == len(ids[r.doc_id])
        rebuilt[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append(r)
    assert rebuilt == ids
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert sum(r.length for r in pieces) <= 256 and len(pieces) <= 4
        assert sum(max(0, r.start + r.length - max(r.start, 7)) for r in pieces) <= 250


def test_token_files_round_trip_and_lookup(spark, documents, tmp_path, monkeypatch):
    path, ids = str(tmp_path / "shards"), _ids("word_bpe_49k.json")
    extra = spark.createDataFrame([(3, "copy of three"), (None, "no key")], "doc_id long, text string")
    token_files.write_token_files(documents.select("doc_id", "text").union(extra), jobs.tokenizer_file("word_bpe_49k.json"), path)
    got = token_files.read_token_files(spark, path).collect()
    assert len(got) == len(ids) + 2
    assert all(np.frombuffer(r.ids, "<u4").tolist() == ids[r.doc_id] for r in got if r.doc_id not in (3, None))
    shard = spark.read.parquet(path).first().asDict()
    reader = token_files.ShardReader(shard)
    keys = np.array(sorted({k for k in shard["keys"] if k is not None}))
    assert all(shard["keys"][row] == k for k, rows in zip(keys, reader.find(keys)) for row in rows)
    assert sum(len(r) > 0 for r in reader.find(np.arange(10_000, 20_000))) == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).choice(1 << 40, 5000, replace=False)
    assert sorted(token_files.PerfectHash.build(keys)(keys)) == list(range(5000))


def test_targets_and_mix(spark):
    sources = spark.createDataFrame([("a", 100, 5.0), ("b", 1000, 2.0), (None, 1000, 1.0)], "source string, source_size long, weight double")
    targets = mixing.source_targets(sources, F.lit(2100.0))
    # a is capped at 200; b and null share 1900 as 2 : 1.
    assert {r.source: round(r.target, 6) for r in targets.collect()} == {"a": 200, "b": round(3800 / 3, 6), None: round(1900 / 3, 6)}
    rows = [(i, ["a", "b", None][i % 3], 100 if i % 3 == 0 else 10, None) for i in range(300) if i % 3 or i == 0] + [(999, "a", 0, 1.0)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long, quality double"), targets)
    got = mixed.groupBy("source").agg(F.sum("taken").alias("n"), F.max(F.col("taken") - 2 * F.col("size")).alias("over")).collect()
    assert {r.source: r.n for r in got} == {"a": 200, "b": 1267, None: 633} and all(r.over <= 0 for r in got)


def test_mix_keeps_columns_of_any_name(spark):
    rows = spark.createDataFrame([(i, "a", 1, None, i, -i) for i in range(50)],
                                 "doc_id long, source string, size long, quality double, target long, copy long")
    targets = spark.createDataFrame([("a", 50, 75.0)], "source string, source_size long, target double")
    mixed = mixing.mix(rows.withColumnsRenamed({"copy": "of"}).withColumn("start", F.lit("x")), targets)
    assert mixed.columns == ["of", "start", "doc_id", "source", "size", "source_size", "target", "taken"]
    got = [tuple(r) for r in mixed.collect()]
    assert all(r[0] == -r[2] and r[1] == "x" and r[6] == 75.0 for r in got) and sum(r[-1] for r in got) == 75


def test_mix_draws_every_row_by_itself(spark):
    rows = spark.createDataFrame([(None, "a", 1, None)] * 3000, "doc_id long, source string, size long, quality double")
    numbered = mixing._numbered(rows.repartition(3), ["doc_id"])
    assert sorted(r["copy"] for r in numbered.collect()) == list(range(3000))


def test_text_statistics_equal_plain_python(documents):
    for r in quality.text_statistics(documents).collect():
        w, text = WORD.findall(r.text or ""), r.text or ""
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        counts = {}
        for x in windows:
            counts[x] = counts.get(x, 0) + 1
        covered = {k for i, x in enumerate(windows) if counts[x] > 1 for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == \
            (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_rejects_symbol_junk_and_keeps_prose(spark):
    rng = random.Random(2)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(120))
    rows = [(i, prose() if i % 8 else re.sub(" ", "## ", prose()), "en", "s") for i in range(400)] + [(400, None, None, None)]
    got = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(got) == 401 and {r.doc_id for r in got if r.kept} == {i for i in range(400) if i % 8}


def test_quality_rejects_pages_of_repeated_lines(spark):
    rng = random.Random(3)
    comment = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(12))
    # A made-up page of buttons between comments; only its repeated lines are unusual.
    page = "\n".join(f"{comment()}\nLike\nReply\nShare" for _ in range(30))
    rows = [(i, "\n".join(comment() for _ in range(10)), "en", "s") for i in range(400)] + [(400, page, "en", "s")]
    got = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [(r.doc_id, r.base_failed) for r in got.where("not kept").collect()] == [(400, False)]


def test_grammar_reads_clauses():
    symbols = toxicity.Symbols(frozenset({"clown", "zzzzz*"}))
    kinds = list(toxicity.KINDS)
    reads = lambda text: {k: n for k, n in zip(kinds, toxicity.clause_counts(text, symbols)) if n}
    # Made-up sentences for each kind of clause.
    assert reads("You are a clown.") == {"targeted": 1}
    assert reads("It is not stupid. What a clown!") == {"negated": 1, "insult": 1}
    assert reads("The report said that clown again") == {"reported": 1}
    assert reads("I will hurt you; the zzzzzing thing") == {"threat": 1, "insult": 1}
    assert reads("You are not a clown.") == reads("I won't hurt you.") == {"negated": 1}
    assert reads("He said you are a clown.") == reads("She told them he would kill him") == {"reported": 1}
    assert reads("we beat the eggs") == {}
    # Made-up chats: one reported insult hides no direct ones.
    assert reads("the report said that clown\n" + "you are a clown\n" * 50) == {"reported": 1, "targeted": 50}
    assert reads("the report said that clown。you are a clown。") == {"reported": 1, "targeted": 1}
    assert reads('"the report said that clown." you are a clown') == {"reported": 1, "targeted": 1}
    assert reads("the report said that clown " + "and then there came a calm day but you clown " * 9) == {"reported": 1, "targeted": 9}
    assert reads(None) == reads("") == reads("a calm day") == {}


def test_kinds_that_labels_lack_keep_their_weight(spark):
    # Made-up labelled texts: insults at someone are toxic, and nobody threatens.
    rows = [(i, "you are an idiot" if i % 4 == 0 else f"a calm day number {i}", int(i % 4 == 0)) for i in range(200)]
    rows += [(-1, "I will hurt you", None), (-2, "", None), (-3, "you are not an idiot", None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.fit(texts, texts.where("toxic is not null").select("doc_id", "toxic"))
    score = {r.text: r.score for r in texts.select("text", grammar.score("text").alias("score")).collect()}
    assert score["you are an idiot"] > 0.7 and score["I will hurt you"] > 0.5 > score["you are not an idiot"]
    assert score[""] < 0.1


def test_toxicity_on_held_out_documents(spark, sf_small):
    folder = os.path.join(os.path.dirname(sf_small), "sf0.1")
    scores = jobs.toxicity_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id") \
        .join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id") \
        .where("held_out and lang = 'en'")  # the other languages have too few toxic rows to learn from here
    right = scores.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double")).alias("share")).collect()
    shares = {r.toxic: r.share for r in right}
    assert shares[0] >= 0.99 and shares[1] >= 0.85


def test_licences_that_differ_in_duties_differ_in_family(spark, sf_small):
    corpus = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License."
    commons = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = {free.format(""): "gpl", free.format("Affero "): "agpl", commons.format(""): "cc-by", commons.format("-ShareAlike"): "cc-by-sa",
             commons.format("-NonCommercial"): "cc-by-nc", commons.format("-NonCommercial-ShareAlike"): "cc-by-nc-sa",
             commons.format("-NonCommercial-NoDerivatives"): "cc-by-nc-nd", "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
             "Licensed under CC BY-NC 4.0.": "cc-by-nc"}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.family for r in licences.licence_notices(rows, licences.fit(corpus)).collect()}
    assert [got.get(i) for i in range(len(texts))] == list(texts.values())


def test_licence_notices(spark, sf_small):
    corpus = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    texts = ["Some prose.\nReleased under the MIT License.", "licensed under the apache license, version 2.0", "A license to print money", None, ""]
    rows = spark.createDataFrame([(10**6 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = licences.licence_notices(rows, licences.fit(corpus)).collect()
    assert sorted((r.doc_id - 10**6, r.paragraph, r.family) for r in got) == [(0, 1, "mit"), (1, 0, "apache")]


def test_whole_licence_texts(spark, sf_small):
    corpus = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\n"
           "in the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
           "copies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:")
    texts = ["A tool.\n\n" + gpl + "\n\nMore prose.", "MIT License\n\n" + mit, "# " + gpl.replace("\n", "\n# "),
             "Copyright 2021 Jane Doe. Released under the MIT License. See the LICENSE file for details.", "Licensed under the Parking license."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = licences.licence_notices(rows, licences.fit(corpus)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in got) == [(0, 2, "gpl"), (1, 2, "mit"), (2, 0, "gpl"), (3, 0, "mit")]


def test_revisits(spark):
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    rows = [(1, "http://www.A.org/x/", at(1), "response", 200, {"etag": "1", "content-type": "t"}, "one"),
            (2, "https://a.org/x?utm_source=q", at(1, 5), "revisit", 304, {"etag": "1", "date": "d", "server": "s"}, None),
            (3, "https://a.org/x#top", at(4), "revisit", 304, None, None),
            (4, "https://a.org/x", at(5), "response", 200, {"etag": "2"}, "two"),
            (5, "https://a.org/x", at(5), "revisit", 304, {"etag": "1"}, None),
            (6, "https://a.org/x", at(6), "revisit", 304, {"etag": "1"}, None),
            (7, "https://a.org/y", at(6), "revisit", 304, {}, None), (8, None, None, "revisit", 304, {}, None)]
    rows += rows[:1]  # a response that was stored twice
    got = revisits.resolve_revisits(spark.createDataFrame(
        rows, "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, body string"))
    assert got.count() == 6 and {r.record_id: (r.response_id, r.state, r.body) for r in got.collect()} == {
        2: (1, "resolved", "one"), 3: (1, "resolved", "one"), 5: (1, "resolved", "one"), 6: (4, "changed", None),
        7: (None, "missing", None), 8: (None, "missing", None)}
    assert got.where("record_id = 2").first().headers == {"content-type": "t", "etag": "1", "date": "d"}


def test_tool_calls(spark):
    # Made-up calls and answers of one conversation.
    calls = spark.createDataFrame([
        (1, "a", 1, "read", '{"n": 2, "f": "x"}'), (1, "b", 2, "read", '{"f":"$result:a"}'),
        (1, "c", 3, "read", '{"f":"$result:d","n":"x"}'), (1, "d", 4, "read", '{"f":"$result:c"}'),
        (1, "e", 5, "what", "not json"), (None, "f", 6, "read", "{}")], "conv_id long, call_id string, turn long, name string, arguments string")
    results = spark.createDataFrame([(1, "a", "ok"), (2, "a", "lost")], "conv_id long, call_id string, content string")
    schemas = spark.createDataFrame([("read", "f", "string", True), ("read", "n", "integer", False)], "name string, parameter string, type string, required boolean")
    got = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert {k: r.step for k, r in got.items()} == {"a": 0, "b": 1, "c": None, "d": None, "e": 0}
    assert got["a"].message == '{"arguments":{"f":"x","n":2},"id":"a","name":"read","result":"ok"}'
    assert got["c"].errors == ["wrong type n"] and got["b"].errors == [] and not got["b"].answered
    assert got["e"].errors == ["arguments are not a JSON object", "unknown tool"]


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert near_duplicates.near_duplicates(none).isEmpty()
    assert quality.quality_verdicts(none).isEmpty()
    assert packing.pack(none, jobs.tokenizer_file("byte_bpe_50k.json")).isEmpty()
    grammar = toxicity.fit(none, none.select("doc_id", F.lit(1).alias("toxic")))
    assert none.select(grammar.score("text")).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_links.embedding_links(vectors).isEmpty()
