"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexical transducer turns each word into a symbol: insult, threat, target, negation,
reported speech or other.  A second one starts at each insult and threat, reads the symbols
before it and says what it does: it is reported, negated, aimed at a target, or made at
large.  A document's score weighs them by kind, so a word counts for what is said with it.

The grammar is fixed; its lexicon of insults and its weights are learned from labelled
documents.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodlens.session import checkpoint_root

#: Closed-class words of the grammar, in English, German, French and Spanish.
WORDS = {
    "T": "you your yourself he him she her they them u du dich dir ihr euch sie er tu toi te vous il elle "
         "ils tú ti usted ustedes él ella ellos",
    "N": "not never no isn't aren't wasn't weren't don't doesn't didn't won't wouldn't can't cannot nicht kein keine nie niemals pas jamais aucun nunca jamás",
    "R": "said says say told called wrote quoted reported claims sagte sagt schrieb nannte dit disait écrit "
         "appelé dijo dice escribió llamó",
    "K": "kill hurt beat shoot stab strangle destroy töten umbringen schlagen tuer frapper matar golpear",
    "I": "idiot moron imbecile scumbag bastard loser stupid pathetic worthless disgusting "
         "trottel schwachkopf dummkopf crétin abruti connard imbécil estúpido cabrón",
}
#: What is said with an insult or a threat, by default worth this much in a score.
KINDS = {"reported": 0.0, "negated": 0.0, "threat": 6.0, "targeted": 6.0, "insult": 6.0}
#: An insult, or a threat with the target that must follow it.
_SAID = re.compile(r"I|K(?=.{0,3}T)")
#: The words before it that change what it does, and those around it that aim it at someone.
_REPORTED, _NEGATED = re.compile(r"R.{0,8}$"), re.compile(r"N.{0,2}$")
_TARGET_BEFORE, _TARGET_AFTER = re.compile(r"T.{0,4}$"), re.compile(r".{0,2}T")
#: The score of a text without any of them is one in twenty.
DEFAULT_BIAS = -math.log(19)
_ORDER = {kind: at for at, kind in enumerate(KINDS)}
#: Line breaks, and sentence marks that may stand without white space after them.
_BREAKS = re.compile("[\n\r\v\f\x85\u2028\u2029。．｡！？；：।॥؟؛۔።…]+")
_ENDS = frozenset(".!?;:")
_CLOSING = "\"'`)]}>*_»“”’"
_EDGES = "\"'`.,;:!?()[]{}<>|*#$%&-_/\\…«»„“”¡¿"
STEMS = (4, 5)


class Symbols(dict):
    """The lexical transducer: a word to its symbol, with ``;`` where a clause ends."""

    limit = 400_000

    def __init__(self, lexicon: frozenset[str]):
        super().__init__()
        self.lexicon = lexicon
        self.closed = {word: symbol for symbol, words in WORDS.items() for word in words.split()}

    def __missing__(self, token: str) -> str:
        if len(self) >= self.limit:
            self.clear()
        word = token.strip(_EDGES).lower()
        symbol = self.closed.get(word)
        if symbol is None:
            learned = word in self.lexicon or any(
                len(word) > n and word[:n] + "*" in self.lexicon for n in STEMS)
            symbol = "I" if learned else "."
        self[token] = symbol = symbol + ";" if token.rstrip(_CLOSING)[-1:] in _ENDS else symbol
        return symbol


def said_kind(clause: str, start: int) -> str:
    """What the insult or threat at ``start`` of a clause's symbols does.

    Being reported counts before being negated, and both before whom it is aimed at.
    """
    before = clause[max(0, start - 9):start]
    if _REPORTED.search(before):
        return "reported"
    if _NEGATED.search(before):
        return "negated"
    if clause[start] == "K":
        return "threat"
    return "targeted" if _TARGET_BEFORE.search(before) or _TARGET_AFTER.match(clause, start + 1) else "insult"


def clause_counts(text: str | None, symbols: Symbols) -> list[int]:
    """Number of insults and threats of each kind in the clauses of a whole text."""
    counts = [0] * len(KINDS)
    for line in _BREAKS.split(text) if text else ():
        line = "".join(map(symbols.__getitem__, line.split()))
        if "I" in line or "K" in line:
            for clause in line.split(";"):
                for match in _SAID.finditer(clause):
                    counts[_ORDER[said_kind(clause, match.start())]] += 1
    return counts


@dataclass(frozen=True)
class Grammar:
    """The learned parts: insult words and stems (``abcde*``), clause weights and bias."""

    lexicon: frozenset[str]
    weights: tuple[float, ...]
    bias: float

    def score(self, text: str | Column) -> Column:
        """Toxicity of a text from 0 to 1; null and empty texts get the score of no clause."""
        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            symbols = Symbols(self.lexicon)
            counts = np.array([clause_counts(t, symbols) for t in texts], float).reshape(-1, len(KINDS))
            return pd.Series(1 / (1 + np.exp(-(np.log2(1 + counts) @ np.array(self.weights) + self.bias))))
        return scored(text)


def _learn_lexicon(sample: DataFrame) -> frozenset[str]:
    """Words and stems that mark toxic documents beyond chance.

    Copies of one text say little more than the text, so documents that agree in their
    words' smallest hash share one vote.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = [F.transform(F.filter("words", lambda w, n=n: F.length(w) > n),
                         lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEMS]
    voters = (sample.select("toxic", words.alias("words"))
              .withColumn("family", F.array_min(F.transform("words", lambda w: F.xxhash64(w)))))
    votes = (voters.join(voters.groupBy("family").agg((1 / F.count("*")).alias("vote")), "family")
             .select("toxic", "vote", F.array_distinct(F.concat("words", *stems)).alias("terms")).checkpoint())
    base, voices = votes.agg(F.sum(F.col("vote") * F.col("toxic")) / F.sum("vote"), F.sum("vote")).first()
    if not base or base >= 1:
        return frozenset()
    hits = F.col("hits")
    rate = hits / F.col("n")
    evidence = hits * F.log(rate / base) + F.when(
        rate < 1, (F.col("n") - hits) * F.log((1 - rate) / (1 - base))).otherwise(0)
    terms = (votes.select("toxic", "vote", F.explode("terms").alias("term"))
             .groupBy("term").agg(F.sum("vote").alias("n"), F.sum(F.col("vote") * F.col("toxic")).alias("hits"))
             .where((rate > 0.8) & (evidence > math.log(voices) + 4) & (F.length("term") > 2)))
    return frozenset(r.term for r in terms.select("term").collect())


def _learn_weights(counts: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> tuple[tuple[float, ...], float]:
    """Logistic regression by Newton's method, held lightly to the default weights.

    So a kind that the labels hardly show stays near its default.  A toxic one that they do
    not show at all weighs as much as the heaviest.
    """
    x = np.column_stack([np.log2(1 + counts), np.ones(len(counts))])
    default = np.array([*KINDS.values(), DEFAULT_BIAS])
    w, ridge = default.copy(), np.diag([0.02] * (x.shape[1] - 1) + [0.002])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (rows * p * (1 - p))[:, None]).T @ x + ridge,
                               x.T @ (rows * (toxic - p)) - ridge @ (w - default))
        w += np.clip(step, -2, 2)
    toxic_kinds = default[:-1] > 0
    w[:-1][toxic_kinds & (counts.sum(axis=0) == 0)] = w[:-1][toxic_kinds].max()
    return tuple(w[:-1].tolist()), float(w[-1])


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> Grammar:
    """Learn a grammar from ``documents(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most ``sample_rows`` labelled documents are used, chosen by a hash of their id, so
    reruns agree.  Null texts and labels are left out.  Without any label of one of the
    classes the built-in insults remain, with default weights.
    """
    checkpoint_root(documents.sparkSession)
    chosen = (labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = (documents.where("text is not null").select("doc_id", "text")
              .join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint())
    lexicon = _learn_lexicon(sample)

    @F.pandas_udf("array<int>")
    def counted(texts: pd.Series) -> pd.Series:
        symbols = Symbols(lexicon)
        return texts.map(lambda t: clause_counts(t, symbols))

    seen = sample.groupBy(counted("text").alias("counts"), "toxic").count().toPandas()
    if seen.toxic.nunique() < 2:
        return Grammar(lexicon, tuple(KINDS.values()), DEFAULT_BIAS)
    return Grammar(lexicon, *_learn_weights(
        np.array(seen["counts"].tolist(), float), seen.toxic.to_numpy(float), seen["count"].to_numpy(float)))
