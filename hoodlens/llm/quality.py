"""Quality rules: fixed limits, then robust multivariate outliers.

Texts are described by a few transformed statistics.  For every language and source, the
minimum-covariance-determinant method finds the centre and spread of the three quarters
of documents that lie closest together, so junk does not stretch what counts as normal.
Documents far from that core by Mahalanobis distance are rejected.

Everything runs as DataFrame expressions: one pass over the texts, then aggregates over
the statistics.  What is known of each group is stored as a table of its own, so Spark knows
its size and, while it is small, sends it to the documents instead of gathering a whole
group's documents in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodlens.llm.components import stored
from hoodlens.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5
#: Each statistic and the least spread it is judged by, so that a group in which nearly
#: all texts have, say, no symbols does not reject the first text with one.  Symbols and
#: repeated lines can reject a text alone; for repeated words the fixed limit does.
FEATURES = {"word_length": 0.1, "symbols": 0.08, "dup_lines": 0.12, "repeats": 0.1}
#: Median and upper quantile (1e-9) of the chi-squared distribution with four degrees.
CHI2_MEDIAN, CHI2_CUT = 3.357, 48.5
CORE_SHARE = 0.75
STEPS = 3
#: A group's own centre and spread count as many documents, and its language's as this many.
LANGUAGE_COUNTS = 50


def _window_hashes(words: Column) -> Column:
    """A hash of every window of five words."""
    count = F.size(words)
    shifted = [words, *(F.slice(words, k, count) for k in range(2, WINDOW + 1))]
    return F.slice(F.transform(F.arrays_zip(*shifted), lambda w: F.xxhash64(w)), 1,
                   F.greatest(F.lit(0), count - (WINDOW - 1)))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_lines`` and
    ``n_repeat_words`` (long) to ``documents(text, ...)``; all are 0 for a null text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    first = documents.select(*documents.columns, F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
                             F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
                             lines.alias("_lines"))
    second = first.select("*", _window_hashes(F.col("_words")).alias("_windows"))
    repeated = F.size("_windows") - F.size(F.array_distinct("_windows"))
    # Only texts with a repeated window pay for sorting their windows.
    placed = F.when(repeated > 0, F.array_sort(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    third = second.select("*", placed.alias("_placed"))
    same = lambda a, b: F.get(F.col("_placed"), a)["h"].eqNullSafe(F.get(F.col("_placed"), b)["h"])
    starts = F.array_sort(F.transform(
        F.filter("_placed", lambda x, i: same(i, i - 1) | same(i, i + 1)), lambda x: x["i"]))
    total = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"), (i + WINDOW).alias("end")),
        lambda a: a["n"])
    return third.select(
        *documents.columns, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.when(F.col("_placed").isNotNull(), total).otherwise(0).cast("long").alias("n_repeat_words"))


def _sum(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms, F.lit(0.0))


def _with_cholesky(groups: DataFrame) -> DataFrame:
    """Replace covariances ``s{i}{j}`` by the Cholesky factor ``l{i}{j}``, spreads kept
    above their floors."""
    floors = list(FEATURES.values())
    for i in range(len(floors)):
        for j in range(i + 1):
            rest = F.coalesce(f"s{i}{j}", F.lit(0.0)) - _sum([F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)])
            value = F.sqrt(F.greatest(rest, F.lit(0.0)) + floors[i] ** 2) if i == j else rest / F.col(f"l{j}{j}")
            groups = groups.withColumn(f"l{i}{j}", value)
    return groups


def _with_distance(rows: DataFrame, groups: DataFrame) -> DataFrame:
    keep = ["group", *(f"m{i}" for i in range(len(FEATURES))),
            *(f"l{i}{j}" for i in range(len(FEATURES)) for j in range(i + 1))]
    near = rows.join(_with_cholesky(groups).select(keep), "group")
    for i, name in enumerate(FEATURES):
        gap = F.col(name) - F.col(f"m{i}") - _sum([F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)])
        near = near.withColumn(f"z{i}", gap / F.col(f"l{i}{i}"))
    return near.select(*rows.columns, _sum([F.col(f"z{i}") ** 2 for i in range(len(FEATURES))]).alias("d2"))


def _moments() -> list[str]:
    """Names of a group's means and covariances."""
    places = range(len(FEATURES))
    return [f"m{i}" for i in places] + [f"s{i}{j}" for i in places for j in range(i + 1)]


def robust_moments(rows: DataFrame) -> DataFrame:
    """Mean and covariance of the core of every ``group``, ``(group, n, m.., s..)``.

    Starts from medians and median deviations, then repeatedly refits on the closest
    ``CORE_SHARE`` of each group.
    """
    names = list(FEATURES)
    middle = stored(rows.groupBy("group").agg(
        *[F.percentile_approx(n, 0.5, 1000).alias(f"m{i}") for i, n in enumerate(names)]))
    spread = (rows.join(middle, "group").groupBy("group")
              .agg(*[F.first(f"m{i}").alias(f"m{i}") for i in range(len(names))],
                   *[(1.4826 * F.percentile_approx(F.abs(F.col(n) - F.col(f"m{i}")), 0.5, 1000)).alias(f"d{i}")
                     for i, n in enumerate(names)]))
    groups = stored(spread.select("group", *[f"m{i}" for i in range(len(names))],
                                  *[(F.col(f"d{i}") ** 2 if i == j else F.lit(0.0)).alias(f"s{i}{j}")
                                    for i in range(len(names)) for j in range(i + 1)]))
    for _ in range(STEPS):
        near = _with_distance(rows, groups)
        edge = stored(near.groupBy("group").agg(F.percentile_approx("d2", CORE_SHARE, 1000).alias("edge")))
        core = near.join(edge, "group").where("d2 <= edge")
        groups = stored(core.groupBy("group").agg(
            F.count("*").alias("n"), *[F.avg(n).alias(f"m{i}") for i, n in enumerate(names)],
            *[F.covar_pop(names[i], names[j]).alias(f"s{i}{j}") for i in range(len(names)) for j in range(i + 1)]))
    return groups


def _blended(own: DataFrame, wide: DataFrame, columns: list[str]) -> DataFrame:
    """Groups' figures drawn towards their languages', the more so the fewer documents they have."""
    share = F.col("n") / (F.col("n") + LANGUAGE_COUNTS)
    wide = wide.select(F.col("group").alias("language"), *[F.col(c).alias(f"wide_{c}") for c in columns])
    return own.join(wide, "language").select("group", "n", "language", *[
        (share * F.col(c) + (1 - share) * F.col(f"wide_{c}")).alias(c) for c in columns])


def robust_distance(rows: DataFrame) -> DataFrame:
    """Adds ``d2``, the squared robust distance within ``group``, to rows of ``FEATURES``.

    Each group's mean and covariance are blended with those of its ``language`` by their
    numbers of documents, so a small group is judged much like its language and a large one
    by itself.  Distances are scaled so that medians match a normal distribution's.
    """
    languages = stored(rows.groupBy("group").agg(F.first("language").alias("language")))
    as_wide = rows.drop("group").withColumnRenamed("language", "group")
    groups = stored(_blended(robust_moments(rows).join(languages, "group"), robust_moments(as_wide), _moments()))
    near = _with_distance(rows, groups)
    middle = F.percentile_approx("d2", 0.5, 1000).alias("middle")
    scale = stored(_blended(near.groupBy("group").agg(F.count("*").alias("n"), middle).join(languages, "group"),
                            near.groupBy(F.col("language").alias("group")).agg(middle), ["middle"])
                   .select("group", F.greatest(F.lit(1.0), F.col("middle") / CHI2_MEDIAN).alias("scale")))
    return near.join(scale, "group").withColumn("d2", F.col("d2") / F.col("scale")).drop("scale")


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Judge ``documents(doc_id, text, lang, source)``, one row per document.

    Returns ``doc_id``, the statistics of :func:`text_statistics`, ``base_failed`` (under
    ten words, or over 20 % of them in repeated windows), ``d2`` (squared robust distance,
    null where ``base_failed``) and ``kept``.

    A null or empty text fails for its length.  Null languages and sources are groups of
    their own.  Rows with a null or repeated ``doc_id`` are judged like any other.  Other
    columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = (text_statistics(documents.select("doc_id", "text", "lang", "source"))
            .withColumn("base_failed", failed)
            .withColumn("language", F.to_json(F.struct("lang"))).withColumn("whole", F.to_json(F.struct("lang", "source")))
            .drop("text", "lang", "source").checkpoint())
    judged = rows.where("not base_failed").select(
        "*", F.log(F.col("word_chars") / F.col("n_words")).alias("word_length"),
        F.sqrt(F.col("n_symbols") / F.col("n_words")).alias("symbols"),
        F.sqrt(F.col("n_dup_lines") / F.col("n_lines")).alias("dup_lines"),
        F.sqrt(F.col("n_repeat_words") / F.col("n_words")).alias("repeats"))
    grouped = judged.withColumnRenamed("whole", "group")
    results = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return (robust_distance(grouped).select(*results, "d2", (F.col("d2") <= CHI2_CUT).alias("kept"))
            .unionByName(rows.where("base_failed").select(
                *results, F.lit(None).cast("double").alias("d2"), F.lit(False).alias("kept"))))
