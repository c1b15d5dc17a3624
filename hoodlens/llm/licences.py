"""Licence notices found by a trained paragraph classifier.

A multinomial logistic regression over hashed words and word pairs tells licence families
from ordinary paragraphs.  It learns from known notices and from a bounded sample of the
corpus, which also sets how sure a prediction has to be.  A predicted family is then
confirmed by finding one of that family's notices in the paragraph.

Notices stand on a line of their own or are wrapped over several, so both single lines and
wrapped lines joined into paragraphs are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodlens.session import checkpoint_root

#: Common notices of each licence family, short ones and the headers and permissions of full texts.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
               "compliance with the License.", "SPDX-License-Identifier: Apache-2.0",
               "Unless required by applicable law or agreed to in writing, software distributed under the License is "
               "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT license.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:", "Copyright (c) the authors. Released under the MIT License. See the LICENSE file for details."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "Released under the GNU General Public License, version 2 or later.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License", "SPDX-License-Identifier: GPL-3.0-or-later",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
            "option) any later version."],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1.",
             "SPDX-License-Identifier: LGPL-2.1-only",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
             "(at your option) any later version."],
    "agpl": ["Licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0-only",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
             "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
             "your option) any later version."],
    "bsd": ["Released under the BSD 3-Clause License.", "Licensed under the BSD license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "SPDX-License-Identifier: MPL-2.0"],
    "cc-by": ["Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons "
                    "Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "cc-by-nc-nd": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons "
                    "Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "cc0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and "
            "related rights to this work."],
}
FAMILIES = ["unknown", *NOTICES]
HASHED_TERMS = 1 << 12


def _with_terms(rows: DataFrame) -> DataFrame:
    """Replaces ``text`` by ``terms``, its lower-case words and word pairs.

    The words are a column of their own, so that they are extracted only once.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat_ws(" ", a, b))
    return (rows.withColumn("words", words).withColumn("terms", F.concat("words", pairs))
            .drop("text", "words"))


def paragraphs(documents: DataFrame) -> DataFrame:
    """``(row, doc_id, passage, paragraph, whole, text)``: lines, and wrapped lines joined.

    A passage ends at a blank line or a line that ends a sentence.  Each of its lines is a
    row, and so is the passage (``whole``) if it has several.  ``paragraph`` and ``passage``
    are the numbers of their first lines from 0, ``row`` tells documents apart.
    """
    # Lines carry their number before a \x01, and \x02 ends a passage.
    lines = F.transform(F.split(F.translate("text", "\x01\x02", "  "), r"\n"), lambda x, i: F.when(
        x.rlike(r"[\p{L}\p{N}]"),
        F.concat(i.cast("string"), F.lit("\x01"), x, F.when(x.rlike(r"[.!?:;][^\p{L}\p{N}]*$"), "\x02").otherwise("")))
        .otherwise("\x02"))
    number = lambda x: F.regexp_extract(x, "([0-9]+)\x01", 1).cast("int")
    return (documents.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                             F.explode(F.split(F.array_join(lines, "\n"), "\x02")).alias("joined"))
            .where(F.col("joined").contains("\x01"))
            .select("row", "doc_id", number(F.col("joined")).alias("passage"), F.trim(F.col("joined"), F.lit("\n")).alias("joined"))
            .withColumn("parts", F.split("joined", "\n"))
            .select("row", "doc_id", "passage", F.explode(F.when(F.size("parts") > 1, F.concat("parts", F.array("joined")))
                                                          .otherwise(F.col("parts"))).alias("text"))
            .select("row", "doc_id", "passage", number(F.col("text")).alias("paragraph"),
                    F.col("text").contains("\n").alias("whole"), F.regexp_replace("text", "[0-9]+\x01", "").alias("text")))


@dataclass(frozen=True)
class LicenceClassifier:
    """A fitted model and the probability below which a paragraph stays unknown."""

    model: LogisticRegressionModel
    least_probability: float

    def predict(self, rows: DataFrame) -> DataFrame:
        """Adds ``family`` and ``probability`` to rows with ``terms``."""
        hashed = HashingTF(inputCol="terms", outputCol="features", numFeatures=HASHED_TERMS, binary=True)
        scored = self.model.transform(hashed.transform(rows))
        best = F.array_max(F.transform(F.slice(vector_to_array("probability"), 2, len(NOTICES)),
                                       lambda p, i: F.struct(p.alias("p"), i.alias("i"))))
        return (scored.withColumn("best", best)
                .withColumn("probability", F.col("best")["p"])
                .withColumn("family", F.coalesce(
                    F.when(F.col("probability") >= self.least_probability,
                           F.get(F.array(*map(F.lit, NOTICES)), F.col("best")["i"])), F.lit("unknown")))
                .select(*rows.columns, "family", "probability"))


def fit(documents: DataFrame, sample_rows: int = 4000, false_alarms: float = 0.001) -> LicenceClassifier:
    """Train on ``NOTICES`` and at most ``sample_rows`` paragraphs of ``documents``.

    Sampled paragraphs that mention a licence at all are left out.  Half of the sample
    trains the unknown class; the other half sets the probability that no more than
    ``false_alarms`` of ordinary paragraphs reach.
    """
    checkpoint_root(documents.sparkSession)
    spark = documents.sparkSession
    known = spark.createDataFrame([(float(FAMILIES.index(f)), n) for f, texts in NOTICES.items() for n in texts],
                                  "label double, text string")
    first = documents.select("doc_id", F.xxhash64("doc_id").alias("draw")).orderBy("draw", "doc_id").limit(sample_rows)
    plain = (paragraphs(documents.join(F.broadcast(first.select("doc_id").distinct()), "doc_id"))
             .where(~F.col("text").rlike("(?i)licen[sc]|copyright|redistribut|permission|creative commons"))
             .withColumn("draw", F.xxhash64("doc_id", "paragraph", "text")).orderBy("draw").limit(sample_rows)
             .select("text", (F.col("draw") % 2 == 0).alias("train")))
    plain = _with_terms(plain).withColumn("label", F.lit(0.0)).coalesce(1).checkpoint()
    examples = (_with_terms(known).withColumn("weight", F.lit(20.0))
                .union(plain.where("train").select("label", "terms", F.lit(1.0))).coalesce(1).checkpoint())
    hashed = HashingTF(inputCol="terms", outputCol="features", numFeatures=HASHED_TERMS, binary=True)
    model = LogisticRegression(family="multinomial", weightCol="weight", regParam=0.002, maxIter=15,
                               standardization=False).fit(hashed.transform(examples))
    trial = LicenceClassifier(model, 0.0).predict(plain.where("not train"))
    level = trial.agg(F.percentile_approx("probability", 1 - false_alarms, 10000)).first()[0]
    return LicenceClassifier(model, max(0.4, level or 0.0))


def licence_notices(documents: DataFrame, classifier: LicenceClassifier, least_match: float = 0.6) -> DataFrame:
    """Licence notices in ``documents(doc_id, text)``, one row per paragraph that is one.

    Returns ``doc_id``, ``paragraph`` (the number of its first line from 0), ``family``,
    ``probability`` and ``match``, at least ``least_match``: the share of a notice's words
    and word pairs that the paragraph has, or of those that only this family's notices use,
    if that is less.  Text around a notice does not count against it.  Wrapped lines are
    reported as one notice unless one of them is a notice by itself.

    Null and empty texts have no paragraphs.  Rows with a null or repeated ``doc_id`` are
    searched like any other.  Other columns are ignored.
    """
    spark = documents.sparkSession
    notices = _with_terms(spark.createDataFrame([(f, n) for f, texts in NOTICES.items() for n in texts],
                                                "family string, text string"))
    own = (notices.select("family", F.explode("terms").alias("term")).groupBy("term")
           .agg(F.min("family").alias("family"), F.max("family").alias("last")).where("family = last")
           .groupBy("family").agg(F.collect_list("term").alias("own")))
    notices = (notices.join(own, "family").select("family", F.struct(
        F.array_distinct("terms").alias("all"), F.array_intersect("terms", "own").alias("own")).alias("notice"))
        .groupBy("family").agg(F.collect_list("notice").alias("notices")))
    found = (classifier.predict(_with_terms(paragraphs(documents)))
             # The join leaves out the unknown; a filter would be evaluated with the model once more.
             .join(F.broadcast(notices), "family"))
    share = lambda part: F.when(F.size(part) > 0, F.size(F.array_intersect("terms", part)) / F.size(part)).otherwise(0.0)
    match = F.array_max(F.transform("notices", lambda n: F.least(share(n["all"]), share(n["own"]))))
    matched = (found.select("row", "doc_id", "passage", "whole", F.col("paragraph").cast("long"), "family", "probability",
                            match.alias("match")).where(F.col("match") >= least_match))
    result = ["paragraph", "family", "probability", "match"]
    lines = F.filter("found", lambda x: ~x["whole"])
    return (matched.groupBy("row", "passage").agg(F.first("doc_id").alias("doc_id"),
                                                  F.collect_list(F.struct("whole", *result)).alias("found"))
            .select("doc_id", F.explode(F.when(F.size(lines) > 0, lines).otherwise(F.col("found"))).alias("n"))
            .select("doc_id", *[F.col("n")[c].alias(c) for c in result]))
