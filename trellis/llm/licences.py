"""Licence notices in texts: a trained paragraph classifier, confirmed by comparison with templates.

A multinomial logistic regression over sparse word n-grams tells the families
apart. It learns from the notices below, from parts of them, and from other
paragraphs, which form the unknown class: a bounded sample of the corpus, sentences that use
the same words without granting anything, and notices turned into their opposite. The least
probability for a verdict is set on held-back training rows. A verdict stands only if the
paragraph shares most of its word pairs with a template of that family, and no less than with any other.

Every paragraph is classified. A paragraph ends at a blank line or at a line that ends a
sentence, so lines wrapped within a sentence are read as one. Notices of one family
in paragraphs that follow each other are one notice, reported at the first of them.

NULL and empty texts have no notices, and an empty table gives no rows. A notice that stands at several
places is reported each time, for each row of a repeated doc_id. Other columns than doc_id and text are ignored.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "unknown"
WORD = r"[a-z0-9]++(?:[.-][a-z0-9]++)*+"
FEATURES = 1 << 12
#: Ordinary paragraphs of the corpus in the training set, at most.
ORDINARY = 500
#: Share of word pairs, of the shorter side, that a notice and its template have in common.
LEAST_COMMON = 0.6

#: Usual notices of each family, as their stewards ask for them or as they are commonly shortened.
TEMPLATES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Licensed under the MIT License."),
    ("mit", "This project is licensed under the terms of the MIT license."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("apache", "Released under the Apache 2.0 license."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "Released under the GNU GPL license, version 2 or later."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("agpl", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("agpl", "Released under the GNU AGPL license, version 3 or later."),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("lgpl", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("bsd", "Released under the BSD 3-Clause License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("mpl", "Licensed under the Mozilla Public License, version 2.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("isc", "Released under the ISC License."),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("epl", "Licensed under the Eclipse Public License, version 2.0."),
    ("public-domain", "This is free and unencumbered software released into the public domain."),
    ("public-domain", "This work has been dedicated to the public domain under the CC0 license."),
    ("reserved", "Copyright. All rights reserved."),
    ("reserved", "All rights reserved. No part of this publication may be reproduced without the prior written permission of the publisher."),
)
#: Sentences with the same words that are no notices.
OTHER = (
    "You need a driving licence to rent a car.",
    "The council may revoke the licence of any taxi driver.",
    "She passed her licence exam under the old rules in version two of the course.",
    "Copyright law protects authors for many years after their death.",
    "The museum put the painting on public display.",
    "The restaurant was licensed to sell wine and beer.",
    "Which license should I choose for my project?",
    "Apache helicopters were seen over the general area in public.",
    "Students at MIT released a new study under the guidance of their teacher.",
    "He works in the public domain of politics and law.",
)
#: What turns a notice into its opposite: words of a notice and what replaces them.
OPPOSITES = (("icensed under", "icensed neither under"), ("eleased under", "eleased neither under"), (" is ", " is not "), ("icensed under", "icensed no longer under"))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _grams(text: Column, words: Column | None = None) -> Column:
    """Words and word pairs, in small letters, each once. `words` are those of the text, if at hand."""
    words = _words(text) if words is None else words
    after = F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))
    pairs = F.filter(F.zip_with(words, after, lambda a, b: F.concat(a, F.lit(" "), b)), lambda p: p.isNotNull())
    return F.array_distinct(F.concat(words, pairs))


def _pairs(grams: Column) -> Column:
    return F.filter(grams, lambda g: g.contains(" "))


OTHER_ROWS = tuple((UNKNOWN, t) for t in OTHER) + tuple((UNKNOWN, t.replace(old, new)) for _, t in TEMPLATES for old, new in OPPOSITES if old in t)


def _template_pairs(text: str) -> list[str]:
    words = re.findall(WORD, text.lower())
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def training_rows(spark: SparkSession, ordinary: DataFrame) -> DataFrame:
    """(family, text, held): templates, word windows of them, other sentences and ordinary paragraphs.

    `held` rows are kept back for setting the least probability.
    """
    rows = []
    plain = lambda text: f" {' '.join(re.findall('[a-z0-9.]+', text.lower()))} "
    for family, text in TEMPLATES + tuple((UNKNOWN, t) for t in OTHER):
        # Parts that notices of other families hold too say nothing about the family.
        others = [plain(t) for f, t in TEMPLATES if f != family]
        words = text.split()
        for size in {len(words), 8, 12, 20}:
            parts = [(i, " ".join(words[i : i + size])) for i in range(len(words) - size + 1)]
            rows += [(family, part, i % 4 == 3) for i, part in parts if not any(plain(part) in o for o in others)]
    # The turned word must stay in the part for it to mean the opposite.
    for _, text in TEMPLATES:
        turned = [text.replace(old, new) for old, new in OPPOSITES if old in text]
        for opposite in [*turned, *(f"{start} {text[0].lower()}{text[1:]}" for start in ("It is not true that", "This was never"))]:
            rows += [(UNKNOWN, opposite, False), (UNKNOWN, " ".join(opposite.split()[:14]), False)]
    made = spark.createDataFrame(rows, "family string, text string, held boolean")
    return made.unionByName(ordinary.select(F.lit(UNKNOWN).alias("family"), "text", (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("held")))


class Classifier:
    """The fitted model, its family names and the least probability for a verdict."""

    def __init__(self, model: LogisticRegressionModel, families: list[str], least: float):
        self.model, self.families, self.least = model, families, least

    @staticmethod
    def vectors(rows: DataFrame) -> DataFrame:
        """Features of the `grams` that notices hold; no others tell a notice from other text."""
        known = F.lit(sorted({g for _, t in TEMPLATES + OTHER_ROWS for g in [*re.findall(WORD, t.lower()), *_template_pairs(t)]}))
        rows = rows.withColumn("grams", F.array_intersect("grams", known))
        return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(rows)

    @classmethod
    def fit(cls, rows: DataFrame) -> Classifier:
        families = sorted({f for f, _ in TEMPLATES} | {UNKNOWN})
        label = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
        # A few thousand short rows; one partition spares every training step a round of tiny tasks.
        ready = cls.vectors(rows.select("family", "held", label.alias("label"), _grams(F.col("text")).alias("grams"))).coalesce(1).persist()
        model = LogisticRegression(regParam=0.001, maxIter=60, family="multinomial").fit(ready.where(~F.col("held")))
        judged = model.transform(ready.where("held")).select(
            (F.col("prediction") == F.col("label")).alias("right"), F.array_max(vector_to_array("probability")).alias("p"),
            F.col("prediction").cast("int").alias("found"),
        )
        # The smallest probability above which at most one in a hundred held-back verdicts is wrong.
        least, wrong, seen = 0.5, 0, 0
        for r in judged.where(F.col("found") != families.index(UNKNOWN)).orderBy(F.desc("p")).collect():
            seen, wrong = seen + 1, wrong + (not r.right)
            if wrong > max(1, seen // 100):
                least = max(least, r.p)
                break
        ready.unpersist()
        return cls(model, families, least)


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, row (a number for each row of `docs`), paragraph (its number) and text of all paragraphs with a word."""
    # A line break within a sentence is white space.
    joined = F.regexp_replace("text", r"(?<![.!?:\s])[ \t\r]*\n(?=[ \t]*\S)", " ")
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), joined.alias("text"))
    split = rows.select("doc_id", "row", F.posexplode(F.split("text", r"\s*\n\s*")).alias("paragraph", "text"))
    return split.where(F.col("text") != "")


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph, family, probability, similarity and notice text of every licence notice."""
    spark = docs.sparkSession
    # Picked by hash, so that every run learns the same.
    first = docs.select(F.substring_index("text", "\n", 1).alias("text")).where(F.length("text") > 0)
    # As literals; an expression over the templates would be worked out again for every row.
    known = F.array(*[F.struct(F.lit(f).alias("family"), F.lit(_template_pairs(t)).alias("pairs")) for f, t in TEMPLATES])
    common = lambda t, pairs: F.size(F.array_intersect(t["pairs"], pairs)) / F.greatest(F.least(F.size(t["pairs"]), F.size(pairs)), F.lit(1))
    ordinary = first.orderBy(F.xxhash64("text"), "text").limit(ORDINARY)
    own = _pairs(_grams(F.col("text")))
    # Notices among them must not be learned as unknown.
    ordinary = ordinary.where(~F.exists(known, lambda t: common(t, own) >= LEAST_COMMON))
    classifier = Classifier.fit(training_rows(spark, ordinary))
    split = paragraphs(docs).withColumn("words", _words(F.col("text")))
    rows = Classifier.vectors(split.withColumn("grams", _grams(F.col("text"), F.col("words"))).drop("words"))
    found = classifier.model.transform(rows).select(
        "doc_id", "row", "paragraph", "text", _pairs(F.col("grams")).alias("pairs"), F.array_max(vector_to_array("probability")).alias("probability"),
        F.get(F.array(*map(F.lit, classifier.families)), F.col("prediction").cast("int")).alias("family"),
        # Keeps the filter above the model; pushed below, it would compute everything anew for each condition.
        F.monotonically_increasing_id().alias("mark"),
    ).where((F.col("mark") >= 0) & (F.col("family") != UNKNOWN) & (F.col("probability") >= classifier.least))
    scores = F.transform(known, lambda t: F.struct(common(t, F.col("pairs")).alias("score"), (t["family"] == F.col("family")).alias("own")))
    closest = found.withColumn("closest", F.array_max(scores)).where((F.col("closest.score") >= LEAST_COMMON) & F.col("closest.own"))
    before = Window.partitionBy("row").orderBy("paragraph")
    goes_on = (F.lag("family").over(before) == F.col("family")) & (F.lag("paragraph").over(before) == F.col("paragraph") - 1)
    return closest.withColumn("goes_on", F.coalesce(goes_on, F.lit(False))).where(~F.col("goes_on")).select(
        "doc_id", "paragraph", "family", "probability", F.col("closest.score").alias("similarity"), F.col("text").alias("notice")
    )
