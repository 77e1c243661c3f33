"""Licence statements in documents, by a trained paragraph classifier.

All of it is DataFrame functions and Spark ML: no Python runs on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.common import saved

UNKNOWN = "unknown"  # a licence, but none of the families
ORDINARY = "ordinary"  # no licence at all
# Wording by which each licence family is usually named in a text.
TEMPLATES = (
    ("mit", "MIT License"),
    ("mit", "The MIT License (MIT)"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "The software is provided as is, without warranty of any kind, express or implied"),
    ("mit", "Including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement"),
    ("mit", "Lizenziert unter der MIT-Lizenz."),
    ("mit-or-apache", "Dual MIT/Apache-2.0."),
    ("mit-or-apache", "Available under MIT or Apache-2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Apache License 2.0"),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    ("apache", "Lizenziert unter der Apache-Lizenz, Version 2.0."),
    ("apache", "You may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("gpl", "GNU General Public License v3.0"),
    ("gpl", "Licensed under the GPL."),
    ("gpl", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("gpl", "SPDX-License-Identifier: GPL-2.0-only"),
    ("gpl", "GPLv3 or later."),
    ("gpl", "GPLv2 or later."),
    ("lgpl", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    ("lgpl", "GNU Lesser General Public License v2.1"),
    ("agpl", "GNU Affero General Public License v3.0"),
    ("agpl", "Licensed under the GNU Affero General Public License, version 3."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("mpl", "Mozilla Public License 2.0"),
    ("bsd", "BSD 3-Clause License"),
    ("bsd", "SPDX-License-Identifier: BSD-3-Clause"),
    ("bsd", "Released under the BSD 3-Clause License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted under this license"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "Available under CC BY 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("public-domain", "This work is dedicated to the public domain under CC0 1.0."),
    ("public-domain", "This is free and unencumbered software released into the public domain."),
    ("reserved", "All rights reserved."),
    ("reserved", "Copyright. All rights reserved. No part of this work may be reproduced without permission."),
)
# Ways to name a licence; the classifier learns them with other names filled in.
NAMINGS = (
    "Released under the {} License.", "Licensed under the {}.", "Licensed under {} terms.", "Distributed under the {}.",
    "This file is subject to {} terms.", "This work is subject to the terms of the {} License.", "Available under {}.",
    "{} License", "License: {}", "SPDX-License-Identifier: {}", "Lizenziert unter der {}-Lizenz.", "Lizenz: {}",
    "Es gilt die {} Lizenz.", "Es gilt eine eigene Lizenz.", "A separate license applies.",
    "The use of this software is governed by the {} license agreement.", "Copyright {}.", "Permission to copy and redistribute {} is granted.",
)


def word_list(text: Column) -> Column:
    """Lower-case words; a dot or hyphen stays within a word, as in 2.0 and by-nc."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), 0)


def telling_words(least_similar: float) -> list[str]:
    """The longest words of the templates, as many as it takes.

    Without them, less than ``least_similar`` of each template is left. So a text
    that lacks them all can't contain that much of one.
    """
    telling: set[str] = set()
    for text in [*(text for _, text in TEMPLATES), *(text.replace("{}", "") for text in NAMINGS)]:
        words = re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", text.lower())
        parts = {(w,) for w in words} | set(zip(words, words[1:]))
        for word in sorted(set(words), key=lambda w: (-len(w), w)):
            if sum(telling.isdisjoint(x) for x in parts) < least_similar * max(len(parts), 3):
                break
            telling.add(word)
    return sorted(telling)


def may_be_licence(words: Column, least_similar: float) -> Column:
    """False only for paragraphs that can't be as similar as ``least_similar`` to any template or way to name a licence.

    A long paragraph has to contain a telling word. One that is shorter than a
    template may lie within it without any, as "CC BY 4.0" does; then that share of
    its words and word pairs is known. An unknown word makes half a pair unknown at least.
    """
    texts = [word_set(text.replace("{}", "")) for text in [*(text for _, text in TEMPLATES), *NAMINGS]]
    known = F.size(F.array_intersect(words, F.array(*map(F.lit, sorted(set().union(*texts))))))
    own = F.size(F.array_distinct(words))
    unknown = 1.5 * (own - known)
    within = (own <= max(map(len, texts))) & (known > 1) & (unknown <= (1 - least_similar) * (own + F.size(words) - 1))
    return F.arrays_overlap(words, F.array(*map(F.lit, telling_words(least_similar)))) | within


def word_set(text: str) -> set[str]:
    return set(re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", text.lower()))


def with_phrases(rows: DataFrame) -> DataFrame:
    """``rows`` with ``grams``: runs of one to three words, a ``*`` for any word that no template or way to name a licence has.

    So the names of licences and the text around them don't matter.
    """
    texts = " ".join([*(text for _, text in TEMPLATES), *NAMINGS]).lower()
    known = F.array(*map(F.lit, sorted(set(re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", texts)))))
    told = F.transform("words", lambda w: F.when(F.array_contains(known, w), w).otherwise("*"))
    # Exploded, they are found once, not again for each run.
    return rows.select("*", F.explode(F.array(told)).alias("told")).withColumn("grams", n_grams(F.col("told"))).drop("told")


def n_grams(words: Column, most: int = 3) -> Column:
    """All runs of one to ``most`` words."""
    def of(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - n + 1)
        return F.when(F.size(words) >= n, F.transform(starts, lambda k: F.array_join(F.slice(words, k, n), " "))).otherwise(
            F.array().cast("array<string>"))

    return F.concat(*(of(n) for n in range(1, most + 1)))


@dataclass(frozen=True)
class LicenceModel:
    features: HashingTF
    classifier: LogisticRegressionModel
    families: list[str]
    threshold: float
    templates: DataFrame


def training_paragraphs(spark: SparkSession, others: DataFrame) -> DataFrame:
    """(family, words): templates, ways to name other licences, and what only looks like them.

    ``others`` has the words of ordinary paragraphs. Templates are given whole,
    one word short and within other text. An ordinary paragraph stays one with a
    few words of a template in it, so that no single word makes a licence.
    """
    given = spark.createDataFrame(TEMPLATES, "family string, text string").select("family", word_list(F.col("text")).alias("words"))
    size = F.size("words")
    whole = given.select("family", F.explode(F.array_repeat("words", 5)).alias("words"))
    short = given.where(size > 3).select("family", "words", F.explode(F.sequence(F.lit(1), size)).alias("k")).select(
        "family", F.concat(F.slice("words", F.lit(1), F.col("k") - 1), F.slice("words", F.col("k") + 1, size)).alias("words"))

    def dealt(rows: DataFrame, salt: int, parts: int) -> DataFrame:
        return rows.withColumn("n", F.pmod(F.xxhash64(F.lit(salt), "more"), F.lit(parts)))

    def numbered(texts: Sequence[str]) -> DataFrame:
        rows = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
        return rows.select("n", word_list(F.col("text")).alias("words"), "text")

    texts = [text for _, text in TEMPLATES]
    families = F.array(*[F.lit(f) for f, _ in TEMPLATES])
    family = F.get(families, F.col("n").cast("int"))
    within = dealt(others, 1, 2 * len(texts)).join(F.broadcast(numbered(texts)), "n").select(
        family.alias("family"), F.concat("words", F.slice("more", 1, 12)).alias("words"))
    name = F.array_join(F.slice("more", 1, 2), " ")
    rest = F.slice("more", F.lit(3), F.when(F.xxhash64("more") % 2 == 0, 12).otherwise(0))  # every other one goes on
    named = dealt(others, 2, 2 * len(NAMINGS)).join(F.broadcast(numbered(NAMINGS)), "n").select(
        F.lit(UNKNOWN).alias("family"), F.concat(word_list(F.replace("text", F.lit("{}"), name)), rest).alias("words"))
    few = F.filter("words", lambda w: F.pmod(F.xxhash64(w, "more"), F.greatest(F.size("words") / 2, F.lit(1)).cast("int")) == 0)
    touched = dealt(others, 3, len(texts)).join(F.broadcast(numbered(texts)), "n").select(
        F.lit(ORDINARY).alias("family"), F.concat("more", F.slice(few, 1, 2)).alias("words"))
    return reduce(DataFrame.unionByName, (whole, short, within, named, touched))


def plain_words(others: DataFrame) -> DataFrame:
    return others.select(F.lit(ORDINARY).alias("family"), F.col("more").alias("words"))


def fit_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", most_others: int = 2000) -> LicenceModel:
    """Learn from the templates and at most ``most_others`` ordinary paragraphs of ``docs``.

    These are whole paragraphs of any length, those with the smallest hashes, so
    the model is the same on every run. Paragraphs that hold half of a template,
    or of a way to name a licence, aren't ordinary. A paragraph counts as a
    licence above the probability that one in a hundred of the ordinary ones
    exceeds, and above one half; a quarter of them is kept aside to find it.
    """
    spark = docs.sparkSession
    texts = [*TEMPLATES, *((UNKNOWN, text.replace("{}", "\n")) for text in NAMINGS)]
    texts = saved(spark.createDataFrame(texts, "family string, text string").select(
        "family", F.array_distinct(n_grams(word_list(F.col("text")), 2)).alias("parts")))
    lines = docs.select(F.col(id_column).alias("id"), F.explode(F.split(F.col(text_column), "\n")).alias("text")).where(F.trim("text") != "")
    # The id is hashed too, so that copies of one line can't fill the sample.
    lines = lines.select("text", F.xxhash64("id", "text").alias("h")).orderBy("h", "text").limit(most_others)
    others = saved(lines.dropDuplicates(["text"]).select(F.explode(F.array(word_list(F.col("text")))).alias("more")).where(F.size("more") > 0))
    own = F.array_distinct(n_grams(F.col("more"), 2))
    holds = F.size(F.array_intersect("parts", "own")) >= F.greatest(F.size("parts"), F.lit(3)) / 2
    others = saved(others.withColumn("own", own).join(F.broadcast(texts), holds, "left_anti").drop("own"))
    features = HashingTF(numFeatures=1 << 12, inputCol="grams", outputCol="features", binary=True)
    rows = training_paragraphs(spark, others)
    families = [ORDINARY, UNKNOWN, *sorted({f for f, _ in TEMPLATES})]
    ordinary = plain_words(others)
    rows = rows.withColumn("aside", F.lit(False)).unionByName(ordinary.withColumn("aside", F.pmod(F.xxhash64("words"), F.lit(4)) == 0))
    rows = rows.withColumn("label", (F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1).cast("double"))
    # A few thousand rows: in one part, each of the many passes is one short task.
    rows = saved(features.transform(with_phrases(rows)).select(
        "words", "label", "features", "aside").coalesce(1))
    aside = F.col("aside")
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=25).fit(rows.where(~aside))
    licence = 1 - F.get(vector_to_array("probability"), F.lit(0))
    edge = model.transform(rows.where(aside)).agg(F.percentile_approx(licence, 0.99)).first()[0]
    namings = texts.where(F.col("family") == UNKNOWN).collect()
    templates = texts.where(F.col("family") != UNKNOWN).groupBy("family").agg(F.collect_list("parts").alias("own"))
    # One row: the templates of each family, in the order of ``families``.
    templates = templates.agg(F.transform(F.sort_array(F.collect_list(F.struct("family", "own"))), lambda x: x["own"]).alias("templates")).withColumn(
        "namings", F.array(*[F.array(*map(F.lit, r["parts"])) for r in namings]))
    return LicenceModel(features, model, families, max(edge or 0.0, 0.5), templates)


def licence_paragraphs(docs: DataFrame, model: LicenceModel, id_column: str = "doc_id", text_column: str = "text",
                       least_similar: float = 0.5) -> DataFrame:
    """(doc_id, paragraph, family, probability, similarity, statement): one row for each licence paragraph.

    Paragraphs are lines, counted from 0. All are classified but those that can't
    be similar enough to any template (see ``may_be_licence``).
    Reported are those whose probability of being a licence is above the
    calibrated threshold. The family is the likeliest of those with a template of
    whose words and word pairs the paragraph contains ``least_similar``, or which
    contains it to that share; if there is none, it is ``unknown`` if the paragraph
    is as similar to one of the ways to name a licence, and left out if not.
    Null and empty texts have no paragraphs; repeated rows and null ids are
    scanned like any others.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    lines = rows.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "statement"))
    # Exploded, the words are found once, not again in each expression that uses them.
    lines = lines.select("*", F.explode(F.array(word_list(F.col("statement")))).alias("words")).where(F.size("words") > 0)
    near = lines.where(may_be_licence(F.col("words"), least_similar))
    scored = model.classifier.transform(model.features.transform(with_phrases(near)))
    scored = scored.withColumn("chances", vector_to_array("probability"))
    best = scored.withColumn("probability", 1 - F.get("chances", F.lit(0))).where(F.col("probability") > model.threshold)
    best = best.crossJoin(F.broadcast(model.templates)).select("*", F.explode(F.array(F.array_distinct(n_grams(F.col("words"), 2)))).alias("parts"))
    share = lambda t: F.size(F.array_intersect(t, F.col("parts"))) / F.greatest(F.least(F.size(t), F.size("parts")), F.lit(3))
    similar = lambda templates: F.coalesce(F.array_max(F.transform(templates, share)), F.lit(0.0))
    best = best.withColumns({"similar": F.transform("templates", similar), "named": similar(F.col("namings"))})
    fitting = F.zip_with(F.slice("chances", 3, len(model.families)), "similar", lambda chance, x: F.when(x >= least_similar, chance))
    best = best.withColumn("likeliest", F.coalesce(F.array_position(fitting, F.array_max(fitting)), F.lit(0)).cast("int"))
    known = F.col("likeliest") > 0
    family = F.get(F.array(*map(F.lit, [UNKNOWN, *model.families[2:]])), F.col("likeliest"))
    similarity = F.when(known, F.get("similar", F.col("likeliest") - 1)).otherwise(F.array_max("similar"))
    return best.where(known | (F.col("named") >= least_similar)).select(
        "doc_id", "paragraph", family.alias("family"), "probability", similarity.alias("similarity"), "statement")
