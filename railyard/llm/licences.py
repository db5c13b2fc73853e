"""Find licence notices in documents and name their family.

A notice may stand on one line or wrap over several, so passages are judged: a line, or as many neighbouring
lines as it takes to hold most word pairs of a notice.  A document whose whole text lacks them has no such
passage and is not looked at line by line.

A logistic regression over word pairs, trained on the notices below and on near misses, gives every passage
a probability for each family and for being no licence at all.  The probability a family must reach is set
on variants held back from training.  A prediction then has to be confirmed: the passage must hold most
word pairs of one of the family's notices.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.sources.tables import table_path
from railyard.storage import checkpointed

#: Notices by which authors put a work under a licence of each family.
NOTICES = {
    "apache": ("Licensed under the Apache License, Version 2.0",
               "This project is licensed under the terms of the Apache License 2.0",
               "Released under the Apache License, Version 2.0",
               "SPDX-License-Identifier: Apache-2.0"),
    "mit": ("Released under the MIT License", "Licensed under the MIT License",
            "This software is distributed under the terms of the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "SPDX-License-Identifier: MIT"),
    "gpl": ("This work is licensed under the GNU General Public License, version 3",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation",
            "Released under the GNU General Public License, version 2 or later",
            "Licensed under the GNU Lesser General Public License", "SPDX-License-Identifier: GPL-3.0-or-later"),
    "bsd": ("Licensed under the BSD 3-Clause License", "Released under the BSD License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "SPDX-License-Identifier: BSD-3-Clause"),
    "creative-commons": ("Licensed under CC BY-NC 4.0", "Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License",
                         "Released under CC0 1.0 Universal"),
    "mozilla": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Licensed under the Mozilla Public License, Version 2.0", "SPDX-License-Identifier: MPL-2.0"),
}
#: Made-up sentences that share words with notices but grant nothing.
NEAR_MISSES = (
    "He was licensed to drive under the terms of the old law", "The album was released under the name of the band",
    "The general public was free to enter the source of the river", "A license to fish is sold to any person over ten",
    "The software is free of charge for now, said the company", "Version 2.0 of the work is subject to the weather",
    "The permission is hereby refused", "The foundation as published by the university is free to modify it",
    "Use in source and target languages, with or without accents", "This program is on the air and you can listen to it",
    "The MIT campus is under the snow", "The Apache were a people of the plains", "In binary forms the number is 101",
)
NONE = "none"
#: Variants made of each text for training; each drops other words and gets other neighbours.
VARIANTS = 30
#: Share of a notice's word pairs that confirms a prediction.
CONFIRMED = 0.6


def words(text: Column) -> Column:
    """The words in lower case, without signs."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{Nd}]+"), lambda w: w != "")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``; a list of one gives the value a name, so that it is computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def word_pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring words, in lower case without signs."""
    return F.array_distinct(bind(words(text), lambda w: F.zip_with(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
        lambda a, b: F.concat(a, F.lit(" "), b))))


def training_texts(spark: SparkSession) -> DataFrame:
    """Variants of notices and near misses: ``family, text, held_back``."""
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts] + [(NONE, text) for text in NEAR_MISSES]
    around = F.element_at(F.array(*map(F.lit, NEAR_MISSES)), F.pmod(F.hash("text", "variant"), F.lit(len(NEAR_MISSES))) + 1)
    kept = F.array_join(F.filter(F.split("text", " "), lambda w: F.pmod(F.xxhash64(w, "variant"), F.lit(12)) > 0), " ")
    return (spark.createDataFrame(rows, "family string, text string")
            .withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))))
            .select("family", F.when(F.col("variant") == 0, F.col("text")).when(F.col("variant") % 2 == 0, kept)
                    .otherwise(F.concat_ws(". ", kept, around)).alias("text"), (F.col("variant") % 5 == 4).alias("held_back")))


def train(spark: SparkSession) -> tuple[list[str], dict[str, list[float]], list[float], float]:
    """Families, weights of every word pair per family, intercepts, and the probability that a family must reach."""
    families = [*NOTICES, NONE]
    texts = spark.createDataFrame([(t,) for notices in NOTICES.values() for t in notices], "text string")
    known = sorted(r.pair for r in texts.select(F.explode(word_pairs(F.col("text"))).alias("pair")).distinct().collect())
    place = F.array(*map(F.lit, known))
    texts = checkpointed(training_texts(spark).withColumn("pairs", word_pairs(F.col("text"))).coalesce(1), "licence-training")
    rows = (texts.select("held_back", (F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1).cast("double").alias("label"),
                    array_to_vector(F.transform(place, lambda p: F.array_contains("pairs", p).cast("double"))).alias("features"))).cache()
    model = LogisticRegression(family="multinomial", regParam=0.002, standardization=False, maxIter=30, tol=1e-3).fit(rows.filter("not held_back"))
    weights = model.coefficientMatrix.toArray().T.tolist()
    none = len(families) - 1
    doubtful = (model.transform(rows.filter(f"held_back and label = {none}"))
                .select(F.array_max(F.slice(vector_to_array("probability"), 1, none)).alias("p")))
    least = doubtful.agg(F.percentile("p", 0.99)).first()[0]
    rows.unpersist()
    return families, dict(zip(known, weights)), model.interceptVector.toArray().tolist(), max(0.5, least)


def passages(lines: Column, notices: Column) -> Column:
    """Where notices stand in ``lines`` (structs ``paragraph, text, words``, none without words): structs ``first, last``.

    A passage starts at a line and ends with the first one by which it holds enough of a notice.  It starts later
    if it does without its first line, unless the notice's wording runs on from that line to the next; it goes
    on for as long as the wording runs on.
    """
    longest = max(len(re.findall(r"\w+", t)) for texts in NOTICES.values() for t in texts)
    joined = lambda a, b: word_pairs(F.array_join(F.transform(F.slice(lines, a, b - a + 1), lambda x: x["text"]), "\n"))
    held = lambda a, b: bind(joined(a, b), lambda pairs: F.filter(notices, lambda n: holds(pairs, n)))
    between = lambda a, b: F.aggregate(F.slice(lines, a + 1, F.greatest(b - a - 1, F.lit(0))), F.lit(0), lambda n, x: n + F.size(x["words"]))
    up_to = lambda a: F.sequence(a, F.least(F.size(lines), a + longest - 1))

    def runs_on(at: Column, by: Column) -> Column:
        pair = F.concat_ws(" ", F.element_at(F.get(lines, at - 1)["words"], -1), F.get(F.get(lines, at)["words"], F.lit(0)))
        return F.exists(by, lambda n: F.array_contains(n["pairs"], pair))

    def whole(first: Column, enough: Column, by: Column) -> Column:
        needed = (first == enough) | runs_on(first, by) | (F.size(held(first + 1, enough)) == 0)
        last = F.aggregate(up_to(enough), enough, lambda end, at: F.when((end == at) & runs_on(at, by), at + 1).otherwise(end))
        return F.when(needed, F.struct(first.alias("first"), last.alias("last")))

    def starting(first: Column) -> Column:
        enough = F.aggregate(up_to(first), F.lit(None).cast("int"), lambda end, at: F.when(end.isNotNull(), end).when(
            (between(first, at) < longest) & (F.size(held(first, at)) > 0), at))
        return bind(enough, lambda end: F.when(end.isNotNull(), bind(held(first, end), lambda by: whole(first, end, by))))

    found = F.filter(F.transform(F.sequence(F.lit(1), F.size(lines)), starting), lambda x: x.isNotNull())
    # A later start within a passage is part of it; only on its last line may another notice begin.
    apart = lambda taken, x: (F.size(taken) == 0) | (
        (x["first"] >= F.element_at(taken, -1)["last"]) & (x["last"] > F.element_at(taken, -1)["last"]))
    return F.aggregate(found, F.array().cast("array<struct<first:int,last:int>>"),
                       lambda taken, x: F.when(apart(taken, x), F.concat(taken, F.array(x))).otherwise(taken))


def holds(pairs: Column, notice: Column) -> Column:
    """Whether enough of the notice's word pairs are among ``pairs``."""
    return F.size(F.array_intersect(notice["pairs"], pairs)) / F.size(notice["pairs"]) >= CONFIRMED


def find_licences(docs: DataFrame) -> DataFrame:
    """One row per licence notice: ``doc_id, paragraph, family, probability, confirmed_by, text``.

    ``paragraph`` is the number of the notice's first line, from 0; ``text`` has all its lines, without those that
    hold no word; ``confirmed_by`` is the notice that resembles it most.  NULL, empty and ordinary texts have no
    rows; repeated rows are searched each; other columns are not carried.
    """
    families, weights, intercepts, least = train(docs.sparkSession)
    known = F.array(*map(F.lit, weights))
    notices = F.array(*[F.struct(F.lit(f).alias("family"), F.lit(t).alias("notice"), word_pairs(F.lit(t)).alias("pairs"))
                        for f, texts in NOTICES.items() for t in texts])
    likely = bind(F.array_intersect(word_pairs(F.col("text")), known), lambda pairs: F.filter(notices, lambda n: holds(pairs, n)))
    # What a generator returns is computed once; a filter on a plain column would compute it again.
    some = docs.select("doc_id", "text", F.explode(F.array(likely)).alias("likely")).filter(F.size("likely") > 0)
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        i.alias("paragraph"), line.alias("text"), words(line).alias("words"))), lambda x: F.size(x["words"]) > 0)
    notice_lines = lambda x, of: F.slice(of, x["first"], x["last"] - x["first"] + 1)
    found = some.select("doc_id", F.inline(bind(lines, lambda of: F.transform(passages(of, F.col("likely")), lambda x: F.struct(
        F.get(of, x["first"] - 1)["paragraph"].alias("paragraph"),
        F.array_join(F.transform(notice_lines(x, of), lambda line: line["text"]), "\n").alias("text"))))))
    found = found.select("*", F.explode(F.array(F.array_intersect(word_pairs(F.col("text")), known))).alias("pairs"))

    table = F.create_map(*[x for pair, w in weights.items() for x in (F.lit(pair), F.array(*map(F.lit, w)))])
    rows = found.withColumn("weights", F.transform("pairs", lambda p: F.element_at(table, p)))
    score = lambda k: F.aggregate("weights", F.lit(intercepts[k]), lambda total, w: total + w[k])
    scored = rows.withColumn("odds", F.array(*[F.exp(score(k)) for k in range(len(families))]))
    total = reduce(add, [F.col("odds")[k] for k in range(len(families))])
    best = scored.withColumn("best", F.array_max(F.array(*[
        F.struct((F.col("odds")[k] / total).alias("probability"), F.lit(name).alias("family")) for k, name in enumerate(families)])))
    likeness = F.array_max(F.transform(F.filter(notices, lambda n: n["family"] == F.col("best.family")), lambda n: F.struct(
        (F.size(F.array_intersect(n["pairs"], F.col("pairs"))) / F.size(n["pairs"])).alias("share"), n["notice"].alias("notice"))))
    return (best.filter((F.col("best.family") != NONE) & (F.col("best.probability") >= least)).withColumn("like", likeness)
            .filter(F.col("like.share") >= CONFIRMED)
            .select("doc_id", "paragraph", "best.family", "best.probability", F.col("like.notice").alias("confirmed_by"), "text"))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(spark.read.parquet(table_path(tables, "documents")))
