"""Licence notices in documents.

Every line of a text is a paragraph, and so are the lines over which a notice
is wrapped, taken together. A logistic regression on word n-grams,
sparse through its L1 penalty, tells licence families from each other and from
ordinary text. It learns from the notices below, and from a bounded sample of
the corpus's own paragraphs as ordinary text, each distinct one once and
without those that match a notice. A prediction stands if the
paragraph also holds most words of one of the family's notices. What looks
like a licence beyond a limit calibrated on ordinary paragraphs, but is no
known notice, is ``unknown``.

Only words that speak for a licence can lift a paragraph over the limit.
Paragraphs without any of them are left out before the model runs, which
changes no result.
"""

from __future__ import annotations

import json
import re

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.storing import stored

#: Names of each licence family, then its identifier in SPDX notices.
NAMES = {
    "apache": ["the Apache License", "Apache-2.0"],
    "mit": ["the MIT License", "MIT"],
    "isc": ["the ISC License", "ISC"],
    "bsd": ["the BSD License", "the BSD 3-Clause License", "BSD-3-Clause"],
    "gpl": ["the GNU General Public License", "the GNU GPL", "GPL-3.0"],
    "lgpl": ["the GNU Lesser General Public License", "the GNU LGPL", "LGPL-2.1"],
    "agpl": ["the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"],
    "mozilla": ["the Mozilla Public License", "MPL-2.0"],
    "eclipse": ["the Eclipse Public License", "EPL-2.0"],
    "boost": ["the Boost Software License", "BSL-1.0"],
    "creative-commons": ["CC BY", "CC BY-SA", "Creative Commons Attribution International License", "CC-BY-4.0"],
    "creative-commons-noncommercial": ["CC BY-NC", "CC BY-NC-SA", "Creative Commons Attribution-NonCommercial International License", "CC-BY-NC-4.0"],
    "public-domain": ["the Unlicense", "CC0-1.0"],
}
#: Notices of each family in other customary words.
TEXTS = {
    "apache": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "bsd": [
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    ],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License."],
    "lgpl": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License."],
    "agpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License."],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "eclipse": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."],
    "boost": ["Distributed under the Boost Software License, Version 1.0."],
    "creative-commons": ["CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "creative-commons-noncommercial": [
        "CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "all-rights-reserved": ["All rights reserved.", "Copyright 2024 by the author. All rights reserved."],
    "public-domain": ["This work is in the public domain.", "Dedicated to the public domain under CC0 1.0."],
}
NOTICES = {
    family: [
        *(f"Licensed under {name}." for name in NAMES.get(family, [])[:-1]),
        *(f"SPDX-License-Identifier: {name}" for name in NAMES.get(family, [])[-1:]),
        *texts,
    ]
    for family, texts in TEXTS.items()
}
ORDINARY = "none"
UNKNOWN = "unknown"

SAMPLE_DOCUMENTS = 2000
MIN_TEMPLATE_SHARE = 0.75
CALIBRATION_QUANTILE = 0.999
WRAPPED_LINES = 8
WRAPPED_CHARACTERS = 200


def _words(text: Column) -> Column:
    """Words in lower case. Version numbers aren't words: they tell no family."""
    return F.regexp_extract_all(F.lower(text), F.lit("([a-z][a-z0-9]*)"), 1)


def _grams(words: Column) -> Column:
    """The single words and pairs of neighbours of an array of words."""
    pairs = F.transform(words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1)))
    return F.concat(words, F.filter(pairs, lambda pair: pair.isNotNull()))


def _with_grams(paragraphs: DataFrame) -> DataFrame:
    """Add ``words`` and ``grams`` of ``paragraph``."""
    return paragraphs.withColumn("words", _words(F.col("paragraph"))).withColumn("grams", _grams(F.col("words")))


def _notice_words(notice: str) -> list[str]:
    return re.findall("[a-z][a-z0-9]*", notice.lower())


def _notice_grams(notice: str) -> list[str]:
    words = _notice_words(notice)
    return sorted({*words, *map(" ".join, zip(words, words[1:]))})


def _telling_words(notice: str) -> list[str]:
    """The words of a notice that the fewest families use, longest first."""
    families = [{word for text in texts for word in _notice_words(text)} for texts in NOTICES.values()]
    used = {word: sum(word in family for family in families) for word in _notice_words(notice)}
    return sorted((word for word in used if used[word] == min(used.values())), key=lambda word: (-len(word), word))


def _known_notices() -> Column:
    """The ``family``, ``words``, ``grams`` and ``telling`` words of all notices, as an array."""
    known = [
        {"family": family, "words": sorted(set(_notice_words(text))), "grams": _notice_grams(text), "telling": _telling_words(text)}
        for family, texts in NOTICES.items()
        for text in texts
    ]
    return F.from_json(F.lit(json.dumps(known)), "array<struct<family: string, words: array<string>, grams: array<string>, telling: array<string>>>")


def _holds_most(held: Column, wanted: Column) -> Column:
    return F.size(F.array_intersect(held, wanted)) >= MIN_TEMPLATE_SHARE * F.size(wanted)


def _needed_words() -> str:
    """Matches every text that can match a notice: without these words, too few of its telling words are left."""
    needed = set()
    for notice in sum(NOTICES.values(), []):
        telling = _telling_words(notice)
        needed |= set(telling[: int((1 - MIN_TEMPLATE_SHARE) * len(telling)) + 1])
    return r"(?i)(?<![a-z0-9])(?:" + "|".join(sorted(needed)) + r")(?![a-z0-9])"


def _matched_size(text: Column) -> Column:
    """The size of the longest notice of which a text holds most words, pairs of neighbours and telling words; null if there is none."""
    held = F.transform(F.array(_words(text)), _grams)  # an array of one, so that the words are found once
    known = _known_notices()
    matched = F.transform(held, lambda grams: F.filter(known, lambda notice: _holds_most(grams, notice["telling"]) & _holds_most(grams, notice["grams"])))
    return F.when(text.rlike(_needed_words()), F.array_max(F.transform(F.flatten(matched), lambda notice: F.size(notice["grams"]))))


def _matches_notice(text: Column) -> Column:
    return _matched_size(text).isNotNull()


def paragraphs_of(docs: DataFrame, pattern: str | None = None) -> DataFrame:
    """``doc_id``, ``line`` (from 0) and ``paragraph`` of each paragraph that isn't blank and matches ``pattern``.

    Lines that match a notice only together are one paragraph, at the first of
    them, even if the later ones match a notice of half its size.
    """
    wanted = pattern or r"\S"
    lines = F.col("lines")

    def joined(first: Column, n: Column) -> Column:
        return F.array_join(F.slice(lines, first + 1, n), "\n")

    def wrapped_from(line: Column, i: Column) -> Column:
        """How many lines from this one on are a wrapped notice; null if none are."""
        most = F.least(F.lit(WRAPPED_LINES), F.size(lines) - i)
        possible = (most > 1) & (F.length(line) < WRAPPED_CHARACTERS) & line.rlike(r"[A-Za-z0-9]") & joined(i, most).rlike(_needed_words())
        whole = F.filter(
            F.sequence(F.lit(2), most),
            lambda n: (F.length(joined(i, n - 1)) < WRAPPED_CHARACTERS)
            & ~joined(i, n).rlike(r"\n[^\p{L}\p{N}\n]*(\n|$)")
            & (_matched_size(joined(i, n)) >= 2 * F.coalesce(_matched_size(joined(i + 1, n - 1)), F.lit(0))),
        )
        return F.when(possible, F.when(~_matches_notice(line), F.get(whole, F.lit(0))))

    split = docs.select("doc_id", F.split("text", "\n").alias("lines"))
    starts = F.transform(lines, lambda line, i: F.struct(i.alias("line"), wrapped_from(line, i).alias("n")))
    split = split.withColumn("wrapped", F.filter(starts, lambda start: start["n"].isNotNull()))
    single = F.filter(
        F.transform(lines, lambda line, i: F.struct(i.alias("line"), line.alias("paragraph"))),
        lambda entry: entry["paragraph"].rlike(wanted)
        & ~F.exists("wrapped", lambda start: (entry["line"] >= start["line"]) & (entry["line"] < start["line"] + start["n"])),
    )
    together = F.transform("wrapped", lambda start: F.struct(start["line"].alias("line"), joined(start["line"], start["n"]).alias("paragraph")))
    together = F.filter(together, lambda entry: entry["paragraph"].rlike(wanted))
    return split.select("doc_id", F.explode(F.concat(single, together)).alias("entry")).select("doc_id", "entry.*")


class LicenceModel:
    """Vocabulary, classifier, class names and the calibrated limit."""

    def __init__(self, grams: CountVectorizerModel, classifier: LogisticRegressionModel, classes: list[str], limit: float):
        self.grams, self.classifier, self.classes, self.limit = grams, classifier, classes, limit

    def informative_pattern(self) -> str:
        """Matches every paragraph that can pass the limit.

        Words are left out of the pattern, those that say least first, as long
        as all their n-grams together cannot lift a paragraph over the limit.
        """
        weights, intercepts = self.classifier.coefficientMatrix.toArray(), self.classifier.interceptVector.toArray()
        ordinary = self.classes.index(ORDINARY)
        lift = np.delete(weights - weights[ordinary], ordinary, axis=0).clip(min=0)
        reached = np.delete(intercepts - intercepts[ordinary], ordinary)
        by_word: dict[str, np.ndarray] = {}
        for gram, column in zip(self.grams.vocabulary, lift.T):
            word = max(gram.split(" "), key=lambda w: lift[:, self.grams.vocabulary.index(w)].max())
            by_word[word] = by_word.get(word, 0) + column
        telling = sorted(by_word, key=lambda word: by_word[word].max())
        while telling and np.exp(reached + by_word[telling[0]]).sum() <= self.limit / (1 - self.limit):
            reached = reached + by_word[telling.pop(0)]
        return r"(?i)(?<![a-z0-9])(?:" + "|".join(sorted(telling)) + r")(?![a-z0-9])" if telling else r"(?!)"

    def score(self, paragraphs: DataFrame) -> DataFrame:
        """Add ``words``, the ``likely`` family and ``probability``, the chance that it isn't ordinary text."""
        scored = self.classifier.transform(self.grams.transform(_with_grams(paragraphs)))
        scored = scored.select(*paragraphs.columns, "words", vector_to_array("chances").alias("chances"))
        chances = [(F.get("chances", F.lit(i)), name) for i, name in enumerate(self.classes)]
        licences = F.array(*(F.struct(chance.alias("p"), F.lit(name).alias("name")) for chance, name in chances if name != ORDINARY))
        probability = 1 - F.get("chances", F.lit(self.classes.index(ORDINARY)))
        scored = scored.select(*paragraphs.columns, "words", F.array_max(licences)["name"].alias("likely"), probability.alias("probability"))
        return stored(scored, "scored-paragraphs")

    def name_families(self, scored: DataFrame) -> DataFrame:
        """Add ``family`` to scored paragraphs; null for ordinary text."""
        words, likely = F.col("words"), F.col("likely")
        confirmed = F.exists(
            _known_notices(),
            lambda notice: (notice["family"] == likely) & _holds_most(words, notice["telling"]) & _holds_most(words, notice["words"]),
        )
        family = F.when(confirmed, F.col("likely")).otherwise(UNKNOWN)
        return scored.withColumn("family", F.when(F.col("probability") > self.limit, family))


def learn_licences(docs: DataFrame) -> LicenceModel:
    """Train on the notices and on the paragraphs of at most ``SAMPLE_DOCUMENTS`` documents, half of them for calibration."""
    spark = docs.sparkSession
    sample = docs.where("text is not null").select("doc_id", F.xxhash64(F.lit("licences"), "text").alias("place"))
    chosen = stored(sample.orderBy("place").limit(SAMPLE_DOCUMENTS).select("doc_id").distinct(), "licence-sample")
    ordinary = paragraphs_of(docs.join(chosen, "doc_id")).select("paragraph").distinct().where(~_matches_notice(F.col("paragraph")))
    ordinary = stored(ordinary.withColumn("name", F.lit(ORDINARY)), "ordinary-paragraphs")
    held_back = F.pmod(F.xxhash64("paragraph"), F.lit(2)) == 0
    notices = spark.createDataFrame([(text, family) for family, texts in NOTICES.items() for text in texts], "paragraph string, name string")
    classes = [ORDINARY, *NOTICES]
    n_ordinary, n_notices = max(ordinary.count(), 1), sum(map(len, NOTICES.values()))
    labelled = _with_grams(ordinary.where(~held_back).unionByName(notices))
    number = F.array_position(F.array(*map(F.lit, classes)), F.col("name")) - 1
    weight = F.when(F.col("name") == ORDINARY, 1.0).otherwise(n_ordinary / n_notices)
    labelled = labelled.select("grams", number.cast("double").alias("label"), weight.alias("weight"))
    grams = CountVectorizer(inputCol="grams", outputCol="features", binary=True).fit(_with_grams(notices))
    regression = LogisticRegression(
        weightCol="weight", family="multinomial", elasticNetParam=1.0, regParam=1e-3, maxIter=40, standardization=False
    )
    regression.setProbabilityCol("chances").setRawPredictionCol("").setPredictionCol("")
    classifier = regression.fit(stored(grams.transform(labelled), "licence-features"))
    model = LicenceModel(grams, classifier, classes, 0.5)
    known = F.coalesce(F.col("family") != UNKNOWN, F.lit(False))
    calm = model.name_families(model.score(ordinary.where(held_back))).where(~known)
    highest = calm.select(F.percentile_approx("probability", CALIBRATION_QUANTILE)).first()[0]
    model.limit = min(max(0.5, highest or 0.0), 0.9)
    return model


def _without_continuations(found: DataFrame) -> DataFrame:
    """Leave out lines that only go on with a wrapped notice right above them: of its family or ``unknown``."""
    by_line = Window.partitionBy("doc_id").orderBy("line")
    end = F.col("line") + F.size(F.split("paragraph", "\n"))
    before = by_line.rangeBetween(Window.unboundedPreceding, -1)
    numbered = found.withColumn("apart", F.coalesce(F.col("line") > F.max(end).over(before), F.lit(True)).cast("int"))
    numbered = numbered.withColumn("block", F.sum("apart").over(by_line))
    wrapped = F.when(F.col("paragraph").contains("\n"), F.col("family"))
    in_block = Window.partitionBy("doc_id", "block").orderBy("line").rangeBetween(Window.unboundedPreceding, -1)
    above = F.last(wrapped, ignorenulls=True).over(in_block)
    goes_on = above.isNotNull() & F.col("family").isin(F.lit(UNKNOWN), above)
    return numbered.withColumn("goes_on", F.coalesce(goes_on, F.lit(False))).where("not goes_on").select(found.columns)


def licence_notices(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line``, ``family``, ``probability`` and ``paragraph`` of each licence notice.

    Null and empty texts have no paragraphs. Every document that repeats a
    notice, and every repeated line, has its own row. A notice wrapped over
    several lines has one row, at its first line.
    """
    model = learn_licences(docs)
    found = model.name_families(model.score(paragraphs_of(docs, model.informative_pattern())))
    found = found.where(F.col("family").isNotNull()).select("doc_id", "line", "family", "probability", "paragraph")
    return _without_continuations(found)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return licence_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
