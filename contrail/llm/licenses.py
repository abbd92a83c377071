"""Licence notices in a corpus, found sentence by sentence by a trained classifier.

A paragraph is a line of text.  Its sentences are judged one by one, so that a
short notice counts in a long line too.  Features are pairs of neighbouring words.
A multinomial logistic regression tells the licence families and ordinary text
apart; it is trained on the stretches of known notices and on one half of the
corpus's ordinary sentences.  What the classifier may call a licence is
calibrated on the other half, and its verdict is confirmed only if most of the sentence's
word pairs stand in a notice of that family.  What passes the first test but
not the second is reported as ``unknown``.

The classifier has weights for the pairs of its training text alone, so a scan
joins the corpus's word pairs with one small table and sums what matches.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.workspace import Workspace

#: Notices by licence family.
NOTICES = {
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc_by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc_by_sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc_by_nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "public_domain": ["This is free and unencumbered software released into the public domain.", "Dedicated to the public domain under CC0 1.0."],
    "all_rights_reserved": ["All rights reserved."],
}
ORDINARY = "ordinary"
#: A sentence ends before a word that doesn't go on in lower case or digits, as "v. 2.0" does.
_SENTENCE_END = r"(?<=[.!?;])\s+(?![a-z0-9])"

#: Ordinary sentences that speak of licences.
_NEAR_MISSES = [
    "Drivers must carry a valid license under the new rules.",
    "The right to use the public road is free of charge.",
    "All seats are reserved for members of the public.",
    "The foundation published a general report on software.",
    "This work is subject to the approval of the board.",
]


@dataclass(frozen=True)
class ScanParams:
    """Text without known word pairs weighs ``ordinary`` times as much as the notices in training, and ``span`` is the length in words of the
    stretches of notices that are learnt.  At most ``false_share`` of held-back ordinary sentences may pass as a licence,
    ``confirm_from`` is the share of word pairs that must stand in the family's notices, and a sentence with a share under
    ``suspect_from`` is ordinary text whatever the classifier says."""

    ordinary: float = 20.0
    span: int = 8
    false_share: float = 0.001
    confirm_from: float = 0.6
    suspect_from: float = 0.2


def _words(text: Column) -> Column:
    """Lower-case words of ASCII letters and digits, as licence notices have them; one may be empty at either end."""
    return F.split(F.lower(text), "[^a-z0-9]+")


def _lines(documents: DataFrame) -> DataFrame:
    """Numbered lines of all documents; ``row`` tells rows apart that share an id."""
    rows = documents.where("text IS NOT NULL").select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    return rows.select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))


def _sentences(lines: DataFrame) -> DataFrame:
    """One row per sentence of a line, which takes the place of the line."""
    others = [c for c in lines.columns if c != "line"]
    return lines.select(*others, F.posexplode(F.split("line", _SENTENCE_END)).alias("sentence", "line"))


def _pairs(lines: DataFrame) -> DataFrame:
    """One row per word pair of a line."""
    worded = lines.withColumn("words", _words(F.col("line"))).drop("line")
    at = F.explode(F.sequence(F.lit(0), F.size("words") - 2)).alias("at")
    pairs = worded.where("size(words) > 1").select("*", at)
    first, second = F.get("words", F.col("at")), F.get("words", F.col("at") + 1)
    ends = F.when(F.get("words", F.lit(0)) == "", 1).otherwise(0) + F.when(F.element_at("words", -1) == "", 1).otherwise(0)
    return pairs.withColumn("pair", F.xxhash64(first, second)).withColumn("n_pairs", F.size("words") - 1 - ends).drop("words", "at")


def _literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table from values on the driver."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


@dataclass(frozen=True)
class LicenceModel:
    """``weights`` has a row per known word pair: its hash, its ``weight`` for each family and ordinary text (last),
    and whether it is ``in_notice`` of each family."""

    weights: DataFrame
    intercepts: list[float]
    families: list[str]
    threshold: float
    params: ScanParams


def _scored(lines: DataFrame, keys: list[str], model: LicenceModel) -> DataFrame:
    """Best family, its probability and its notices' share of the word pairs, for lines that share any pair with the training text."""
    matched = _pairs(lines).join(F.broadcast(model.weights), "pair")
    n = len(model.families)
    sums = [F.sum(F.col("weight")[i]).alias(f"z{i}") for i in range(n + 1)] + [F.sum(F.col("in_notice")[i]).alias(f"t{i}") for i in range(n)]
    summed = matched.groupBy(*keys, "n_pairs").agg(*sums)
    logits = [F.col(f"z{i}") + F.lit(model.intercepts[i]) for i in range(n + 1)]
    total = sum((F.exp(z - F.greatest(*logits)) for z in logits[1:]), F.exp(logits[0] - F.greatest(*logits)))
    options = [F.struct(F.exp(logits[i] - F.greatest(*logits)).alias("p"), F.lit(name).alias("family"), F.col(f"t{i}").alias("in_notice")) for i, name in enumerate(model.families)]
    best = summed.select(*keys, "n_pairs", total.alias("total"), F.greatest(*options).alias("best"))
    return best.select(*keys, F.col("best.family").alias("family"), (F.col("best.p") / F.col("total")).alias("probability"), (F.col("best.in_notice") / F.col("n_pairs")).alias("similarity"))


def _ordinary_text(documents: DataFrame, known: DataFrame, params: ScanParams) -> DataFrame:
    """All sentences of the corpus that hold a known word pair and are no licence notices, counted by ``half`` and their known ``pairs``.

    Lines that name a licence are left out, and so are sentences that a family's notices confirm.
    """
    told = F.lower("line").rlike("licen[cs]e|copyright|rights reserved|public domain|creative commons|cc by")
    lines = _sentences(_lines(documents).where(~told)).where(F.col("line") != "").withColumn("half", F.pmod(F.xxhash64("line"), F.lit(2)))
    in_notice = [F.sum(F.col("in_notice")[i]) for i in range(len(NOTICES))]
    texts = F.sort_array(F.collect_list(F.concat_ws(" ", "words"))).alias("pairs")
    sentences = _pairs(lines).join(F.broadcast(known), "pair").groupBy("row", "paragraph", "sentence", "half", "n_pairs").agg(texts, F.greatest(*in_notice).alias("in_notice"))
    confirmed = F.col("in_notice") >= params.confirm_from * F.col("n_pairs")
    counted = sentences.where(~confirmed).groupBy("half", "pairs").agg(F.count("*").alias("n"))
    return Workspace(documents.sparkSession).keep(counted, "ordinary")


def train(documents: DataFrame, params: ScanParams = ScanParams()) -> LicenceModel:
    """Train and calibrate the classifier; one half of the corpus's ordinary sentences is learnt, the other held back."""
    spark = documents.sparkSession
    known = [{"family": family, "line": notice} for family, notices in NOTICES.items() for notice in notices]
    known += [{"family": ORDINARY, "line": x} for x in _NEAR_MISSES]
    notices = _literal_table(spark, known, "family: string, line: string").withColumn("words", F.array_remove(_words(F.col("line")), ""))
    # Stretches of a notice stand for notices that are cut or embedded; the whole notice counts as well.
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - params.span + 1, F.lit(1)))).alias("start")
    spans = notices.select("family", "words").unionByName(notices.select("family", "words", starts).select("family", F.slice("words", F.col("start"), params.span).alias("words")))

    # Pairs of the notices and near misses are the vocabulary; other pairs say nothing about licences.
    vocabulary = sorted({" ".join(w[i:i + 2]) for x in known for w in [_plain_words(x["line"])] for i in range(len(w) - 1)})
    notice_pairs = {family: {" ".join(w[i:i + 2]) for x in notices for w in [_plain_words(x)] for i in range(len(w) - 1)} for family, notices in NOTICES.items()}
    table = [{"words": pair.split(), "in_notice": [int(pair in notice_pairs[f]) for f in NOTICES]} for pair in vocabulary]
    hashed = F.xxhash64(F.col("words")[0], F.col("words")[1]).alias("pair")
    ordinary = _ordinary_text(documents, _literal_table(spark, table, "words: array<string>, in_notice: array<int>").select(hashed, "words", "in_notice"), params)

    families = [*NOTICES, ORDINARY]
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    pairs = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda i: F.concat_ws(" ", F.slice("words", i, 2)))
    told = spans.where("size(words) > 1").select(number.cast("double").alias("label"), pairs.alias("pairs"), F.lit(1.0).alias("weight")).coalesce(1)
    # Ordinary sentences with known pairs weigh as much as the notices; most text has none, which one row stands for.
    learnt, notices_weight, label = ordinary.where("half = 0"), told.count(), F.lit(float(len(NOTICES))).alias("label")
    share = notices_weight / (learnt.agg(F.sum("n")).first()[0] or 1)
    without = spark.range(1).select(label, F.array().cast("array<string>").alias("pairs"), F.lit(params.ordinary * notices_weight).alias("weight"))
    rows = told.unionByName(learnt.select(label, "pairs", (F.col("n") * share).alias("weight"))).unionByName(without.coalesce(1))
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="pairs", outputCol="features")
    regression = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60, standardization=False, weightCol="weight")
    fitted = regression.fit(vectorizer.transform(rows).select("label", "features", "weight"))
    weight = fitted.coefficientMatrix.toArray()
    weights = _literal_table(spark, [x | {"weight": [float(w) for w in weight[:, i]]} for i, x in enumerate(table)], "words: array<string>, weight: array<double>, in_notice: array<int>")

    # Only sentences with a known pair are ever judged.
    held_back = fitted.transform(vectorizer.transform(ordinary.where("half = 1")))
    likeliest = F.array_max(F.slice(vector_to_array("probability"), 1, len(NOTICES)))
    passed = held_back.select(likeliest.alias("p"), "n").agg(F.percentile("p", F.lit(1 - params.false_share), F.col("n"))).first()[0]
    return LicenceModel(weights.select(hashed, "weight", "in_notice"), [float(x) for x in fitted.interceptVector], list(NOTICES), max(0.5, passed or 0.0), params)


def _plain_words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def scan_licences(documents: DataFrame, params: ScanParams = ScanParams()) -> DataFrame:
    """Licence notices of all documents: doc_id, paragraph (line number from 0), family, probability and similarity.

    A line has one row for each family in it, with the figures of the sentence most like its notices.
    ``family`` is ``unknown`` where the classifier sees a licence but the
    family's notices don't confirm it.  Documents without text have no rows.
    """
    model = train(documents, params)
    found = _scored(_sentences(_lines(documents)), ["doc_id", "row", "paragraph", "sentence"], model).where(
        (F.col("probability") > model.threshold) & (F.col("similarity") >= params.suspect_from)
    )
    family = F.when(F.col("similarity") >= params.confirm_from, F.col("family")).otherwise("unknown")
    best = F.max(F.struct("similarity", "probability")).alias("best")
    found = found.withColumn("family", family).groupBy("doc_id", "row", "paragraph", "family").agg(best)
    return found.select("doc_id", "paragraph", "family", "best.probability", "best.similarity")
