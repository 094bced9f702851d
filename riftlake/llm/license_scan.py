"""License detection by diagonal voting of word k-grams against license templates."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftlake.llm.words import words_of


@dataclass(frozen=True)
class Template:
    """A license text and its label. A phrase must occur word for word; a notice may differ."""

    label: str
    text: str
    phrase: bool = False


PHRASES = (
    Template("mit", "mit license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("gpl", "general public license", phrase=True),
)

# Opening sentences of widely used license notices.
NOTICES = (
    Template("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
             "software and associated documentation files"),
    Template("apache-notice", "you may not use this file except in compliance with the License. "
             "You may obtain a copy of the License at"),
    Template("bsd-notice", "Redistribution and use in source and binary forms, with or without modification, "
             "are permitted provided that the following conditions are met"),
    Template("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms "
             "of the GNU General Public License as published by the Free Software Foundation"),
    Template("mpl-notice", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("cc-notice", "This work is licensed under a Creative Commons Attribution International License"),
)

K = 2  # words in a gram; the shortest phrase has as many


def template_grams(spark, templates: Sequence[Template]) -> DataFrame:
    """One row per k-gram of each template, with its position. As small as the templates."""
    rows = []
    for number, template in enumerate(templates):
        words = re.findall("[a-z0-9]+", template.text.lower())
        for position in range(len(words) - K + 1):
            rows.append((number, template.label, template.phrase, len(words) - K + 1, position,
                         words[position], words[position + 1]))
    schema = "template int, label string, phrase boolean, grams int, position int, first string, second string"
    return spark.createDataFrame(rows, schema)


def license_spans(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES, gap: int = 3,
                  least_votes: int = 3, least_share: float = 0.6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every place where a template stands in a document.

    Each k-gram of a document that also occurs in a template votes for the diagonal "position in
    the document minus position in the template". For notices, diagonals with `least_votes` or more
    that lie at most `gap` words apart are merged, since an added or missing word shifts the rest of
    the text. A merged place counts when the template's k-grams found there make up `least_share` of
    it; a phrase needs all of them on one diagonal. Hash matches are verified on the words themselves.

    Returns the id column, `label`, `phrase`, `start_word`, `end_word` (exclusive) and `share`.
    """
    grams = template_grams(docs.sparkSession, templates).withColumn("gram", F.xxhash64("first", "second"))
    places = (docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
              .select("id", "words", F.posexplode_outer("words").alias("at", "word"))
              .select("id", "at", "word", F.get("words", F.col("at") + 1).alias("next"))
              .withColumn("gram", F.xxhash64("word", "next")))
    votes = (places.join(F.broadcast(grams), "gram")
             .where((F.col("word") == F.col("first")) & (F.col("next") == F.col("second")))
             .groupBy("id", "template", "label", "phrase", "grams", (F.col("at") - F.col("position")).alias("diagonal"))
             .agg(F.collect_set("position").alias("positions"), F.min("at").alias("first_at"),
                  F.max("at").alias("last_at"))
             .where(F.col("phrase") | (F.size("positions") >= least_votes)))
    by_diagonal = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > F.when(F.col("phrase"), 0).otherwise(gap)
    merged = (votes.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("place", F.sum("opens").over(by_diagonal))
              .groupBy("id", "template", "label", "phrase", "grams", "place")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("positions")))).alias("found"),
                   F.min("first_at").alias("start_word"), (F.max("last_at") + K).alias("end_word")))
    share = F.col("found") / F.col("grams")
    return (merged.withColumn("share", share)
            .where(F.when(F.col("phrase"), F.col("found") == F.col("grams")).otherwise(share >= least_share))
            .select(F.col("id").alias(id_col), "label", "phrase", "start_word", "end_word", "share"))


def license_report(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Licenses named or quoted in each document.

    One row per document: the id column, `n_words`, `n_base` (places of phrases), `first_word` and `last_word`
    (smallest and largest start of a phrase, else null), `base_labels` and `labels` (sorted,
    comma-joined; empty text when there are none) and `score` (largest share of a template found).
    Null text counts as empty and other columns are ignored. Every input row has a row; rows that
    repeat an id, or have none, share the places found in any of them.
    """
    start = F.when(F.col("phrase"), F.col("start_word")).cast("long")
    found = (license_spans(docs, templates, id_col=id_col, text_col=text_col)
             .groupBy(id_col)
             .agg(F.count(start).alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
                  F.collect_set(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
                  F.collect_set("label").alias("labels"), F.max("share").alias("score"))
             .withColumnRenamed(id_col, "found_id"))
    counted = docs.select(F.col(id_col), F.size(words_of(F.col(text_col))).cast("long").alias("n_words"))
    joined = counted.join(found, F.col(id_col).eqNullSafe(F.col("found_id")), "left")
    labels = [F.coalesce(F.array_join(F.array_sort(name), ","), F.lit("")).alias(name)
              for name in ("base_labels", "labels")]
    return joined.select(id_col, "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
                         "first_word", "last_word", *labels, F.coalesce("score", F.lit(0.0)).alias("score"))
