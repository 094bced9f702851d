"""Language identification: held-out accuracy, code distances and odd rows."""

from __future__ import annotations

import base64
import random
import string
import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from riftlake.llm.language_id import codewords, drop_unidentified, identify_languages, in_some_language, train


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    tested = [r for r in got if r["held_out"]]
    assert {r["doc_id"] for r in tested} == {r["doc_id"] for r in got if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0}
    assert sum(r["lang"] == r["lang_pred"] for r in tested) > 0.98 * len(tested)
    assert all(0 <= r["score"] <= 1 for r in got)


@pytest.mark.parametrize("classes", [2, 3, 4, 5, 12])
def test_codewords_differ(classes):
    codes = codewords(classes)
    assert len(codes) == classes
    least = min((codes[a] != codes[b]).sum() for a in range(classes) for b in range(a))
    assert least >= 2 ** (classes - 2) if classes <= 6 else least > codes.shape[1] // 4


def labelled(make_docs, texts, langs):
    docs = make_docs(*texts)
    return docs.withColumn("lang", F.element_at(F.array(*map(F.lit, langs)), (F.col("doc_id") % len(langs) + 1).cast("int")))


def test_odd_rows(make_docs):
    docs = labelled(make_docs, ["the house is old", "das Haus ist alt"] * 20 + [None, "", "123 ... !", "x"], ["en", "de"])
    got = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs).collect()}
    assert [got[i] for i in (0, 1, 40, 41, 42)] == ["en", "de", "und", "und", "und"]
    assert got[43] in ("en", "de")
    kept = drop_unidentified(docs.withColumn("Score", F.lit(1)))
    assert kept.columns == [*docs.columns, "Score"] and kept.count() == 41


def test_one_language_no_labels_and_no_rows(make_docs):
    one = labelled(make_docs, ["the house", "the tree"] * 4, ["en"])
    assert {r["lang_pred"] for r in identify_languages(one).collect()} == {"en"}
    assert {r["lang_pred"] for r in identify_languages(make_docs("the house")).collect()} == {"und"}
    assert identify_languages(make_docs()).count() == 0


def test_filter_without_labels_keeps_texts_with_letters(make_docs):
    docs = make_docs("the house", None, "", "123 ... !", "é", (None, "das Haus"), (0, "the house"))
    assert sorted(r["text"] for r in drop_unidentified(docs).collect()) == ["das Haus", "the house", "the house", "é"]


def test_filter_drops_noise_and_keeps_every_clean_document(spark, data_root):
    """The noise is made up: repeated and random letters, and encoded bytes."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    draw = random.Random(5)
    noise = ["xqzk" * 200, "xqzk " * 200, "".join(draw.choices(string.ascii_lowercase + " ", k=5_000)),
             base64.b64encode(draw.randbytes(3_000)).decode()]
    added = spark.createDataFrame([(-1 - number, text) for number, text in enumerate(noise)], "doc_id long, text string")
    kept = drop_unidentified(docs.unionByName(added, allowMissingColumns=True)).select("doc_id")
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() == docs.where("text rlike '[a-zA-Z]'").count()


def test_filter_judges_a_text_by_the_language_that_is_identified(make_docs):
    english, german = "the house is old and the tree is green", "das Haus ist alt und der Baum ist hoch"
    model = train(labelled(make_docs, [english, german] * 20, ["en", "de"]))
    assert in_some_language(english, model) and in_some_language(german, model)
    # In this table every n-gram looks like noise in German and like neither in English.
    table = np.repeat([[-99.0], [0.0]], model.likeness.shape[1], axis=1)
    assert in_some_language(english, replace(model, likeness=table))
    assert not in_some_language(german, replace(model, likeness=table))
