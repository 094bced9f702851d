"""The whole corpus pipeline over a small folder. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = """the river house under old stone bridge water runs past green fields where people walk each morning and
children play near tall trees while birds sing about summer rain over quiet roads that lead into small towns with
bright windows open doors warm bread fresh milk long tables full of friends who tell stories until late evening""".split()


@pytest.fixture()
def folder(spark, scratch):
    draw = random.Random(3)
    clean = [" ".join(draw.choices(WORDS, k=120)) for _ in range(10)]
    passage = " ".join(draw.choices(WORDS, k=15))
    texts = [*clean, clean[0], f"{clean[1]} afterwards", f"{clean[2][::-1]} {passage} end", None, "", "123 456"]
    rows = [(number, text, "en", "made up", len(text or "")) for number, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages_drop_what_they_should_and_all_else_is_packed(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    pieces = packed.groupBy("doc_id").agg(F.sum("length").alias("length"), F.max("doc_tokens").alias("whole")).collect()
    assert all(r["length"] == r["whole"] for r in pieces)
    kept = {r["doc_id"] for r in pieces}
    # Of two equal texts the larger id stays, and of two similar ones either.
    assert kept - {1, 11} == {2, 3, 4, 5, 6, 7, 8, 9, 10} and len(kept & {1, 11}) == 1
