"""Importance resampling: exact share, preference for the target's words, odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riftlake.llm.queries import quality_sample
from riftlake.llm.quality_sampling import gram_counts, sample_by_importance, top_rows, word_grams


@pytest.fixture()
def mixed(make_docs):
    """Made-up texts: even ids share their words with the target, odd ones do not."""
    return make_docs(*[f"{'good clean words' if i % 2 == 0 else 'bad noisy $$$ text'} number {i}" * 3 for i in range(200)])


def test_target_like_texts_are_selected(mixed):
    rows = sample_by_importance(mixed, mixed.where("doc_id % 2 = 0 AND doc_id < 60"), share=0.5).collect()
    chosen = [r for r in rows if r["selected"]]
    assert len(rows) == 200 and len(chosen) == 100
    assert sum(r["doc_id"] % 2 == 0 for r in chosen) > 95
    assert min(r["sample_key"] for r in chosen) >= max(r["sample_key"] for r in rows if not r["selected"])


@pytest.mark.parametrize("share", [0, 0.001, 0.37, 1])
def test_share_is_exact(mixed, share):
    got = sample_by_importance(mixed, mixed.limit(5), share=share).where("selected").count()
    assert got == math.ceil(share * 200)


def test_odd_rows(make_docs):
    docs = make_docs(None, "", "a b", "a b", (None, "a b"))
    rows = sample_by_importance(docs, docs, share=0.6).collect()
    assert {r["doc_id"] for r in rows if r["selected"]} == {2, 3, None}
    assert sample_by_importance(make_docs(), make_docs()).count() == 0


def test_labelled_documents_left_out_of_the_target(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{table}.parquet") for table in ("documents", "labels"))
    left_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    good = labels.where("quality = 1 AND toxic = 0")
    rows = sample_by_importance(docs, docs.join(good.where(~left_out), "doc_id", "left_semi"),
                                share=good.count() / labels.count())
    labelled = rows.join(labels, "doc_id")

    def selected(which):
        return labelled.where(which).agg(F.avg(F.col("selected").cast("int"))).first()[0]

    # Toxic and bad documents are never in the target, so all of them count as left out.
    assert selected(left_out & F.expr("quality = 1 AND toxic = 0")) > 0.9
    assert selected("quality = 1 AND toxic = 1") < 0.35
    assert selected("quality = 0") < 0.05


def test_share_follows_the_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    share = labels.where("quality = 1 AND toxic = 0").count() / labels.count()
    rows = quality_sample(spark, folder)
    assert rows.where("selected").count() == math.ceil(share * rows.count())


def test_textless_documents_are_drawn_by_the_hash_of_their_id(make_docs):
    docs = make_docs(*[None, ""] * 500, *[(None, None)] * 100)
    chosen = [r["doc_id"] for r in sample_by_importance(docs, docs, share=0.5).where("selected").collect()]
    assert len(chosen) == 550
    assert 200 < sum(i is not None and i >= 500 for i in chosen) < 350


def test_documents_of_equal_weight_are_chosen_equally_often(make_docs):
    docs, seeds = make_docs(*["the same few words"] * 400), 12
    times = [0] * 400
    for seed in range(seeds):
        for row in sample_by_importance(docs, docs, share=0.25, seed=seed, bits=12).where("selected").collect():
            times[row["doc_id"]] += 1
    # A fair draw of a quarter: 3 of 12 on average, with a variance of 2.25.
    assert sum(times) == 100 * seeds
    assert 1.8 < sum((n - 3) ** 2 for n in times) / 400 < 2.7


def test_counts_of_many_tasks_add_up(make_docs):
    texts = [f"word{i % 7} other {'x ' * i}" for i in range(60)]
    expected = np.bincount(np.concatenate([word_grams(t, 12) for t in texts]), minlength=2 << 12)
    assert (gram_counts(make_docs(*texts).repartition(5), 12).ravel() == expected).all()


def test_a_crowded_cut_is_sliced_again(spark):
    # Nine tenths of the keys lie close together, next to one far away; some are equal, some infinite.
    keys = [1e6, *[n % 450 / 1e6 for n in range(900)], *[-math.inf] * 99]
    rows = spark.createDataFrame([(i, i, key) for i, key in enumerate(keys)], "id long, row long, key double")
    order = sorted(range(901), key=lambda i: (-keys[i], i))
    for wanted in (0, 1, 2, 333, 900, 901):
        found = top_rows(rows, "key", wanted, slices=8, sortable=20)
        assert found.count() == 1000
        assert {r["id"] for r in found.where("selected").collect()} == set(order[:wanted])
    assert top_rows(rows, "key", 950, slices=8, sortable=5).where("selected").count() == 950
