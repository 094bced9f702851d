"""Exact deduplication against grouping in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from riftlake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, fingerprints, merge_runs


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["text"] or ""].append(row["doc_id"])
    return {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}


def test_groups_match_plain_grouping(corpus):
    got = exact_duplicates(corpus.repartition(13))
    assert {tuple(r) for r in got.collect()} == expected(corpus.collect())


def test_rounds_do_not_change_the_result(make_docs):
    docs = make_docs(*["same"] * 50, "", None, "other").repartition(20)
    for fan_in, rounds in ((2, 5), (32, 2), (4, 1)):
        assert {tuple(r) for r in exact_duplicates(docs, fan_in=fan_in, rounds=rounds).collect()} == \
            expected(docs.collect())


def test_runs_are_sorted_and_merged_and_copies_stay_apart(make_docs):
    docs = make_docs(*["same"] * 500, "other")
    plan = exact_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortAggregate") == 6  # each of three levels, before and after its exchange
    digests = fingerprints(docs).withColumn("run", F.col("id") % 16)
    findings = merge_runs(digests, fan_in=4).collect()
    assert sorted(r["run"] for r in findings) == list(range(16))
    assert {(r["keep_id"], r["group_size"]) for r in findings} == {(docs.where("text = 'same'").agg(F.max("doc_id")).first()[0], 500)}


def test_smallest_id_can_stay_and_null_ids_give_way(make_docs):
    docs = make_docs((5, "a"), (3, "a"), (None, "a"), (None, "b"))
    got = {(r["doc_id"], r["keep_id"], r["kept"]) for r in exact_duplicates(docs, keep="smallest").collect()}
    assert got == {(5, 3, False), (3, 3, True), (None, 3, False), (None, None, True)}


def test_filter_keeps_columns_even_with_clashing_names(make_docs):
    docs = make_docs("a", "a", "b", None).withColumn("dropped_id", F.lit(1)).withColumn("Keep_id", F.lit("x"))
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3]


def test_filter_decides_by_row_with_repeated_and_null_ids(make_docs):
    docs = make_docs((1, "a"), (1, "a"), (2, "b"), (2, "only here"), (3, "b"), (None, "b"), (None, "c"), (None, "c"))
    kept = [(r["doc_id"], r["text"]) for r in drop_exact_duplicates(docs).collect()]
    assert sorted(kept, key=str) == [(1, "a"), (2, "only here"), (3, "b"), (None, "c")]


def test_empty_table(make_docs):
    assert exact_duplicates(make_docs()).count() == 0
    assert drop_exact_duplicates(make_docs()).count() == 0
