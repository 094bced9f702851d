"""The manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from riftlake.llm.merkle_manifest import dataset_manifest, fold, siblings
from tests.llm.conftest import SCHEMA

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS])


def tree(nodes):
    """The root, and for every node its siblings up to there."""
    if len(nodes) == 1:
        return nodes[0], [""]
    runs = [nodes[k:k + 8] for k in range(0, len(nodes), 8)]
    root, above = tree([digest(*run) for run in runs])
    return root, ["".join(run[:k] + run[k + 1:]) + up for run, up in zip(runs, above) for k in range(len(run))]


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))):
        groups.setdefault(row["lang"], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([leaf(row) for row in groups[name]]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    return sorted((str(row["doc_id"]), leaf(row), trees[name][0], root, path + up)
                  for name, up in zip(names, above) for row, path in zip(groups[name], trees[name][1]))


def got(docs):
    table = dataset_manifest(docs).withColumn("path", siblings(F.col("proof")))
    assert table.where(~fold(F.col("leaf"), F.col("proof")).eqNullSafe(F.col("root"))).isEmpty()
    return sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["path"]) for r in table.collect())


def test_odd_corpus_matches_plain_tree(corpus):
    assert got(corpus.repartition(5)) == expected(corpus.collect())


@pytest.mark.parametrize("sizes", [(1,), (2,), (8, 1), (9, 64, 65), (1, 1, 1, 1, 1, 1, 1, 1, 1), (1025,)])
def test_runs_of_every_length(spark, sizes):
    rows = [(number, f"text {number}", None if group == 0 else f"l{group}", "é", number)
            for group, size in enumerate(sizes) for number in range(group * 5000, group * 5000 + size)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert got(docs.repartition(7)) == expected(docs.collect())


def test_changed_rows_do_not_lead_to_the_root(make_docs):
    docs = make_docs("a", "b", "c").withColumn("other", F.lit("0" * 64))
    table = dataset_manifest(docs, presented=F.when(F.col("doc_id") == 1, F.col("other")))
    right = table.select("doc_id", (fold(F.col("presented"), F.col("proof")) == F.col("root")).alias("right"))
    assert {tuple(r) for r in right.collect()} == {(0, True), (1, False), (2, True)}


def test_repeated_and_null_ids(make_docs):
    docs = make_docs((1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, None), (2, ""))
    assert got(docs) == expected(docs.collect())


def test_empty_table(make_docs):
    assert dataset_manifest(make_docs()).count() == 0
