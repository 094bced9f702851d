"""The n-gram join against comparing all pairs in plain Python."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from riftlake.llm import ngram_jaccard
from riftlake.llm.ngram_jaccard import Similarity, drop_near_duplicates, near_duplicates
from riftlake.operators.components import connected_components


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows, similarity):
    sets = {r["doc_id"]: shingles(r["text"], similarity.words) for r in rows}
    component = {i: i for i in sets}

    def top(i):
        while component[i] != i:
            i = component[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for a in ids:
        for b in ids:
            if a < b and min(len(sets[a]), len(sets[b])) * 100 >= max(len(sets[a]), len(sets[b])) * similarity.percent:
                common = len(sets[a] & sets[b])
                if common * 100 >= similarity.percent * (len(sets[a]) + len(sets[b]) - common):
                    low, high = sorted((top(a), top(b)))
                    component[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def check(docs, similarity):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, similarity).collect()}
    assert got == expected(docs.collect(), similarity)


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(5, 80)], ids=str)
def test_corpus_matches_all_pairs(corpus, similarity):
    check(corpus, similarity)


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(1, 80), Similarity(2, 50)], ids=str)
def test_edited_texts_of_every_size_match_all_pairs(make_docs, similarity):
    draw, texts = random.Random(7), []
    for size in [*range(1, 45), 60, 61, 120]:
        words = [draw.choice("abcdefghijklmnopqrstuvwxyz") * draw.randint(1, 9) for _ in range(size)]
        texts.append(" ".join(words))
        for _ in range(4):  # chains of edits, so that some members of a group are not linked directly
            edited = list(words)
            for _ in range(draw.randint(0, 1 + size // 30)):
                place = draw.randrange(len(edited) + 1)
                edited[place:place + draw.randint(0, 1)] = [draw.choice(("new", "word", "x"))] * draw.randint(0, 1)
            words = edited or words
            texts.append("  ".join(words).upper())
    check(make_docs(*texts), similarity)


def test_odd_rows(make_docs):
    docs = make_docs(None, "", " \n", "a", "A", "a b", "É", "é", "same words here " * 9000, (None, "a"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, Similarity(3, 90)).collect()}
    assert got == {0: (0, 0), 1: (0, 1), 2: (0, 2), 3: (1, 3), 4: (1, 3), 5: (1, 5), 6: (1, 6), 7: (1, 7), 8: (3, 8),
                   None: (1, None)}
    kept = drop_near_duplicates(docs.withColumn("dropped_id", F.lit(0)))
    assert kept.count() == 8 and kept.columns == [*docs.columns, "dropped_id"]
    assert near_duplicates(make_docs()).count() == 0


def test_filter_decides_by_row_with_repeated_and_null_ids(make_docs):
    docs = make_docs((1, "a b c"), (1, "a b c"), (1, "only here"), (2, "A b  c"), (None, "a b c"), (None, "x"), (None, "X"),
                     (3, ""), (3, ""))
    kept = [(r["doc_id"], r["text"].lower()) for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == [(1, "a b c"), (1, "only here"), (3, ""), (3, ""), (None, "x")]


def test_components_of_a_long_chain(spark, tmp_path):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.createDataFrame([(500, 400)], "a long, b long"))
    got = {r["node"]: r["component"] for r in connected_components(edges, str(tmp_path / "work")).collect()}
    assert got == {**{i: 0 for i in range(201)}, 400: 400, 500: 400}


def test_a_group_of_many_unlinked_pairs_is_joined_without_comparing_all(make_docs, tmp_path, monkeypatch):
    """Every made-up copy has four words replaced, so copies are linked only where the replaced places are close."""
    draw, words = random.Random(3), [f"w{number}" for number in range(120)]
    texts = []
    for copy in range(300):
        place = draw.randrange(30)
        texts.append(" ".join(words[:place] + [f"copy{copy}x{k}" for k in range(4)] + words[place + 4:]))
    docs = make_docs(*texts)
    monkeypatch.setattr(ngram_jaccard, "workspace", lambda spark, name: str(tmp_path / name))
    check(docs, Similarity(5, 80))
    left = docs.sparkSession.read.parquet(str(tmp_path / "near-duplicates/rest/close")).count()
    assert left < len(texts)
