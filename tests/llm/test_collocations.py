"""Phrase mining against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from riftlake.llm import collocations as module
from riftlake.llm.collocations import collocations, equal_partitions
from tests.llm.conftest import SCHEMA


def expected(rows, least, most=2000, percent=80):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    table = []
    for lang, found in counts.items():
        n = sum(count for phrase, count in found.items() if len(phrase) == 1)
        frequent = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        inside = Counter()
        for phrase, a in frequent.items():
            for size in range(2, len(phrase)):
                for k in range(len(phrase) - size + 1):
                    inside[phrase[k:k + size]] = max(inside[phrase[k:k + size]], a)
        scores = []
        for phrase, a in frequent.items():
            if 100 * inside[phrase] < percent * a:
                cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
                scores.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scores)[:most], 1):
            table.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(table)


def got(docs, **settings):
    return sorted(tuple(r) for r in collocations(docs, **settings).collect())


def test_odd_corpus_matches_plain_counting(corpus):
    rows = [(r["lang"], r["text"]) for r in corpus.collect()]
    assert got(corpus.repartition(5)) == expected(rows, 30)
    assert got(corpus, least=4, most=50) == expected(rows, 4, 50)


def test_divided_pairs_and_small_chunks_change_nothing(spark, monkeypatch):
    draw = random.Random(1)
    rows = [(draw.choice(["en", None, "de"]), " ".join(draw.choice("a b B c. d É, e".split()) for _ in range(60)))
            for _ in range(200)]
    docs = spark.createDataFrame([(k, text, lang, None, 0) for k, (lang, text) in enumerate(rows)], SCHEMA).repartition(4)
    assert got(docs, least=5, route_size=40) == expected(rows, 5)
    monkeypatch.setattr(module, "CHUNK", 500)
    assert got(docs, least=5) == expected(rows, 5)


def test_signs_blanks_and_missing_texts(make_docs):
    texts = ["New York\tcity", " new  york,new york ", "new\nyork", "new\x0byork", None, "", ".", "new york x"] * 3
    assert got(make_docs(*texts), least=2) == expected([(None, text) for text in texts], 2)


def test_extra_columns_and_empty_table(make_docs):
    docs = make_docs("a b", "a b").withColumn("n", F.lit("x")).withColumn("phrase", F.lit(1))
    assert got(docs, least=2) == expected([(None, "a b")] * 2, 2)
    assert got(make_docs()) == []


def test_equal_partitions_are_the_shared_beginnings():
    draw = np.random.default_rng(0)
    keys, n = draw.integers(-1, 4, (500, 3)), draw.integers(1, 5, 500)
    keys[keys[:, 0] < 0] = -1
    keys[keys[:, 1] < 0, 2] = -1
    totals = Counter()
    for row, weight in zip(keys.tolist(), n.tolist()):
        for depth in range(1, 4):
            if row[depth - 1] >= 0:
                totals[tuple(row[:depth])] += weight
    found = {tuple(keys[row, :depth].tolist()): total for row, depth, total in equal_partitions(keys, n, 20)}
    assert found == {beginning: total for beginning, total in totals.items() if total >= 20}
