"""Decontamination against sliding windows in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from riftlake.llm.decontaminate import contamination_report, drop_contaminated
from tests.llm.test_license_scan import words


@pytest.fixture()
def make_items(spark):
    return lambda *rows: spark.createDataFrame(rows, "item_id string, text string")


def expected(docs, items, width=10):
    windows = {}
    for item in items.collect():
        found = words(item["text"])
        for start in range(max(1, len(found) - width + 1) if found else 0):
            windows.setdefault(tuple(found[start:start + width]), set()).add(str(item["item_id"]))
    lengths = {len(w) for w in windows}
    result = {}
    for doc in docs.collect():
        text, hit, named = words(doc["text"]), set(), set()
        for length in lengths:
            for start in range(len(text) - length + 1):
                if names := windows.get(tuple(text[start:start + length])):
                    named |= names
                    hit.update(range(start, start + length))
        digest = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
        result[doc["doc_id"]] = (len(text), len(hit), len(named), digest, bool(hit))
    return result


def check(docs, items, **options):
    got = {r["doc_id"]: tuple(r)[1:] for r in contamination_report(docs, items, **options).collect()}
    assert got == expected(docs, items)


@pytest.mark.parametrize("most_windows", [200_000, 400])
def test_corpus_matches_sliding_windows(spark, data_root, corpus, most_windows):
    check(corpus, spark.read.parquet(f"{data_root}/odd/benchmark.parquet"), most_windows=most_windows)


def test_odd_texts(make_docs, make_items):
    ten = "one two three four five six seven eight nine ten"
    check(make_docs(None, "", ten, f"{ten} eleven {ten}".upper(), ten[:-4], "a a a a a a a a a a a a a", "É x", "é x", "zero"),
          make_items(("b", f"{ten} eleven"), ("a", ten), ("c", "a " * 12), ("d", "É, X!"), ("e", None), ("f", "..."),
                     ("10", "two three"), ("9", "two three"), ("9", "two three")))


def test_filter_and_empty_tables(make_docs, make_items):
    docs = make_docs("some clean words", "x the marked passage y", None)
    assert sorted(r[0] for r in drop_contaminated(docs, make_items(("1", "The marked passage."))).collect()) == [0, 2]
    assert drop_contaminated(docs, make_items()).count() == 3
    assert contamination_report(make_docs(), make_items(("1", "x"))).count() == 0


def test_filter_decides_by_row_with_repeated_and_null_ids(make_docs, make_items):
    docs = make_docs((1, "x the marked passage"), (1, "clean"), (None, "the marked passage y"), (None, "clean too"))
    kept = drop_contaminated(docs, make_items(("1", "The marked passage."))).collect()
    assert sorted(r["text"] for r in kept) == ["clean", "clean too"]
