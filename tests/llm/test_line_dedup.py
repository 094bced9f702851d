"""Removal of common lines against plain Python."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from riftlake.llm.line_dedup import BLANKS, drop_common_lines


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(texts, least=10, shortest=1):
    split = [(text or "").split("\n") for text in texts]
    keys = [[lowered(line.strip(BLANKS)) for line in lines] for lines in split]
    found = Counter(key for line_keys in keys for key in set(line_keys))
    rows = []
    for lines, line_keys in zip(split, keys):
        kept = [line for line, key in zip(lines, line_keys) if len(key) < shortest or found[key] < least]
        rows.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return Counter(rows)


def got(docs, **settings):
    return Counter((r["n_lines"], r["n_dropped"], r["text"]) for r in drop_common_lines(docs, **settings).collect())


def test_odd_corpus_matches_plain_python(corpus):
    texts = [r["text"] for r in corpus.collect()]
    assert got(corpus) == expected(texts)
    assert got(corpus, least_documents=3, least_length=20) == expected(texts, 3, 20)


def test_blanks_case_and_line_breaks(make_docs):
    texts = [" Share \t\nonly A\n\n", "sHARE\r\n\nÉ share", "share\x0b", "É share\né share\n", " share", None, "", "\n"]
    for least in (2, 3):
        assert got(make_docs(*texts), least_documents=least) == expected(texts, least)


def test_a_line_repeated_in_one_document_counts_once(make_docs):
    texts = ["again\n" * 50 + "end", "again\nmore"]
    assert got(make_docs(*texts), least_documents=3) == expected(texts, 3)
    assert got(make_docs(*texts), least_documents=2) == expected(texts, 2)


def test_rows_decide_for_themselves_with_repeated_and_null_ids(make_docs):
    docs = make_docs((1, "a\nb"), (1, "a\nc"), (None, "a"), (None, "d")).withColumn("row_key", F.lit("x"))
    rows = {(r["doc_id"], r["text"]) for r in drop_common_lines(docs, least_documents=3).collect()}
    assert rows == {(1, "b"), (1, "c"), (None, ""), (None, "d")}


def test_long_text_and_empty_table(make_docs):
    texts = ["\n".join(f"line {k % 5000}" for k in range(50_000)), *["line 7"] * 3]
    assert got(make_docs(*texts), least_documents=4) == expected(texts, 4)
    assert drop_common_lines(make_docs()).count() == 0
