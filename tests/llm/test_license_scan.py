"""License detection against a word-by-word search in plain Python."""

from __future__ import annotations

import re

from riftlake.llm.license_scan import NOTICES, PHRASES, license_report, license_spans

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text):
    found = words(text)
    places = [(i, p.label) for p in PHRASES for i in range(len(found))
              if found[i:i + len(p.text.split())] == p.text.split()]
    starts = [i for i, _ in places]
    return (len(found), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def check(docs):
    got = {r["doc_id"]: tuple(r)[1:6] for r in license_report(docs).collect()}
    assert got == {r["doc_id"]: expected(r["text"]) for r in docs.collect()}


def test_phrases_match_plain_search(corpus):
    check(corpus)


def test_odd_texts(make_docs):
    check(make_docs(None, "", "MIT", "mit-License mit license", "MIT mit license. license", "GNU General Public\nLICENSE",
                    "the general public, license", "general public licenses", "...", "é MIT Licensé mit licence"))


def test_notice_with_changed_words_is_found_once(make_docs):
    notice = NOTICES[0].text.replace("free of charge", "entirely free of any charge")
    docs = make_docs(f"{'word ' * 500}{notice}{' of the to any' * 50}", "to any of the " * 200)
    got = license_spans(docs).collect()
    assert [(r["doc_id"], r["label"], r["start_word"]) for r in got] == [(0, "mit-notice", 500)]
    assert got[0]["share"] > 0.6
    report = {r["doc_id"]: (r["labels"], r["score"]) for r in license_report(docs).collect()}
    assert report[1] == ("", 0.0) and report[0][0] == "mit-notice"


def test_empty_table(make_docs):
    assert license_report(make_docs()).count() == 0
