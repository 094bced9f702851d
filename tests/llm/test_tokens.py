"""Word-wise encoding, section token counts, token files and packing against whole-text encoding."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riftlake.llm.cutting_stock import pack_histogram
from riftlake.llm.packing import pack
from riftlake.llm.token_counts import attribute, section_token_counts
from riftlake.llm.token_files import framed, read_document, read_record, read_token_files, write_token_files
from riftlake.llm.tokens import BYTE_LEVEL_PIECES, WORD_PIECES, PieceEncoder, byte_lengths, tokenizer_path

BYTES, WORDS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("word_bpe_49k.json")
ODD = ["", " ", "a", "  a  b   c\n\n d \t\n", "x   y   z", "it's  <|endoftext|> <|startoftext|>é́", "ΑΣ ΑΣ.",
       "\x1c\x1d a\x85b \r\n\r\n", "😀 1234 $$$ a_b​", "word " * 3000]


@pytest.fixture(scope="module")
def encoders():
    return {path: PieceEncoder(path, pieces, most_pieces=50)
            for path, pieces in ((BYTES, BYTE_LEVEL_PIECES), (WORDS, WORD_PIECES))}


def whole(encoder, text):
    return encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("path", [BYTES, WORDS], ids=["byte-level", "words"])
def test_pieces_encode_like_whole_texts(encoders, corpus, path):
    texts = ODD + [r["text"] or "" for r in corpus.select("text").limit(150).collect()]
    for text in texts:
        assert encoders[path].encode(text).tolist() == whole(encoders[path], text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab1é.'s \n\t  　", max_size=40))
def test_any_white_space_encodes_like_whole_texts(encoders, text):
    for encoder in encoders.values():
        assert encoder.encode(text).tolist() == whole(encoder, text)


@pytest.mark.parametrize("path", [BYTES, WORDS], ids=["byte-level", "words"])
def test_special_tokens_in_texts_encode_as_the_library_does(encoders, path):
    fresh = Tokenizer.from_file(path)
    for text in ("a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|><|startoftext|> Y  z", "<|ENDOFTEXT|> <|endoftext|", "一" * 500):
        assert encoders[path].encode(text).tolist() == fresh.encode(text, add_special_tokens=False).ids
    assert max(map(len, encoders[path])) <= 64


def test_every_token_is_counted_once(corpus, encoders):
    got = defaultdict(int)
    for row in section_token_counts(corpus, BYTES, ["source", "text"]).collect():
        got[row["doc_id"]] += row["n_tokens"]
    for row in corpus.collect():
        assert got[row["doc_id"]] == len(encoders[BYTES].encode((row["source"] or "") + "\n" + (row["text"] or "")))


def test_lines_and_their_characters(make_docs):
    rows = section_token_counts(make_docs("é one\n\ntwo", None), BYTES).collect()
    assert [tuple(r)[:5] for r in rows] == [(0, "text", 0, 0, 6), (0, "text", 1, 6, 7), (0, "text", 2, 7, 10),
                                            (1, "text", 0, 0, 0)]
    assert rows[3]["n_tokens"] == 0


def test_crossing_tokens_follow_the_rule():
    ends, bounds = np.array([2, 7, 9]), np.array([0, 3, 9])
    assert [x.tolist() for x in attribute(ends, bounds, "most")] == [[1, 2], [0, 1]]
    assert [x.tolist() for x in attribute(ends, bounds, "first")] == [[2, 1], [1, 0]]
    assert attribute(np.array([4]), np.array([0, 2, 4]), "most")[0].tolist() == [1, 0]


def test_files_give_back_every_document(spark, corpus, encoders, tmp_path):
    folder = f"file://{tmp_path}/tokens"
    index = write_token_files(corpus.repartition(5), folder, BYTES).collect()
    start = 0
    got = {r["doc_id"]: tuple(r)[1:] for r in read_token_files(spark, folder).collect()}
    for row in sorted(corpus.collect(), key=lambda r: r["doc_id"]):
        ids = np.append(encoders[BYTES].encode(row["text"] or ""), np.uint32(0)).astype("<u4")
        assert got[row["doc_id"]] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    for row in index[:20]:
        number, ids = read_document(folder, row["file"], row["offset"])
        assert number == row["id"] and len(ids) == row["n_tokens"]


def test_token_files_without_ids_or_rows(spark, make_docs, tmp_path):
    write_token_files(make_docs((None, "a"), (-3, None)), f"{tmp_path}/some", BYTES)
    assert [tuple(r)[:3] for r in read_token_files(spark, f"{tmp_path}/some").orderBy("start").collect()] == \
        [(None, 0, 2), (-3, 2, 1)]
    write_token_files(make_docs(), f"{tmp_path}/none", BYTES)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_damaged_records_are_refused():
    import io
    record = bytearray(framed(b"some body"))
    assert read_record(io.BytesIO(bytes(record))) == b"some body"
    for place in (0, 9, 14, len(record) - 1):
        damaged = bytearray(record)
        damaged[place] ^= 1
        with pytest.raises(ValueError):
            read_record(io.BytesIO(bytes(damaged)))


def check_packing(docs, encoder, capacity=4096):
    rows = pack(docs, WORDS, capacity=capacity).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_doc[row["doc_id"]].append(row)
        by_sequence[row["sequence_id"]].append(row)
    for doc in docs.collect():
        ids = np.append(encoder.encode(doc["text"] or ""), np.uint32(2)).astype("<u4")
        reached = 0
        for piece in sorted(by_doc[doc["doc_id"]], key=lambda r: r["start"]):
            assert piece["start"] == reached and piece["doc_tokens"] == len(ids)
            reached += piece["length"]
            assert piece["ids_crc32"] == zlib.crc32(ids[piece["start"]:reached].tobytes())
        assert reached == len(ids)
    for pieces in by_sequence.values():
        reached = 0
        for piece in sorted(pieces, key=lambda r: r["offset"]):
            assert piece["offset"] == reached
            reached += piece["length"]
        assert reached <= capacity
    return sum(r["length"] for r in rows) / (capacity * len(by_sequence))


def test_packing_is_complete_and_dense(corpus, encoders):
    assert check_packing(corpus, encoders[WORDS]) > 0.98


def test_packing_odd_texts(make_docs, encoders):
    check_packing(make_docs(None, "", "a", "word " * 5000, *["same text"] * 40), encoders[WORDS], capacity=64)
    assert pack(make_docs(), WORDS).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(0, 500), max_size=12))
def test_plan_uses_up_the_histogram(histogram):
    plan = pack_histogram(histogram, 32)
    used = defaultdict(int)
    for pattern, times in plan:
        assert sum(size * count for size, count in pattern.items()) <= 32
        for size, count in pattern.items():
            used[size] += count * times
    assert dict(used) == {size: count for size, count in histogram.items() if count}
    least = -(-sum(size * count for size, count in histogram.items()) // 32)
    large = sum(count for size, count in histogram.items() if size > 16)
    assert sum(times for _, times in plan) >= max(least, large)


def test_short_documents_fill_sequences(make_docs):
    packed = pack(make_docs(*["a"] * 2000), WORDS).collect()
    assert {r["length"] for r in packed} == {2} and {r["sequence_id"] for r in packed} == {0}
    assert sorted(r["offset"] for r in packed) == list(range(0, 4000, 2))


def test_files_are_read_by_tasks_of_their_own_and_repeated_ids_keep_their_order(make_docs, spark, tmp_path, request):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"  # small ranges would share a file
    spark.conf.set(coalesce, "false")
    request.addfinalizer(lambda: spark.conf.set(coalesce, "true"))
    docs = make_docs(*[(k // 3 if k % 7 else None, f"text {k}") for k in range(600)])
    starts = []
    for turn, parts in enumerate((3, 11)):
        folder = str(tmp_path / f"files-{turn}")
        files = write_token_files(docs.repartition(parts), folder, BYTES).select("file").distinct().count()
        read = read_token_files(spark, folder)
        assert files > 1 and read.rdd.getNumPartitions() == files
        starts.append(sorted(map(str, read.collect())))
    assert starts[0] == starts[1]
