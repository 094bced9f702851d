"""Fixed phrases of a corpus: words that stand together far more often than apart.

Every word opens a suffix, which is cut after four words. Equal suffixes are counted where they are
read, and are then routed by their two leading words, so all that continue one pair meet in one task.
There a multikey quicksort orders pointers to them; its equal partitions are the phrases, and their
sizes the counts. A partition too small for a frequent phrase is abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftlake.llm.ngrams import MIX
from riftlake.session import workspace

LONGEST = 4  # words in a phrase
SLOT_BITS = 12  # leading pairs are counted in this many slots to find the ones to divide
CHUNK = 1 << 21  # bytes of text whose suffixes are counted together
BREAK = b"\n"  # ends a piece of text; no phrase crosses it
# A-Z become a-z, the signs that end a piece a line feed, and tabs a space.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 9 + b" ")


def word_codes(data: bytes) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of `data`, which are divided by spaces, and their numbers in order; a word that is
    a line feed has the number -1."""
    coded = pc.split_pattern(pa.array([data], pa.large_binary()), b" ").values.dictionary_encode()
    words, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    ends, nothing = (pc.index(words, pa.scalar(token, pa.large_binary())).as_py() for token in (BREAK, b""))
    codes = codes[codes != nothing]
    codes[codes == ends] = -1
    return words, codes


def pieces(text: bytes) -> bytes:
    """`text` in lower case, with a line feed between spaces for everything that ends a piece."""
    return text.translate(PLAIN).replace(BREAK, b" \n ")


def suffixes(data: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of a text, the distinct suffixes as rows of word numbers (-1 after the end of a piece)
    and how often each occurs."""
    words, codes = word_codes(pieces(data))
    codes = np.append(codes, np.full(LONGEST, -1))
    columns = [codes[:-LONGEST]]
    for ahead in range(1, LONGEST):
        columns.append(np.where(columns[-1] < 0, -1, codes[ahead:ahead - LONGEST]))
    rows = np.stack(columns, axis=1)[columns[0] >= 0]
    if not len(rows):
        return words, rows, np.empty(0, dtype=np.int64)
    span = len(words) + 1
    first, second = rows[:, 0] * span + rows[:, 1], rows[:, 2] * span + rows[:, 3]
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    starts = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])))
    return words, rows[order[starts]], np.diff(np.append(starts, len(order)))


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The texts of each language (null: und), joined to chunks of about `CHUNK` bytes. A longer text is a
    chunk of its own."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):  # one text at a time
            waiting.setdefault(lang, []).append(text := text.as_py().encode())
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] >= CHUNK:
                yield lang, BREAK.join(waiting.pop(lang))
                sizes[lang] = 0
    for lang, texts in waiting.items():
        yield lang, BREAK.join(texts)


def scattered(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A hash for each word, and 0 for the number -1."""
    return np.append(pd.util.hash_array(np.array(words.to_pylist(), dtype=object), categorize=False), np.uint64(0))


def pair_slots(lang: str, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The slots of word pairs, by the hashes of their words."""
    seed = pd.util.hash_array(np.array([lang], dtype=object))[0]
    return (scattered(first * np.uint64(3) + second + seed) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def pair_loads(texts: DataFrame) -> DataFrame:
    """Words of each language by the slot of the pair that they open: `lang`, `slot` and `n`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in chunks(batches):
            words, codes = word_codes(pieces(data))
            hashes = word_hashes(words)[np.append(codes, -1)]
            total = np.bincount(pair_slots(lang, hashes[:-1], hashes[1:])[codes >= 0], minlength=1 << SLOT_BITS)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "slot": used, "n": total[used]})

    return texts.mapInArrow(count, "lang string, slot long, n long")


def routed_suffixes(texts: DataFrame, parts: np.ndarray) -> DataFrame:
    """Distinct suffixes of every chunk and their numbers, by the slot of their leading pair. `parts` says by
    slot over how many routes its suffixes are dealt, by their third word.

    A row holds all suffixes that a chunk has for a route, as one text. They are in order, so equal
    beginnings stand together and compress well.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in chunks(batches):
            words, rows, n = suffixes(data)
            hashes = word_hashes(words)
            slots = pair_slots(lang, hashes[rows[:, 0]], hashes[rows[:, 1]])
            third = (hashes[rows[:, 2]] >> np.uint64(32)).astype(np.int64)
            route = slots + (third % parts[slots] << SLOT_BITS)
            order = np.argsort(route, kind="stable")
            route, rows, n = route[order], rows[order], n[order].astype(np.int32)
            columns = [words.take(pa.array(np.maximum(column, 0), mask=column < 0)) for column in rows.T]
            joined = pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary()), null_handling="skip")
            used, starts = np.unique(route, return_index=True)
            ends = np.append(starts, len(route))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), joined)
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * len(used), "suffixes": pc.binary_join(lists, pa.scalar(b" \n ", pa.large_binary())).cast(pa.binary()),
                "n": [n[start:end].tobytes() for start, end in zip(ends, ends[1:])],
                "route": used, "divided": parts[used % len(parts)] > 1})

    return texts.mapInArrow(read, "lang string, suffixes binary, n binary, route long, divided boolean")


def equal_partitions(keys: np.ndarray, n: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort of pointers to the rows of `keys`, one column after the other.

    Yields, for each beginning that rows with a total `n` of at least `least` share, one of these rows,
    the length of the beginning and the total. Negative keys end a row. Partitions that cannot reach
    `least` are left unsorted.
    """
    waiting = [(np.arange(len(keys)), 0)] if len(keys) else []
    while waiting:
        pointers, depth = waiting.pop()
        column = keys[pointers, depth]
        pivot = column[len(column) // 2]
        for side in (column < pivot, column > pivot, column == pivot):
            part = pointers[side]
            total = int(n[part].sum(dtype=np.int64))
            if total < least:
                continue
            if side[len(column) // 2]:  # the equal partition
                if pivot < 0:
                    continue
                yield int(part[0]), depth + 1, total
                if depth + 1 < keys.shape[1]:
                    waiting.append((part, depth + 1))
            else:
                waiting.append((part, depth))


def phrase_counts(routed: DataFrame, least: int) -> DataFrame:
    """Counts of all single words, and of phrases as far as they can be frequent: `lang`, `phrase`, `words`
    and `n`, to be added up."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (here := list(batches)):
            return
        table = pa.Table.from_batches(here)
        numbers = [np.frombuffer(n, dtype=np.int32) for n in table["n"].to_pylist()]
        in_row, n = [len(row) for row in numbers], np.concatenate(numbers)
        divided = np.repeat(table["divided"].to_numpy(), in_row)
        langs = table["lang"].combine_chunks().dictionary_encode()
        lang = np.repeat(langs.indices.to_numpy().astype(np.int64), in_row)
        words, codes = word_codes(b" \n ".join([*table["suffixes"].to_pylist(), b""]))
        ends = np.flatnonzero(codes < 0)
        starts = np.append(0, ends[:-1] + 1)
        lengths = ends - starts
        keys = np.full((len(n), LONGEST), -1)
        for place in range(LONGEST):
            has = lengths > place
            keys[has, place] = codes[starts[has] + place]
        lead = lang * len(words) + keys[:, 0]

        def phrases(pointers: np.ndarray, length: int, totals: np.ndarray) -> pa.RecordBatch:
            columns = [words.take(pa.array(keys[pointers, place])) for place in range(length)]
            joined = pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary()))
            return pa.RecordBatch.from_pydict({
                "lang": langs.dictionary.take(pa.array(lang[pointers])), "phrase": joined.cast(pa.string()),
                "words": np.full(len(pointers), length, dtype=np.int32), "n": totals.astype(np.int64)})

        def totals(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            _, firsts, group = np.unique(groups, return_index=True, return_inverse=True)
            return firsts, group, np.bincount(group, weights=n[pointers]).astype(np.int64)

        pointers = np.arange(len(n))
        firsts, leading, total = totals(lead)
        yield phrases(firsts, 1, total)
        pointers = np.flatnonzero(lengths > 1)
        firsts, pair, total = totals(leading[pointers] * len(words) + keys[pointers, 1])
        # A pair that is dealt over several tasks may be frequent even if it is rare here.
        known = (total >= least) | divided[pointers[firsts]]
        yield phrases(pointers[firsts[known]], 2, total[known])
        frequent = total[pair] >= least
        pointers, pair = pointers[frequent], pair[frequent]
        found = np.array([x for x in equal_partitions(np.column_stack((pair, keys[pointers, 2:])), n[pointers], least)
                          if x[1] > 1], dtype=np.int64).reshape(-1, 3)
        for depth in range(2, LONGEST):
            here = found[found[:, 1] == depth]
            yield phrases(pointers[here[:, 0]], depth + 1, here[:, 2])

    return routed.mapInArrow(count, "lang string, phrase string, words int, n long")


def scored(frequent: DataFrame) -> DataFrame:
    """Phrases of several words with their weakest cut: `a`, `l`, `r` and `score`."""
    known = frequent.select("lang", F.col("phrase").alias("part"), F.col("n").alias("size"))
    cuts = (frequent.where("words > 1")
            .select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .select("*", F.expr("substring_index(phrase, ' ', k)").alias("first"),
                    F.expr("substring_index(phrase, ' ', k - words)").alias("rest")))
    cuts = (cuts.join(known.toDF("lang", "first", "l"), ["lang", "first"])
            .join(known.toDF("lang", "rest", "r"), ["lang", "rest"]))
    # Whole numbers of 38 digits: the products can pass 64 bits.
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * CAST(2000000 AS DECIMAL(7, 0)) div (CAST(l AS DECIMAL(20, 0)) + r)")
    return (cuts.select("lang", "phrase", "words", "a", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
            .groupBy("lang", "phrase", "words", "a").agg(F.min("cut").alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def contained(frequent: DataFrame, percent: int) -> DataFrame:
    """Phrases that a longer one explains: `percent` % or more of their occurrences stand inside it."""
    inner = F.expr("""flatten(transform(sequence(2, words - 1), size -> transform(
        sequence(1, words - size + 1), start -> array_join(slice(split(phrase, ' '), start, size), ' '))))""")
    longer = (frequent.where("words > 2").select("lang", "n", F.explode(F.array_distinct(inner)).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    return (frequent.join(longer, ["lang", "phrase"])
            .where(F.expr(f"CAST(longer AS DECIMAL(20, 0)) * 100 >= CAST(n AS DECIMAL(20, 0)) * {percent}"))
            .select("lang", "phrase"))


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, contained_percent: int = 80,
                 text_col: str = "text", lang_col: str = "lang", route_size: int = 1_000_000) -> DataFrame:
    """The strongest phrases of two to four words in each language.

    Texts are lower-cased (A-Z), divided into pieces at `. , ; : ! ?` and line breaks, and pieces into words
    at spaces and tabs. A phrase is a candidate if it occurs at least `least` times. Its score compares
    its count `a` with the counts `l` and `r` of the two parts of its weakest cut: 1,000,000 times the
    share of 2a in l + r, rounded down. Candidates inside a longer one that has at least
    `contained_percent` % as many occurrences are left out.

    Returns the `most` best of each language: `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` (words of the
    language) and `score`. Equal scores are ordered by `a` and phrase. A null language is `und`, null
    texts have no words, repeated rows count each time, and other columns are ignored. An empty table
    gives no rows. `route_size` bounds how many suffixes meet in one task.
    """
    spark, folder = docs.sparkSession, workspace(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pair_loads(texts).write.parquet(f"{folder}/loads")
    loads = spark.read.parquet(f"{folder}/loads")
    by_slot = loads.groupBy("slot").agg(F.sum("n").alias("n")).toPandas()  # at most one row per slot
    load = np.zeros(1 << SLOT_BITS, dtype=np.int64)
    load[by_slot["slot"]] = by_slot["n"]
    tasks = int(load.sum() // route_size) + 1
    routed = routed_suffixes(texts, 1 + load // route_size).repartition(tasks, "route")
    (phrase_counts(routed, least).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
     .write.parquet(f"{folder}/frequent"))
    frequent = spark.read.parquet(f"{folder}/frequent")
    candidates = scored(frequent).join(contained(frequent, contained_percent), ["lang", "phrase"], "left_anti")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each bucket, so that no task ranks a whole language.
    shared = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    ranked = (candidates.withColumn("rank", F.row_number().over(shared)).where(F.col("rank") <= most)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
              .where(F.col("rank") <= most))
    totals = loads.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
