"""Near-duplicate documents: an exact Jaccard join of word n-gram sets that treats sets by size.

Small sets are joined on subsets: a linked pair of them differs by so little that both hold a
common subset with at most one element left out. Large sets are joined through inverted lists of
their rarest n-grams. Every candidate pair is then compared on its whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riftlake.operators.components import connected_components
from riftlake.llm.ngrams import MIX, slot_counts
from riftlake.llm.words import keyed_rows, without_ids
from riftlake.session import workspace

BASE = np.uint64(0xD6E8FEB86659FD93)  # odd, so powers have an inverse modulo 2 ** 64
COUNT_BITS = 18  # n-gram counts are kept in this many slots, as powers of two
LOOKUP_COST = 20  # comparing a candidate on its whole set, in written keys
DRAWN = 3  # members of a list that all others are compared with first, beside its smallest set
SKETCH = 512  # bits that bound how much two sets differ
MOST_SENT = 1_000_000  # ids sent to every executor at once; more are joined by shuffle
SETS = "id long, size long, sum long, mix long, sketch array<long>, subsets int, keys array<long>"


@dataclass(frozen=True)
class Similarity:
    """Sets of `words`-word shingles are linked from `percent` % Jaccard similarity."""

    words: int = 5
    percent: int = 80

    def prefix(self, size: int) -> int:
        """How many of its rarest n-grams a set lists: a linked set has at least one of them."""
        return size - -(-self.percent * size // 100) + 1

    def boundary(self) -> int:
        """The largest size for which subsets are enumerated.

        Sets up to it can be linked only if each has at most one element that the other lacks, and
        their subsets cost no more than list entries and the comparisons that follow them.
        """
        size = 1
        while ((size - 1) * 100 < self.percent * (size + 1)  # one side two short, the other complete
               and size + 2 <= self.prefix(size + 1) + LOOKUP_COST):
            size += 1
        return size


class Shingler:
    """Hashes of the word n-grams of a text, from running sums over its bytes."""

    def __init__(self, words: int):
        self.words = words
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def __call__(self, text: str | None) -> np.ndarray:
        """The distinct n-gram hashes in order. Words are runs without white space, with A-Z lower-cased;
        fewer words than n are one n-gram, none are an empty set."""
        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            return np.empty(0, dtype=np.uint64)
        data = np.frombuffer(b" ".join(words), dtype=np.uint8)
        if len(data) >= len(self.powers):
            size = 2 * len(data)
            self.powers = np.concatenate(([np.uint64(1)], np.full(size, BASE))).cumprod(dtype=np.uint64)
            inverse = np.uint64(pow(int(BASE), -1, 2 ** 64))
            self.inverses = np.concatenate(([np.uint64(1)], np.full(size, inverse))).cumprod(dtype=np.uint64)
        sums = np.concatenate(([np.uint64(0)], np.cumsum(data * self.powers[:len(data)], dtype=np.uint64)))
        spaces = np.flatnonzero(data == 32)
        starts, ends = np.append(0, spaces + 1), np.append(spaces, len(data))
        last = min(self.words, len(starts)) - 1
        starts, ends = starts[:len(starts) - last], ends[last:]
        return np.unique(scatter((sums[ends] - sums[starts]) * self.inverses[starts]))


def scatter(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit hashes evenly, one to one."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def slots_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def ngram_counts(texts: DataFrame, words: int) -> np.ndarray:
    """Occurrences of all n-grams over all documents, added up in a fixed number of slots."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        total = slot_counts((slots_of(shingler(text)) for batch in batches for text in batch["text"]), COUNT_BITS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"slot": used, "n": total[used]})

    found = (texts.select("text").mapInPandas(count, "slot int, n long")
             .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    counts[found["slot"]] = found["n"]
    return counts


def join_keys(shingles: np.ndarray, similarity: Similarity, boundary: int, counts: np.ndarray) -> tuple[int, np.ndarray]:
    """The keys under which a set meets every set that it may be linked with: first those of subsets, whose
    number comes with them, then its rarest n-grams in order."""
    size, subsets, rarest = len(shingles), shingles[:0], shingles[:0]
    if 0 < size <= boundary:
        # A subset is the sum of its elements: the whole set, and the set without each of them if a
        # set of that size can still be similar enough.
        without = shingles if 100 * (size - 1) >= similarity.percent * size else shingles[:0]
        subsets = scatter(shingles.sum(dtype=np.uint64) - np.append(np.uint64(0), without))
    if 100 * size >= similarity.percent * (boundary + 1):  # large, or small with large partners
        rarest = shingles[np.argsort(counts[slots_of(shingles)], kind="stable")[:similarity.prefix(size)]]
    return len(subsets), np.concatenate((subsets, rarest)).view(np.int64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For every bit, whether an odd number of elements falls on it. Common elements cancel out between two
    sets, so their sketches differ in at most as many bits as the sets differ in elements."""
    odd = np.bincount((shingles % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Size, fingerprint, sketch and join keys of every document's set."""
    counts, boundary = ngram_counts(texts, similarity.words), similarity.boundary()

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(similarity.words)
        for batch in batches:
            rows = []
            for number, text in zip(batch["id"], batch["text"]):
                shingles = shingler(text)
                rows.append((None if pd.isna(number) else int(number), len(shingles),
                             int(shingles.sum(dtype=np.uint64).view(np.int64)),
                             int(scatter(shingles + MIX).sum(dtype=np.uint64).view(np.int64)),
                             sketch(shingles), *join_keys(shingles, similarity, boundary, counts)))
            columns = ["id", "size", "sum", "mix", "sketch", "subsets", "keys"]
            yield pd.DataFrame(rows, columns=columns).astype({"id": "Int64"})

    return texts.mapInPandas(build, SETS)


def common_least(similarity: Similarity) -> Column:
    """How many elements linked sets of `size_a` and `size_b` have in common, at least."""
    return F.ceil(similarity.percent * (F.col("size_a") + F.col("size_b")) / (100 + similarity.percent))


def may_meet(similarity: Similarity) -> Column:
    """Whether sets that share the elements at `place_a` and `place_b` can be linked if these are the first that
    they share in order of rarity. Linked sets pass at least there; what follows must hold enough elements."""
    left = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    return left >= common_least(similarity)


def may_differ(similarity: Similarity) -> Column:
    """Whether `sketch_a` and `sketch_b` differ in no more bits than linked sets may differ in elements."""
    bits = sum(F.bit_count(F.col("sketch_a")[k].bitwiseXOR(F.col("sketch_b")[k])) for k in range(SKETCH // 64))
    return bits <= F.col("size_a") + F.col("size_b") - 2 * common_least(similarity)


def enough_shared_keys(similarity: Similarity) -> Column:
    """Whether sets with the keys `keys_a` and `keys_b` share enough of them to be linked.

    A large set lists more of its rarest n-grams than it may have for itself, and both sides order them
    alike, so the surplus is listed by both.
    """
    def surplus(size: str) -> Column:
        return common_least(similarity) - F.ceil(similarity.percent * F.col(size) / 100) + 1

    large = F.least("size_a", "size_b") > similarity.boundary()
    least = F.when(large, F.least(surplus("size_a"), surplus("size_b"))).otherwise(1)
    return F.size(F.array_intersect("keys_a", "keys_b")) >= least


def members(rows: DataFrame, pairs: DataFrame, path: str) -> DataFrame:
    """The `rows` whose `id` is in `pairs`. Few ids are sent to the rows, which then stay where they are."""
    pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct().write.parquet(path)
    ids = rows.sparkSession.read.parquet(path)
    return rows.join(F.broadcast(ids) if ids.count() <= MOST_SENT else ids, "id", "left_semi")


def verified(pairs: DataFrame, texts: DataFrame, sets: DataFrame, similarity: Similarity, path: str) -> DataFrame:
    """Those of `pairs` (`a`, `b`) whose whole sets are similar enough. Written under `path`."""
    spark, words = texts.sparkSession, similarity.words

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "shingles": [shingler(t).view(np.int64) for t in batch["text"]]})

    pairs.write.parquet(f"{path}/close")
    pairs = spark.read.parquet(f"{path}/close")
    listed = members(sets.select("id", "size", "keys"), pairs, f"{path}/close-ids")
    (pairs.join(listed.toDF("a", "size_a", "keys_a"), "a").join(listed.toDF("b", "size_b", "keys_b"), "b")
     .where(enough_shared_keys(similarity)).select("a", "b").write.parquet(f"{path}/pairs"))
    pairs = spark.read.parquet(f"{path}/pairs")
    (members(texts, pairs, f"{path}/ids").mapInPandas(build, "id long, shingles array<long>")
     .write.parquet(f"{path}/sets"))
    sets = spark.read.parquet(f"{path}/sets")
    common = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - common
    (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
     .where(common * 100 >= union * similarity.percent).select("a", "b").write.parquet(f"{path}/links"))
    return spark.read.parquet(f"{path}/links")


def link_components(texts: DataFrame, sets: DataFrame, lists: DataFrame, similarity: Similarity,
                    folder: str) -> DataFrame:
    """Components (`node`, `component`) of all links between sets in `lists` (`key`, `id`, `size`, `place`).

    A list of m similar sets holds m * m pairs, but m - 1 links join them. So each list first compares
    its members with a few of them only: its smallest set, and others drawn anew for every list, so that groups
    in which many pairs fall short are still joined through some list. Members that are still in different components after that
    are compared pair by pair, which leaves no link out. Pairs that differ too much by their place in
    the list or by their sketches are never formed.
    """
    sketches = sets.select("id", "sketch")
    entry = F.struct("id", "size", "place")
    drawn = [F.min_by(entry, F.xxhash64("key", "id", F.lit(draw))) for draw in range(DRAWN)]
    firsts = (lists.groupBy("key").agg(F.array_distinct(F.array(F.min(entry), *drawn)).alias("firsts"))
              .select("key", F.explode("firsts").alias("b")))
    pairs = (lists.toDF("key", "a", "size_a", "place_a").join(firsts, "key")
             .select("a", "size_a", "place_a", F.col("b.id").alias("b"), F.col("b.size").alias("size_b"),
                     F.col("b.place").alias("place_b"))
             .where(may_meet(similarity) & (F.col("a") != F.col("b")))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                     F.when(F.col("a") < F.col("b"), F.col("size_a")).otherwise(F.col("size_b")).alias("size_a"),
                     F.when(F.col("a") < F.col("b"), F.col("size_b")).otherwise(F.col("size_a")).alias("size_b")).distinct())
    pairs = (pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
             .where(may_differ(similarity)).select("a", "b"))
    links = verified(pairs, texts, sets, similarity, f"{folder}/first")
    components = connected_components(links, f"{folder}/first/components")

    lists = (lists.join(components, F.col("id") == F.col("node"), "left")
             .select("key", "id", "size", "place", F.coalesce("component", "id").alias("component")))
    mixed = lists.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    lists.join(mixed.select("key"), "key", "left_semi").join(sketches, "id").write.parquet(f"{folder}/mixed")
    rest = texts.sparkSession.read.parquet(f"{folder}/mixed").select("key", "id", "size", "place", "component", "sketch")
    pairs = (rest.toDF("key", "a", "size_a", "place_a", "component_a", "sketch_a")
             .join(rest.toDF("key", "b", "size_b", "place_b", "component_b", "sketch_b"), "key")
             .where((F.col("a") < F.col("b")) & (F.col("component_a") != F.col("component_b"))
                    & may_meet(similarity) & may_differ(similarity))
             .select("a", "b").distinct())
    more = verified(pairs, texts, sets, similarity, f"{folder}/rest")
    return components if more.isEmpty() else connected_components(links.union(more), f"{folder}/rest/components")


def near_duplicates(docs: DataFrame, similarity: Similarity = Similarity(), id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Groups of documents that links connect.

    Returns one row per input row: the id column, `n_shingles` (size of its set) and `component_id`,
    the smallest id reachable by links, its own included. Equal sets are compared once, as one.
    Null and empty texts have an empty set and are linked with nothing; a row without an id has no
    links and a null component; rows that repeat an id are one document in links. Other columns are
    ignored.
    """
    spark, folder = docs.sparkSession, workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    shingle_sets(texts, similarity).write.parquet(f"{folder}/shingles")
    sets = spark.read.parquet(f"{folder}/shingles")
    equal = ["size", "sum", "mix"]
    first = (sets.where("size > 0 AND id IS NOT NULL").groupBy(*equal)
             .agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    grouped = sets.select("id", *equal).join(first, equal, "left").withColumn("first", F.coalesce("first", "id"))
    copies = grouped.where("id != first").select("id")
    entries = (without_ids(sets.where("id IS NOT NULL"), copies, "id")
               .select("id", "size", "subsets", F.posexplode("keys").alias("at", "key"))
               .select("id", "size", F.greatest(F.col("at") - F.col("subsets"), F.lit(0)).alias("place"), "key"))
    # An entry stays if the next smaller or next larger set of its list is close enough in size.
    in_order = Window.partitionBy("key").orderBy("size", "id")
    near = ((F.lag("size").over(in_order) * 100 >= F.col("size") * similarity.percent)
            | (F.col("size") * 100 >= F.lead("size").over(in_order) * similarity.percent))
    entries.withColumn("near", near).where("near").drop("near").select("key", "id", "size", "place").write.parquet(f"{folder}/lists")
    components = link_components(texts, sets, spark.read.parquet(f"{folder}/lists"), similarity, folder)
    found = (grouped.join(components, F.col("first") == F.col("node"), "left")
             .withColumn("component_id", F.coalesce("component", "first")))
    component = F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")
    return found.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component)


def drop_near_duplicates(docs: DataFrame, similarity: Similarity = Similarity(), id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """`docs` with one row of each group, the one with the smallest id. Null ids give way to others; of
    rows that share the id, or have none, one stays."""
    keyed, row = keyed_rows(docs, id_col)
    ids = keyed.select(F.col(row).alias("row"), F.col(id_col).alias("id"))
    groups = near_duplicates(keyed, similarity, row, text_col).select(F.col(row).alias("row"), "component_id")
    # Only groups of several rows take part; all others stay.
    copies = groups.where(F.col("component_id") != F.col("row"))
    members = copies.union(copies.select(F.col("component_id").alias("row"), "component_id").distinct())
    order = F.struct(F.col("id").isNull().alias("missing"), "id", "row")
    kept = members.join(ids, "row").groupBy("component_id").agg(F.min(order)["row"].alias("row")).select("row")
    return without_ids(keyed, members.join(kept, "row", "left_anti").select("row"), row).drop(row)
