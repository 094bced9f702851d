"""Quality selection by importance resampling of hashed word n-grams."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftlake.llm.ngrams import MIX, slot_counts
from riftlake.session import workspace

# A word or pair counts as typical of the target as far as it is more frequent there than expected. So
# many occurrences as expected are added to both numbers, which keeps rare ones near no weight.
WORD_PRIOR, PAIR_PRIOR = 5.0, 100.0
BLOCK = 1 << 12  # slots whose counts travel together


def word_grams(text: str | None, bits: int) -> np.ndarray:
    """Slots of all words of `text`, followed by those of all word pairs, which lie above the words'.
    Signs count as part of their word."""
    words = (text or "").split()
    if not words:
        return np.empty(0, dtype=np.int64)
    single = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    pairs = (single[:-1] * np.uint64(3) + single[1:]) * MIX
    slots = (np.concatenate((single, pairs)) >> np.uint64(64 - bits)).astype(np.int64)
    slots[len(words):] += 1 << bits
    return slots


def gram_counts(texts: DataFrame, bits: int) -> np.ndarray:
    """Occurrences in all `texts`: a row for the slots of words and one for those of pairs.

    Every task counts its texts in full and passes compressed blocks of counts on, which are added up as
    they arrive. So no task and no row holds more than one table of counts, however many texts there are.
    """
    schema = "block int, counts binary"

    def blocks(counts: dict[int, np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame({"block": list(counts), "counts": [zlib.compress(c.tobytes(), 1) for c in counts.values()]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = slot_counts((word_grams(text, bits) for batch in batches for text in batch["text"]), bits + 1)
        yield blocks({n: part for n, part in enumerate(total.reshape(-1, BLOCK)) if part.any()})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch["block"], batch["counts"]):
                total[block] = total.get(block, 0) + np.frombuffer(zlib.decompress(data), dtype=np.int64)
        yield blocks(total)

    counts = np.zeros(((2 << bits) // BLOCK, BLOCK))
    for block, data in texts.select("text").mapInPandas(count, schema).repartition("block").mapInPandas(add, schema).collect():
        counts[block] = np.frombuffer(zlib.decompress(data), dtype=np.int64)
    return counts.reshape(2, -1)


def gram_weights(target: np.ndarray, everything: np.ndarray) -> np.ndarray:
    """For each slot, the log of how much more frequent it is in the target than in all texts."""
    prior = np.array([[WORD_PRIOR], [PAIR_PRIOR]])
    part = target.sum(axis=1, keepdims=True) / np.maximum(1, everything.sum(axis=1, keepdims=True))
    return np.log((target + prior) / (everything * part + prior)).astype(np.float32).ravel()


def sample_by_importance(docs: DataFrame, target: DataFrame, share: float = 0.8, seed: int = 0, bits: int = 21,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Samples `share` of `docs` so that the selection resembles `target`.

    Two models give the probability of a text as the product over its hashed words and word pairs:
    one counts the texts of `target`, the other all of `docs`. The log of their ratio is a document's
    weight. Adding Gumbel noise and taking the largest keys samples without replacement in proportion
    to the ratios. The noise depends on the id and `seed` only.

    Words are hashed to 2 to the power of `bits` slots (11 or more), and pairs to as many of their own,
    whatever the size of the corpus. The driver and each task hold one number for each slot.

    Returns one row per input row: the id column, `n_grams`, `log_weight`, `sample_key` and `selected`.
    Exactly `share` of the rows, rounded up, are selected; equal keys are ordered by id. Null and empty
    texts come last, in the order of a hash of their id. Rows equal in id and key are ordered arbitrarily.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ratio = gram_weights(gram_counts(target.select(F.col(text_col).alias("text")), bits), gram_counts(texts, bits))

    @F.pandas_udf("n_grams long, log_weight double")
    def weigh(text: pd.Series) -> pd.DataFrame:
        slots = [word_grams(t, bits) for t in text]
        return pd.DataFrame({"n_grams": [len(s) for s in slots],
                             "log_weight": [float(ratio[s].sum(dtype=np.float64)) if len(s) else -math.inf for s in slots]})

    # A uniform number strictly between 0 and 1 from the id.
    uniform = (F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(2 ** 52)) + 0.5) / 2.0 ** 52
    weighed = (texts.select("id", weigh("text").alias("w")).select("id", "w.*")
               .withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform)))
               .withColumn("row", F.monotonically_increasing_id()))
    # Written once, since finding the cut reads the keys several times.
    path = f"{workspace(docs.sparkSession, 'quality')}/weights"
    weighed.write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    return top_rows(rows, "sample_key", math.ceil(share * rows.count())).drop("row").withColumnRenamed("id", id_col)


def top_rows(rows: DataFrame, key: str, wanted: int, slices: int = 4096, sortable: int = 1_000_000,
             level: int = 0) -> DataFrame:
    """Adds `selected`, true for the `wanted` rows with the largest `key`.

    Rows are counted in slices of the key's range. Slices above the cut are selected whole. The slice that
    the cut falls in is sliced again until it has no more than `sortable` rows, which one task can sort, or
    only rows equal in key. Rows with an infinite key come last; they may be many, so they have as many
    slices of their own, by the hash of `id` or, without one, of `row`.
    """
    finite = F.when(F.abs(key) < math.inf, F.col(key))
    low, high, total = rows.agg(F.min(finite), F.max(finite), F.count("*")).first()
    width = ((high - low) / slices or 1.0) if low is not None else 1.0
    hashed = F.pmod(F.xxhash64("id", F.when(F.col("id").isNull(), F.col("row")), F.lit(level)), F.lit(slices))
    place = (F.when(finite.isNull(), hashed - slices)
             .otherwise(F.floor((F.col(key) - F.lit(low or 0.0)) / width)).cast("int"))
    placed = rows.withColumn("slice", place)
    taken, cut, size = 0, -slices - 1, 0
    for row in placed.groupBy("slice").count().orderBy(F.desc("slice")).collect():
        if taken + row["count"] > wanted:
            cut, size = row["slice"], row["count"]
            break
        taken += row["count"]
    whole = placed.where(F.col("slice") != cut).withColumn("selected", F.col("slice") > cut).drop("slice")
    split = placed.where(F.col("slice") == cut)
    if sortable < size < total:
        return whole.unionByName(top_rows(split.drop("slice"), key, wanted - taken, slices, sortable, level + 1))
    rank = F.row_number().over(Window.partitionBy("slice").orderBy(F.desc(key), "id"))
    return whole.unionByName(split.withColumn("selected", rank <= wanted - taken).drop("slice"))
