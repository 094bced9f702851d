"""Benchmark decontamination: a prefix-filtered join of item windows with documents."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftlake.llm.words import keyed_rows, without_ids, words_of


def item_windows(items: DataFrame, width: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every run of `width` words of each item: `item` and `window`.

    An item of fewer words is one window; one without words has none.
    """
    last = F.greatest(F.size("words") - width, F.lit(0))
    return (items.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
            .where(F.size("words") > 0)
            .select("item", "words", F.explode(F.sequence(F.lit(0), last)).alias("start"))
            .select("item", F.slice("words", F.col("start") + 1, width).alias("window")).distinct())


def document_words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every word of each document with its place; `words` is the whole list, not copied per row
    unless a later step keeps it."""
    return (docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
            .select("id", "words", F.posexplode_outer("words").alias("at", "word")))


def occurrences(docs: DataFrame, items: DataFrame, width: int = 10, most_windows: int = 200_000,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places where a window of an item stands word for word in a document.

    A window occurs only where all of its words do, so its prefix, in order of rarity over all
    documents, needs a single word: the rarest. Documents are joined on that word only. Its offset
    in the window fixes where the window would begin, which must leave room for all of it in the
    document, and the words there are compared.

    The windows are sent to every executor, at most about `most_windows` at a time. A larger
    benchmark is cut by item into several passes over the documents.
    Returns `id`, `start`, `length` (words) and `item`.
    """
    windows = item_windows(items, width)
    passes = max(1, math.ceil(windows.count() / most_windows))
    found = None
    for number in range(passes):
        part = windows.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number)
        vocabulary = part.select(F.explode("window").alias("word")).distinct()
        counts = (document_words(docs, id_col, text_col).select("word").join(F.broadcast(vocabulary), "word")
                  .groupBy("word").agg(F.count("*").alias("n")))
        rarest = (part.select("item", "window", F.posexplode("window").alias("offset", "word"))
                  .join(counts, "word")  # a window with a word that no document has occurs nowhere
                  .groupBy("item", "window")
                  .agg(F.count("*").alias("known"), F.min(F.struct("n", "word", "offset")).alias("first"))
                  .where(F.col("known") == F.size("window"))
                  .select("item", "window", F.col("first.word").alias("word"), F.col("first.offset").alias("offset")))
        start = F.col("at") - F.col("offset")
        fits = (start >= 0) & (start + F.size("window") <= F.size("words"))
        hits = (document_words(docs, id_col, text_col).join(F.broadcast(rarest), "word")
                .where(F.when(fits, F.slice("words", start + 1, F.size("window")) == F.col("window")).otherwise(False))
                .select("id", start.alias("start"), F.size("window").alias("length"), "item"))
        found = hits if found is None else found.unionByName(hits)
    return found


def contamination_report(docs: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id",
                         text_col: str = "text", most_windows: int = 200_000) -> DataFrame:
    """How much of each document stands in benchmark items.

    Returns one row per input row: the id column, `n_words`, `n_hit` (words inside any occurrence),
    `n_items` (items with occurring windows), `items_sha256` (digest of their ids, sorted as text and
    comma-joined) and `contaminated`. Null text has no words, a null item id counts as empty text,
    other columns are ignored, and rows that repeat an id share the places found in any of them.
    """
    places = occurrences(docs, items, width, most_windows, id_col, text_col)
    before = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = (places.select("id", "start", end.alias("end")).distinct()
               .withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
               .groupBy("id").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "reached")))
                                  .alias("n_hit")))
    named = (places.groupBy("id").agg(F.array_sort(F.collect_set(F.coalesce("item", F.lit("")))).alias("items")))
    hit = covered.join(named.withColumnRenamed("id", "named_id"), F.col("id").eqNullSafe(F.col("named_id")))
    counted = docs.select(F.col(id_col), F.size(words_of(F.col(text_col))).cast("long").alias("n_words"))
    joined = counted.join(hit, F.col(id_col).eqNullSafe(F.col("id")), "left")
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(F.col(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                         F.size(items_found).cast("long").alias("n_items"),
                         F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"),
                         (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = 10, text_col: str = "text") -> DataFrame:
    """`docs` without the rows in whose text a window of an item occurs, whatever their ids."""
    keyed, row = keyed_rows(docs)
    return without_ids(keyed, occurrences(keyed, items, width, id_col=row, text_col=text_col).select("id").distinct(),
                       row).drop(row)
