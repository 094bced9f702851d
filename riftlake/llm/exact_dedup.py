"""Exact deduplication by merging runs of text digests in a tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftlake.llm.words import free_name, keyed_rows, without_ids
from riftlake.session import workspace

# Two texts count as equal when all of these agree: a cryptographic digest, an independent
# hash and the length in bytes.
FINGERPRINT = ("sha256", "check", "bytes")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `id` and the columns of `FINGERPRINT`. Null text counts as empty."""
    text: Column = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("sha256"),
                       F.xxhash64(text).alias("check"), F.octet_length(text).alias("bytes"))


def merge_runs(runs: DataFrame, fan_in: int = 32, rounds: int = 2, keep: str = "largest") -> DataFrame:
    """One row per `run` and fingerprint of a text that occurs more than once anywhere, with the `keep_id` and
    `group_size` of all its copies.

    `runs` are fingerprints with a `run` from 0 up to `fan_in ** rounds`. Each run is sorted and reduced to one
    row per text. In every round, `fan_in` runs meet and are merged in order, keeping the best id of each
    text, until one run is left. Its findings then go back to the runs that have the text. A text that fills a
    third of the corpus thus travels as one row per run and never comes together in one task.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    # As a struct, the id cannot be updated in a hash table, so Spark sorts the runs and merges them in order.
    kept = F.when(F.col("id").isNotNull(), F.struct("id")).alias("kept")
    first = (runs.select("run", *FINGERPRINT, kept).groupBy("run", *FINGERPRINT)
             .agg(best("kept").alias("kept"), F.count("*").alias("group_size")))
    merged = first
    for left in range(rounds - 1, -1, -1):
        merged = (merged.withColumn("run", F.col("run") % F.lit(fan_in ** left)).groupBy("run", *FINGERPRINT)
                  .agg(best("kept").alias("kept"), F.sum("group_size").alias("group_size")))
    copied = merged.where("group_size > 1").select(*FINGERPRINT, F.col("kept.id").alias("keep_id"), "group_size")
    return first.select("run", *FINGERPRINT).join(copied, list(FINGERPRINT))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 32,
                     rounds: int = 2, keep: str = "largest") -> DataFrame:
    """Which document stands for each text.

    Returns one row per row of `docs`: the id column, `keep_id` (the largest or smallest id
    among equal texts), `group_size`, `kept` and `text_sha256`. Null text equals empty text.
    Rows that repeat an id with the same text are kept or dropped together. A null id is never
    chosen over another id; a group of null ids only is kept whole. Other columns are ignored,
    and an empty table gives an empty result.
    """
    # Texts are read once. All else works on their fingerprints, which are written down.
    path = f"{workspace(docs.sparkSession, 'fingerprints')}/runs"
    run = F.pmod(F.xxhash64("id"), F.lit(fan_in ** rounds)).alias("run")
    fingerprints(docs, id_col, text_col).select("*", run).write.parquet(path)
    digests = docs.sparkSession.read.parquet(path)
    # Only texts with copies take part in the join; all others stand for themselves.
    joined = digests.join(merge_runs(digests, fan_in, rounds, keep), ["run", *FINGERPRINT], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return joined.select(F.col("id").alias(id_col), keep_id.alias("keep_id"),
                         F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                         F.col("id").eqNullSafe(keep_id).alias("kept"), F.col("sha256").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row of each text, the one with the largest id, all columns unchanged.

    Null ids give way to others; of rows that share the id, or have none, one stays.
    """
    keyed, row = keyed_rows(docs, id_col)
    key = free_name("key", keyed)
    decided = exact_duplicates(keyed.withColumn(key, F.struct(F.col(id_col).alias("id"), F.col(row).alias("row"))),
                               key, text_col)
    return without_ids(keyed, decided.where(~F.col("kept")).select(F.col(key)["row"]), row).drop(row)
