"""Packing of tokenized documents into training sequences by a cutting-stock plan."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftlake.llm.cutting_stock import pack_histogram
from riftlake.llm.ranking import numbered
from riftlake.llm.tokens import WORD_PIECES, piece_encoder
from riftlake.session import workspace

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encodes every document, ends it with `end_id` and cuts it after every `capacity` ids."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(tokenizer, WORD_PIECES)
        for batch in batches:
            rows = []
            for number, text in zip(batch["id"], batch["text"]):
                ids = np.append(encoder.encode(text), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((None if pd.isna(number) else int(number), start, len(piece),
                                 zlib.crc32(piece.tobytes()), len(ids)))
            columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 4096, grain: int = 16,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assigns every token of `docs` to a sequence of at most `capacity` ids.

    Documents are cut only where they exceed a sequence. Pieces are counted by length, and short ones
    of equal length are bundled so that they waste no room. The plan is made from the counts of bundles by
    size, in steps of `grain` ids, at most `capacity / grain` of them, so it costs the same for any
    number of documents. Within a length, pieces are ranked, and their rank decides which sequence of the
    plan they fill.

    Returns one row per piece: `doc_id`, `start`, `length`, `ids_crc32`, `doc_tokens`, `sequence_id`
    and `offset`. Null text counts as empty and is its end id only; null and repeated ids are packed
    like any other; other columns are ignored; an empty table gives no pieces.
    """
    spark = docs.sparkSession
    path = f"{workspace(spark, 'packing')}/pieces"
    cut_documents(docs, tokenizer, end_id, capacity, id_col, text_col).write.parquet(path)
    pieces = spark.read.parquet(path)
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    ranked = numbered(pieces, "length", ["doc_id", "start", "ids_crc32"], "rank", buckets=64)
    placed = ranked.withColumn("sequence_id", _sequence_lookup(histogram, capacity, grain)("length", "rank"))
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("offset"))


def bundle_size(length: int, capacity: int, grain: int) -> int:
    """How many pieces of `length` ids to bundle, so that each takes the least room in steps of `grain`. A
    bundle fills at most a quarter of a sequence."""
    counts = np.arange(1, max(1, min(grain, capacity // 4 // length)) + 1)
    return int(counts[np.argmin(np.ceil(counts * length / grain) / counts)])


def _sequence_lookup(histogram: dict[int, int], capacity: int, grain: int):
    """A column function from a piece's length and rank within it to the sequence that it fills.

    The first ranks of each length go to whole bundles, the rest to bundles of one. The plan lists, for
    each size of bundle, which of them go to which run of equal sequences. There are at most as many
    runs as sizes squared, whatever the number of pieces.
    """
    units: dict[int, int] = {}
    bundles: dict[int, list[tuple[int, int, int, int]]] = {}  # by length: first rank, pieces, size, first unit of the size
    for length, count in sorted(histogram.items()):
        together = bundle_size(length, capacity, grain)
        whole = count // together
        for first, pieces, number in ((0, together, whole), (whole * together, 1, count - whole * together)):
            size = -(-pieces * length // grain)
            bundles.setdefault(length, []).append((first, pieces, size, units.get(size, 0)))
            units[size] = units.get(size, 0) + number
    units = {size: count for size, count in units.items() if count}
    runs: dict[int, list[tuple[int, int, int]]] = {size: [] for size in units}
    used = dict.fromkeys(units, 0)
    first_sequence = 0
    for pattern, times in pack_histogram(units, capacity // grain):
        for size, count in pattern.items():
            runs[size].append((used[size], first_sequence, count))
            used[size] += count * times
        first_sequence += times
    tables = {size: np.array(rows, dtype=np.int64).T for size, rows in runs.items()}

    @F.pandas_udf("long")
    def sequence(length: pd.Series, rank: pd.Series) -> pd.Series:
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        found = np.empty(len(lengths), dtype=np.int64)
        for kind in np.unique(lengths):
            (_, *whole), (rest, *single) = bundles[int(kind)]
            for here, first, (pieces, size, first_unit) in (((lengths == kind) & (ranks < rest), 0, whole),
                                                            ((lengths == kind) & (ranks >= rest), rest, single)):
                if here.any():
                    unit = first_unit + (ranks[here] - first) // pieces
                    first_rank, starts, count = tables[size]
                    run = np.searchsorted(first_rank, unit, side="right") - 1
                    found[here] = starts[run] + (unit - first_rank[run]) // count[run]
        return pd.Series(found)

    return sequence
