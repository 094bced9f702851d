"""From raw documents to packed training sequences, one written table per stage.

    python corpus_pipeline.py CORPUS_FOLDER

reads `documents.parquet` and `benchmark.parquet` in the folder and prints where the sequences are.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from riftlake.llm.decontaminate import drop_contaminated
from riftlake.llm.exact_dedup import drop_exact_duplicates
from riftlake.llm.language_id import drop_unidentified
from riftlake.llm.ngram_jaccard import drop_near_duplicates
from riftlake.llm.packing import pack
from riftlake.llm.tokens import tokenizer_path
from riftlake.session import build_session, workspace


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents written in some language."""
    return drop_unidentified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that is 80 % similar in its five-word shingles."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents in which no passage of a benchmark item stands."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every token of the remaining documents in a training sequence."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("identify_language", identify_language),
    ("remove_exact_copies", remove_exact_copies),
    ("remove_near_copies", remove_near_copies),
    ("remove_benchmark_text", remove_benchmark_text),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in `folder`. Each stage reads what the one before wrote, in
    a new work folder, so a lost executor costs no earlier stage."""
    docs, work = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"), workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs


if __name__ == "__main__":
    print(run(build_session("corpus-pipeline"), sys.argv[1]).inputFiles()[0].rpartition("/")[0])
