"""The corpus operators with production settings, each run over a folder of corpus tables.

Every query takes the session and the folder, reads `documents.parquet` (and what else it
needs) whole, and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riftlake.llm.collocations import collocations
from riftlake.llm.decontaminate import contamination_report
from riftlake.llm.exact_dedup import exact_duplicates
from riftlake.llm.language_id import identify_languages
from riftlake.llm.license_scan import license_report
from riftlake.llm.line_dedup import drop_common_lines
from riftlake.llm.merkle_manifest import dataset_manifest, fold, leaf_digest, siblings
from riftlake.llm.ngram_jaccard import Similarity, near_duplicates
from riftlake.llm.packing import pack
from riftlake.llm.quality_sampling import sample_by_importance
from riftlake.llm.secret_scan import secret_report
from riftlake.llm.token_counts import section_token_counts
from riftlake.llm.token_files import read_token_files, write_token_files
from riftlake.llm.tokens import tokenizer_path
from riftlake.llm.words import ascii_lower
from riftlake.session import workspace


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and the places of all matches."""
    return secret_report(read(spark, folder, "documents"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return license_report(read(spark, folder, "documents"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items."""
    return contamination_report(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts: the one with the largest id."""
    return exact_duplicates(read(spark, folder, "documents"))


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens in every line of every document."""
    return section_token_counts(read(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 4,096 tokens."""
    return pack(read(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files in a new work folder and reads them back."""
    files = workspace(spark, "token-files")
    write_token_files(read(spark, folder, "documents"), files, tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(spark, files)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    return identify_languages(read(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % similar."""
    return near_duplicates(read(spark, folder, "documents"), Similarity(words=3, percent=90))


def quality_sample(spark: SparkSession, folder: str, most_labels: int = 200_000) -> DataFrame:
    """Documents sampled to resemble those labelled as good and not toxic, as many as the labels lead to
    expect. Without labels, nothing speaks against any document, and all are selected.

    The target is learned from about `most_labels` good documents, chosen by the hash of their id where
    there are more. Their ids are then few enough to send to the texts, which stay where they are."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    good = F.expr("quality = 1 AND toxic = 0")
    share, found = labels.agg(F.avg(good.cast("int")), F.count_if(good)).first()
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < (1 << 30) * most_labels / max(found, most_labels)
    target = docs.join(F.broadcast(labels.where(good & chosen).select("doc_id")), "doc_id", "left_semi")
    return sample_by_importance(docs, target, share=1.0 if share is None else share)


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents have, as a digest."""
    kept = drop_common_lines(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def fixed_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(read(spark, folder, "documents"))


def manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """Proves every document against the manifest of the table. A third of the documents, chosen by the
    checksum of their ids, is presented in lower case, which must show unless it changes nothing."""
    docs = read(spark, folder, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = F.when(altered, ascii_lower(F.col("text"))).otherwise(F.col("text"))
    presented = leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    return (dataset_manifest(docs, presented=presented)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"),
                    fold(F.col("presented"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
