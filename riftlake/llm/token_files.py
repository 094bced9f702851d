"""Token ids in binary record files, with an offset index for reads in any order.

A file holds one record per document, one after the other:

    length    unsigned 64-bit   bytes in the body
    check     unsigned 32-bit   masked CRC-32 of the length field
    body      document id (signed 64-bit), then the token ids
    check     unsigned 32-bit   masked CRC-32 of the body

All numbers are little-endian. Token ids take 16 bits when the vocabulary allows it, else 32; the
file's first byte is that width in bytes. A null document id is stored as the smallest number.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riftlake.llm.tokens import BYTE_LEVEL_PIECES, piece_encoder

HEAD, CHECK = struct.Struct("<QI"), struct.Struct("<I")
NULL_ID = -2 ** 63
INDEX = "id long, file string, shard int, offset long, n_tokens long"


def masked(data: bytes) -> int:
    """CRC-32 of `data`, rotated and shifted so that records that hold checksums stay well checked."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def framed(body: bytes) -> bytes:
    length = struct.pack("<Q", len(body))
    return b"".join((length, CHECK.pack(masked(length)), body, CHECK.pack(masked(body))))


def read_record(stream) -> bytes | None:
    """The next body in `stream`, or None at its end. Damaged records raise ValueError."""
    head = stream.read(HEAD.size)
    if not head:
        return None
    if len(head) < HEAD.size or masked(head[:8]) != HEAD.unpack(head)[1]:
        raise ValueError("damaged record length")
    body = stream.read(HEAD.unpack(head)[0])
    if len(check := stream.read(CHECK.size)) < CHECK.size or masked(body) != CHECK.unpack(check)[0]:
        raise ValueError("damaged record body")
    return body


def parse(body: bytes, width: int) -> tuple[int | None, np.ndarray]:
    """Document id and token ids of a record."""
    number = int.from_bytes(body[:8], "little", signed=True)
    return None if number == NULL_ID else number, np.frombuffer(body, dtype=f"<u{width}", offset=8).astype("<u4")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or an absolute path."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encodes every document of `docs` into record files under `folder`, in ascending order of id.

    Each range of ids goes to one file, sorted; `folder/index` gets one row per document with the
    file and the offset of its record. Rows that share an id, or have none, are ordered by a hash of
    their text. The index is the list of what counts: a task that is run
    again writes a file of its own, and only files of finished tasks are in it. Null text counts
    as empty, null ids come first, `end_id` closes every document, and other columns are ignored.
    `tokenizer` is a file that every executor can read. Returns the index.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(tokenizer, BYTE_LEVEL_PIECES)
        width = 2 if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 2 ** 16 else 4
        system, root = open_folder(folder)
        name = f"{uuid.uuid4().hex}.tokens"
        with system.open_output_stream(f"{root}/{name}") as out:
            out.write(bytes([width]))
            offset = 1
            for batch in batches:
                rows = []
                for number, text, shard in zip(batch["id"], batch["text"], batch["shard"]):
                    ids = np.append(encoder.encode(text), np.uint32(end_id)).astype(f"<u{width}")
                    known = None if pd.isna(number) else int(number)
                    record = framed(struct.pack("<q", NULL_ID if known is None else known) + ids.tobytes())
                    out.write(record)
                    rows.append((known, name, shard, offset, len(ids)))
                    offset += len(record)
                yield pd.DataFrame(rows, columns=["id", "file", "shard", "offset", "n_tokens"]).astype({"id": "Int64"})

    system, root = open_folder(folder)
    system.create_dir(root, recursive=True)
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
               .withColumn("tie", F.xxhash64("text")).repartitionByRange("id", "tie").sortWithinPartitions("id", "tie"))
    (ordered.withColumn("shard", F.spark_partition_id()).mapInPandas(write, INDEX)
     .write.parquet(f"{folder}/index"))
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Reads every record under `folder` back, checking its sums.

    Returns one row per document: `doc_id`, `start` (ids in all documents before it), `n_tokens` and
    `ids_crc32` (CRC-32 of its ids as unsigned little-endian 32-bit integers).
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = open_folder(folder)
        for batch in batches:
            for name, shard in zip(batch["file"], batch["shard"]):
                with system.open_input_stream(f"{root}/{name}", buffer_size=1 << 20) as stream:
                    width, start, rows = stream.read(1)[0], 0, []
                    while (body := read_record(stream)) is not None:
                        number, ids = parse(body, width)
                        rows.append((number, shard, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                        if len(rows) == 10_000:
                            yield as_frame(rows)
                            rows = []
                    yield as_frame(rows)

    def as_frame(rows: list) -> pd.DataFrame:
        columns = ["doc_id", "shard", "within", "n_tokens", "ids_crc32"]
        return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("file", "shard").agg(F.sum("n_tokens").alias("n_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = files.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    # One row per file: each is read by a task of its own, and the first positions fit any executor.
    found = files.select("file", "shard").repartitionByRange(max(1, files.count()), "shard").mapInPandas(
        read, "doc_id long, shard int, within long, n_tokens long, ids_crc32 long")
    return (found.join(F.broadcast(firsts), "shard")
            .select("doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))


def read_document(folder: str, file: str, offset: int) -> tuple[int | None, np.ndarray]:
    """One document's id and token ids, by its row in the index."""
    system, root = open_folder(folder)
    with system.open_input_file(f"{root}/{file}") as stream:
        width = stream.read(1)[0]
        stream.seek(offset)
        return parse(read_record(stream), width)
