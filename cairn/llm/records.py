"""Token ids in files of length-delimited binary records, with an offset index.

Each record is framed like this, little-endian:

    length of the payload (8 bytes), masked checksum of those 8 bytes (4 bytes),
    payload, masked checksum of the payload (4 bytes)

The payload holds one document's ids: 2 bytes each where the vocabulary allows,
else 4. A checksum is CRC-32, rotated right by 15 bits plus a constant, so that a
checksum stored inside checked data can't cancel itself out. The index is a Parquet
table beside the files with a row per record: it gives each record's file and offset,
so readers can fetch records in any order.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cairn.llm.storage import new_folder
from cairn.llm.tokens import default_tokenizer, encode_slices
from cairn.session import read_table

MASK = 0xA282EAD8
HEAD = struct.Struct("<QI")
TAIL = struct.Struct("<I")
END_ID = 2
INDEX = ("doc_id long, file string, part int, offset long, bytes long, id_bytes int, "
         "n_tokens long, before_in_part long")


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record ready to be written."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, TAIL.pack(masked_checksum(length)), payload,
                     TAIL.pack(masked_checksum(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of a record; raises ValueError if a length or checksum is wrong."""
    if len(record) < HEAD.size + TAIL.size:
        raise ValueError("record cut short")
    length, check = HEAD.unpack_from(record)
    if masked_checksum(record[:8]) != check or len(record) != HEAD.size + length + TAIL.size:
        raise ValueError("damaged record length")
    payload = record[HEAD.size:-TAIL.size]
    if masked_checksum(payload) != TAIL.unpack(record[-TAIL.size:])[0]:
        raise ValueError("damaged record payload")
    return payload


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder's name, local or remote."""
    return fs.FileSystem.from_uri(path)


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str,
                        end_id: int = END_ID) -> None:
    """Write the ids of every text in ascending ``doc_id`` order below ``folder``.

    Uses the columns ``doc_id`` and ``text``. A null text is an empty one: its record
    holds the end id alone. Null ids come first, and repeated rows each get a record.
    Each task writes one file under a new name, and only the files of tasks that
    succeeded are named in the index, so retried tasks leave nothing that is read.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.records"
        store, path = open_store(folder)
        out, offset, before = None, 0, 0
        for batch in batches:
            if out is None:
                store.create_dir(f"{path}/data", recursive=True)
                out = store.open_output_stream(f"{path}/data/{name}")
            for row, ids, bounds in encode_slices(batch["text"], tokenizer_path, end_id):
                width = np.uint16 if not len(ids) or ids.max() < 1 << 16 else np.uint32
                ids = ids.astype(width)
                sizes = []
                for a, b in zip(bounds[:-1], bounds[1:]):
                    record = frame(ids[a:b].tobytes())
                    out.write(record)
                    sizes.append(len(record))
                n, sizes = len(sizes), np.array(sizes, np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(row, n), pa.repeat(name, n),
                    pa.repeat(pa.scalar(part, pa.int32()), n),
                    pa.array(offset + np.cumsum(sizes) - sizes), pa.array(sizes),
                    pa.repeat(pa.scalar(ids.itemsize, pa.int32()), n),
                    pa.array(np.diff(bounds)), pa.array(before + bounds[:-1]),
                ], ["doc_id", "file", "part", "offset", "bytes", "id_bytes", "n_tokens",
                    "before_in_part"])
                offset, before = offset + int(sizes.sum()), before + int(bounds[-1])
        if out is not None:
            out.close()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, INDEX).write.parquet(posixpath.join(folder, "index")))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index, with ``start``: the ids of all records before this one."""
    index = spark.read.schema(INDEX).parquet(posixpath.join(folder, "index"))
    parts = (index.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
             .select("part", F.coalesce(F.sum("in_part").over(
                 Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                 F.lit(0)).alias("before_part")))
    return (index.join(parts, "part")
            .withColumn("start", F.col("before_part") + F.col("before_in_part"))
            .drop("before_part", "before_in_part"))


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records that the rows of ``index`` name, in whatever order they come.

    Returns ``doc_id``, ``start`` and ``ids`` (binary, unsigned 32-bit little-endian).
    Every length and checksum is verified; damage fails the job.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        name, file = None, None
        for batch in batches:
            for low in range(0, len(batch), 512):
                rows = batch.slice(low, 512)
                found = []
                for row in rows.select(["file", "offset", "bytes", "id_bytes"]).to_pylist():
                    if row["file"] != name:
                        name = row["file"]
                        file = store.open_input_file(f"{path}/data/{name}")
                    payload = unframe(file.read_at(row["bytes"], row["offset"]))
                    ids = np.frombuffer(payload, f"<u{row['id_bytes']}")
                    found.append(ids.astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["start"], pa.array(found, pa.binary())],
                    ["doc_id", "start", "ids"])

    return index.mapInArrow(read, "doc_id long, start long, ids binary")


def token_record_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole corpus as token records, read the files back and digest each record."""
    folder = new_folder(spark, "token-records")
    write_token_records(read_table(spark, root, "documents"), folder, default_tokenizer())
    return read_token_records(read_index(spark, folder), folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
