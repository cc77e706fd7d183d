"""Token ids in binary record files with an index for reading in any order.

A file starts with FILE_MARKS' eight bytes for the width of its ids. Each
record is the length of its content (unsigned 64-bit), the masked checksum of
that length, the content, and the masked checksum of the content (unsigned
32-bit). The content is a document's ids; all numbers are little-endian. The
index is a Parquet table with each document's file and place.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.tokens import encoder, tokenizer_json
from tablewright.session import scratch_dir
from tablewright.sources.tables import read_table

FILE_MARKS = {"<u2": b"TOKENS16", "<u4": b"TOKENS32"}
#: Records are read in runs of about this many bytes.
READ_BYTES = 8 << 20


class DamagedRecord(ValueError):
    """A record's checksum doesn't fit its content."""


def masked(data: bytes) -> int:
    """CRC-32 of ``data``, rotated and shifted so that it differs from a
    checksum that the data may hold itself."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(content: bytes) -> bytes:
    length = struct.pack("<Q", len(content))
    return b"".join((length, struct.pack("<I", masked(length)), content,
                     struct.pack("<I", masked(content))))


def unframed(data: bytes, at: int) -> bytes:
    """The content of the record that starts at ``at``, with both checksums tested."""
    length = data[at:at + 8]
    end = at + 12 + int.from_bytes(length, "little")
    content = data[at + 12:end]
    if data[at + 8:at + 12] != struct.pack("<I", masked(length)) or \
            data[end:end + 4] != struct.pack("<I", masked(content)):
        raise DamagedRecord(f"record at {at}")
    return content


def records_uri(stored: DataFrame, name: str) -> str:
    """Where the record files beside the table ``name`` are, with the file system that
    Spark takes for a folder that names none: the cluster's default."""
    return stored.inputFiles()[0].rsplit(f"/{name}/", 1)[0] + "/records"


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                  id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write each document's ids, followed by ``end_id``, in the order of their ids.

    ``folder`` is new and must be reachable from all executors; its record files
    are in ``records`` and the index in ``index``. A NULL text is empty. A NULL
    id comes first; rows with one id follow each other. Files of a task that was
    lost are never in the index.
    """
    spark = docs.sparkSession
    spark.range(0, 1, 1, 1).write.parquet(f"{folder}/place")
    records = records_uri(spark.read.parquet(f"{folder}/place"), "place")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        kind = "<u2" if max(coder.full.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        end = np.array([end_id], "<u4").tobytes()
        store, path = fs.FileSystem.from_uri(records)
        store.create_dir(path)
        name = f"{uuid.uuid4().hex}.tokens"
        at, start = len(FILE_MARKS[kind]), 0
        with store.open_output_stream(f"{path}/{name}") as out:
            out.write(FILE_MARKS[kind])
            for batch in batches:
                offsets, starts, sizes = [], [], []
                for text in batch["text"].to_pylist():
                    ids = np.frombuffer(coder.encode(text) + end, "<u4")
                    record = framed(ids.astype(kind).tobytes())
                    out.write(record)
                    offsets.append(at)
                    starts.append(start)
                    sizes.append(len(ids))
                    at, start = at + len(record), start + len(ids)
                part = TaskContext.get().partitionId()
                rows = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.array([part] * rows, pa.int32()), pa.array([name] * rows),
                     pa.array(offsets, pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(sizes, pa.int64())],
                    ["id", "part", "file", "offset", "start", "n_tokens"])

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    (ordered.mapInArrow(write, "id long, part int, file string, offset long, start long, n_tokens long")
     .write.parquet(f"{folder}/index"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """``id, start, ids`` of each document in the index.

    ``ids`` holds unsigned 32-bit numbers and ``start`` the number of ids of all
    documents before it. Raises DamagedRecord if a checksum doesn't fit.
    """
    index = spark.read.parquet(f"{folder}/index")
    records = records_uri(index, "index")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(records)
        name = source = None
        for batch in batches:
            files, offsets = batch["file"].to_pylist(), batch["offset"].to_pylist()
            found, held, first = [], b"", 0
            for file, offset, n in zip(files, offsets, batch["n_tokens"].to_pylist()):
                if file != name:
                    if source:
                        source.close()
                    source, name, held = store.open_input_file(f"{path}/{file}"), file, b""
                    mark = source.read_at(8, 0)
                    kind = next(k for k, m in FILE_MARKS.items() if m == mark)
                size = 16 + n * np.dtype(kind).itemsize
                if not (first <= offset and offset + size <= first + len(held)):
                    held, first = source.read_at(max(size, READ_BYTES), offset), offset
                content = unframed(held, offset - first)
                found.append(np.frombuffer(content, kind).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["part"], batch["start"], pa.array(found, pa.binary())],
                ["id", "part", "start", "ids"])
        if source:
            source.close()

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (index.mapInArrow(read, "id long, part int, start long, ids binary")
            .join(F.broadcast(files), "part")
            .select("id", (F.col("before") + F.col("start")).alias("start"), "ids"))


def document_records(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the stored documents as token records and describe what is read back."""
    folder = scratch_dir(spark, "records")
    write_records(read_table(spark, data_dir, "documents"), folder,
                  tokenizer_json("word_bpe_49k.json", tokenizer_dir), end_id=2)
    return read_records(spark, folder).select(
        F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
