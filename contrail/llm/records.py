"""Token ids in length-delimited binary records, with an offset index beside them.

A record file is a run of frames, one per document::

    8 bytes   length of the payload, little-endian
    4 bytes   masked CRC-32 of those 8 bytes
    payload   9 bytes (a flag and the document id), then the token ids
    4 bytes   masked CRC-32 of the payload
    1 byte    line feed, which ends the frame

The flag holds the width of a token id (2 or 4 bytes) and, in its high bit,
whether the document has no id.  Masking (rotate by 15 bits, add a constant)
keeps a checksum from matching data that itself holds checksums.

Spark's own text writer writes the frames, so every file system that Spark
reaches will do, and a task that is lost or run twice leaves no half file.
Files follow each other in ascending document id.  The index has each record's
file, offset and length, which is all that a shuffled read needs.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.word_encoder import WordEncoder
from contrail.llm.workspace import Workspace, bound_batches, send_package

_HEAD, _CRC, _DOCUMENT = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<Bq")
_NO_ID = 0x80
FRAME_BYTES = _HEAD.size + 2 * _CRC.size + 1

INDEX_SCHEMA = "file string, doc_id long, offset long, length long, start_in_file long, n_tokens long, ids_crc32 long"


def masked_crc(data: bytes) -> int:
    """CRC-32 of ``data``, rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """One record from token ids that are ``width`` bytes each, little-endian."""
    payload = _DOCUMENT.pack(width | _NO_ID * (doc_id is None), doc_id or 0) + ids
    head = _HEAD.pack(len(payload))
    return b"".join((head, _CRC.pack(masked_crc(head)), payload, _CRC.pack(masked_crc(payload)), b"\n"))


def read_frame(data: bytes | memoryview, offset: int = 0) -> tuple[int | None, np.ndarray, int]:
    """The document id, token ids and total length of the record at ``offset``.

    Raises ValueError if the record is cut short or a checksum does not match.
    """
    body = offset + _HEAD.size + _CRC.size
    if body > len(data):
        raise ValueError(f"record at {offset} is cut short")
    head = bytes(data[offset:offset + _HEAD.size])
    if _CRC.unpack_from(data, offset + _HEAD.size)[0] != masked_crc(head):
        raise ValueError(f"length of the record at {offset} is damaged")
    end = body + _HEAD.unpack(head)[0]
    if end + _CRC.size + 1 > len(data):
        raise ValueError(f"record at {offset} is cut short")
    payload = bytes(data[body:end])
    if _CRC.unpack_from(data, end)[0] != masked_crc(payload):
        raise ValueError(f"record at {offset} is damaged")
    flag, doc_id = _DOCUMENT.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{flag & ~_NO_ID}", offset=_DOCUMENT.size)
    return None if flag & _NO_ID else doc_id, ids, end + _CRC.size + 1 - offset


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _encode(tokenizer_path: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        end = encoder.pack([end_id])
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = encoder.encode(part.column("text").to_pylist())
                frames = [frame(i, x + end, encoder.width) for i, x in zip(part.column("doc_id").to_pylist(), ids, strict=True)]
                # The writer adds the line feed that ends each frame.
                yield pa.RecordBatch.from_arrays([pa.array([x[:-1] for x in frames], pa.binary())], ["frame"])
        # The worker goes on to other tasks; what this one no longer needs goes back to the system.
        pa.default_memory_pool().release_unused()

    return encode


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in INDEX_SCHEMA.split(", ")]
    types = [pa.string(), *[pa.int64()] * 6]
    for batch in batches:
        for name, content in zip(batch.column("file"), batch.column("content"), strict=True):
            data, rows, offset, start = memoryview(content.as_buffer()), [], 0, 0
            while offset < len(data):
                doc_id, ids, length = read_frame(data, offset)
                rows.append((name.as_py(), doc_id, offset, length, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                offset, start = offset + length, start + len(ids)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types, strict=True)] if rows else [pa.array([], t) for t in types], names)


def write_records(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int, file_text_bytes: int = 32 << 20, as_stored: bool = False
) -> None:
    """Encode the whole texts of ``documents`` and write them to ``path`` in ascending doc_id.

    With ``as_stored``, they keep the order that they have in the files they are read from instead.
    Every document ends with ``end_id``.  A null text counts as empty, a null
    id comes first, and rows that share an id are ordered by text.
    ``file_text_bytes`` is the text that a file takes on average.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    spark = documents.sparkSession
    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // file_text_bytes))
    order = ["doc_id", "text"]
    if as_stored:
        texts, order = texts.withColumns({"stored_file": F.input_file_name(), "stored_row": F.monotonically_increasing_id()}), ["stored_file", "stored_row"]
    ordered = texts.repartitionByRange(files, *order).sortWithinPartitions(*order).select("doc_id", "text")
    frames = ordered.mapInArrow(_encode(tokenizer_path, end_id), "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.option("compression", "none").text(path)


def index_records(spark, path: str) -> DataFrame:
    """The offset index of a folder of record files, from reading them back whole.

    One row per record: file (and its place in the order, file_no), doc_id,
    offset and length in bytes, start_in_file and n_tokens in tokens, and the
    CRC-32 of the ids as unsigned 32-bit integers.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    rows = files.select(F.col("path").alias("file"), "content").mapInArrow(_scan, INDEX_SCHEMA)
    return rows.withColumn("file_no", F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("long"))


def tokenize_to_records(documents: DataFrame, tokenizer_path: str, end_id: int, as_stored: bool = False) -> DataFrame:
    """Write the corpus as record files with their index, and return the index.

    Records are in ascending doc_id, or as the documents are stored (see ``write_records``).
    Adds ``start``, the number of tokens in all records before this one.  The
    files and the index (folders ``records`` and ``index``) stay in a folder of
    their own under the shared checkpoint folder.  An empty corpus gives an
    empty index.
    """
    spark, work = documents.sparkSession, Workspace(documents.sparkSession)
    send_package(spark)
    bound_batches(spark)
    write_records(documents, work.path("records"), tokenizer_path, end_id, as_stored=as_stored)
    index = work.keep(index_records(spark, work.path("records")), "index")
    totals = index.groupBy(F.col("file_no").alias("no")).agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("no").rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")
    starts = totals.select("no", before.alias("before"))
    return index.join(starts, index["file_no"] == starts["no"]).select(
        "doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32", "file", "offset", "length"
    )
