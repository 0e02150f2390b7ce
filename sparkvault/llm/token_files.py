"""Token ids in patched frame-of-reference blocks, written and read as Parquet chunks.

A chunk holds whole documents in ascending doc_id order, one binary value per chunk:

    header      magic "PFB1", then documents, ids, blocks, words, exceptions (5 x u64)
    documents   doc_id (i64 each), number of ids (u64 each)
    blocks      least id (u32 each), width in bits (u8 each), first word (u64 each),
                first exception (u64 each)
    words       the packed ids (u32 each)
    exceptions  place in the block (u8 each), bits above the width (u32 each)

A block holds 256 ids less the least of them, packed at the width that 90 % of them
fit in; what the others have above that width is in the exceptions. The two "first"
columns let a reader decode any block by itself. Parquet gives the chunks Spark's
commit protocol and any storage Spark can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkvault.llm.tables import read_corpus
from sparkvault.llm.tokens import encoder_for, packed, tokenizer_text
from sparkvault.session import new_run_dir

BLOCK = 256
LANES = 8
WIDTH_PERCENTILE = 90
CHUNK_IDS = 1 << 20
MAGIC = b"PFB1"


# -------------------------------------------------------------------- blocks
def _place(row: int, width: int) -> tuple[int, int]:
    return divmod(row * width, 32)


def encode_blocks(ids: np.ndarray) -> list[np.ndarray]:
    """The blocks' columns, packed words and exceptions of some token ids (u32)."""
    blocks = -(-len(ids) // BLOCK)
    values = np.zeros(blocks * BLOCK, np.uint32)
    values[: len(ids)] = ids
    if len(ids):
        values[len(ids):] = ids[-1]
    values = values.reshape(blocks, BLOCK)
    least = values.min(axis=1) if blocks else np.zeros(0, np.uint32)
    values = values - least[:, None]
    bits = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    rank = BLOCK * WIDTH_PERCENTILE // 100 - 1
    width = np.partition(bits, rank, axis=1)[:, rank] if blocks else np.zeros(0, np.uint8)
    over = bits > width[:, None]
    block, place = np.nonzero(over)
    high = (values[block, place].astype(np.uint64) >> width[block].astype(np.uint64)).astype(np.uint32)
    first_word = np.append(0, np.cumsum(width.astype(np.uint64) * LANES)).astype(np.uint64)
    first_exception = np.append(0, np.cumsum(over.sum(axis=1))).astype(np.uint64)
    words = np.zeros(int(first_word[-1]), np.uint32)
    for w in np.unique(width).tolist():
        if not w:
            continue
        own = np.flatnonzero(width == w)
        low = (values[own] & np.uint32((1 << w) - 1)).reshape(len(own), BLOCK // LANES, LANES)
        out = np.zeros((len(own), w, LANES), np.uint32)
        for row in range(BLOCK // LANES):
            word, shift = _place(row, w)
            out[:, word] |= low[:, row] << np.uint32(shift)
            if shift + w > 32:
                out[:, word + 1] |= low[:, row] >> np.uint32(32 - shift)
        words[(first_word[own].astype(np.int64)[:, None] + np.arange(w * LANES)).ravel()] = out.ravel()
    return [least, width, first_word[:-1], first_exception[:-1], words, place.astype(np.uint8), high]


def decode_blocks(n: int, least: np.ndarray, width: np.ndarray, first_word: np.ndarray,
                  first_exception: np.ndarray, words: np.ndarray, place: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The ``n`` token ids that ``encode_blocks`` packed."""
    values = np.zeros((len(width), BLOCK), np.uint32)
    for w in np.unique(width).tolist():
        if not w:
            continue
        own = np.flatnonzero(width == w)
        held = words[first_word[own].astype(np.int64)[:, None] + np.arange(w * LANES)].reshape(len(own), w, LANES)
        low = np.zeros((len(own), BLOCK // LANES, LANES), np.uint32)
        for row in range(BLOCK // LANES):
            word, shift = _place(row, w)
            got = held[:, word] >> np.uint32(shift)
            if shift + w > 32:
                got = got | held[:, word + 1] << np.uint32(32 - shift)
            low[:, row] = got & np.uint32((1 << w) - 1)
        values[own] = low.reshape(len(own), BLOCK)
    block = np.repeat(np.arange(len(width)), np.diff(np.append(first_exception, len(place)).astype(np.int64)))
    values[block, place] |= (high.astype(np.uint64) << width[block].astype(np.uint64)).astype(np.uint32)
    return (values + least[:, None]).ravel()[:n]


# -------------------------------------------------------------------- chunks
_COLUMNS = ("<u4", "u1", "<u8", "<u8", "<u4", "u1", "<u4")


def encode_chunk(doc_ids: list[int], lengths: list[int], ids: bytes) -> bytes:
    columns = encode_blocks(np.frombuffer(ids, "<u4"))
    head = np.array([len(doc_ids), len(ids) // 4, len(columns[0]), len(columns[4]), len(columns[5])], "<u8")
    return b"".join([MAGIC, head.tobytes(), np.array(doc_ids, "<i8").tobytes(), np.array(lengths, "<u8").tobytes(),
                     *[c.astype(t, copy=False).tobytes() for c, t in zip(columns, _COLUMNS, strict=True)]])


def decode_chunk(data: bytes | memoryview) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_ids, number of ids of each, and all ids."""
    if bytes(data[:4]) != MAGIC:
        raise ValueError("not a chunk of token blocks")
    docs, n, blocks, words, exceptions = np.frombuffer(data, "<u8", 5, 4).tolist()
    at, columns = 44, []
    for kind, count in zip(("<i8", "<u8", *_COLUMNS), (docs, docs, blocks, blocks, blocks, blocks, words, exceptions,
                                                       exceptions), strict=True):
        columns.append(np.frombuffer(data, kind, count, at))
        at += columns[-1].nbytes
    return columns[0], columns[1], decode_blocks(n, *columns[2:])


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int | None = 1) -> None:
    """Tokenize whole documents and write their ids under ``path`` in doc_id order.

    A null text is an empty one. A null doc_id can't be stored and is refused.
    """
    end = b"" if end_id is None else packed([end_id])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = encoder_for(tokenizer_json), TaskContext.get().partitionId()
        before, doc_ids, lengths, held, size = 0, [], [], [], 0

        def chunk() -> pa.RecordBatch:
            return pa.record_batch([pa.array([shard], pa.int32()), pa.array([before], pa.int64()),
                                    pa.array([size // 4], pa.int64()),
                                    pa.array([encode_chunk(doc_ids, lengths, b"".join(held))], pa.binary())],
                                   names=["shard", "ids_before", "n_ids", "data"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encoder.encode(text.as_py()) + end
                doc_ids.append(doc_id)
                lengths.append(len(ids) // 4)
                held.append(ids)
                size += len(ids)
                if size >= 4 * CHUNK_IDS:
                    yield chunk()
                    before, doc_ids, lengths, held, size = before + size // 4, [], [], [], 0
        if doc_ids:
            yield chunk()
        encoder.forget()

    (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.raise_error(F.lit("a document has no doc_id")).cast("long"))
                 .alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, "shard int, ids_before long, n_ids long, data binary").write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (packed u32) of each document."""
    chunks = spark.read.parquet(path)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row per written file
    starts = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data in zip(batch.column("start").to_pylist(), batch.column("data"), strict=True):
                doc_ids, lengths, ids = decode_chunk(memoryview(data.as_buffer()))
                ends = np.cumsum(lengths.astype(np.int64))
                at = np.append(0, ends * 4).astype(np.int64)
                raw = pa.Array.from_buffers(pa.large_binary(), len(doc_ids),
                                            [None, pa.py_buffer(at), pa.py_buffer(ids.astype("<u4"))])
                yield pa.record_batch([pa.array(doc_ids), pa.array(start + ends - lengths.astype(np.int64)),
                                       raw.cast(pa.binary())], names=["doc_id", "start", "ids"])

    return (chunks.join(starts, "shard").select((F.col("shard_start") + F.col("ids_before")).alias("start"), "data")
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each document."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_corpus(spark, tables_dir, "documents"), path, tokenizer_text("word_bpe_49k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
