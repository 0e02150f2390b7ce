"""Best-fit packing of documents into fixed-length training sequences.

Pieces are dealt to groups of bounded size and each group is packed best-fit
decreasing. Dual feasible functions give a lower bound on the sequences that a group
needs at all; a group that meets its bound is proven optimal and stays. The groups
with a gap exchange documents: those in their unfilled sequences are dealt anew, with
those of the other gapped groups, and packed again for as long as that saves sequences.

Pieces that have an order, such as that of a mixture, keep it from group to group: each
group is then a stretch of the order, and nothing is exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkvault.llm.tables import read_corpus, stored
from sparkvault.llm.tokens import encoder_for, packed, tokenizer_text

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 20_000
MAX_EXCHANGES = 4


# ------------------------------------------------------------------- pieces
def document_pieces(docs: DataFrame, tokenizer_json: str, end_id: int | None = 0,
                    max_tokens: int = SEQUENCE_TOKENS, keep: Sequence[str] = ()) -> DataFrame:
    """Tokenize whole documents and cut those over ``max_tokens``.

    Gives doc_id, piece (from 0), start (the document's ids before it), length,
    ids (little-endian unsigned 32-bit) and the document's columns ``keep``. A null text is an empty one; it still has
    its end id. Without an end id, an empty document has one empty piece.
    """
    end = b"" if end_id is None else packed([end_id])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, step = encoder_for(tokenizer_json), 4 * max_tokens
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                rows, of_row = [], []
                for row, (doc_id, text) in enumerate(zip(part.column("doc_id").to_pylist(), part.column("text"), strict=True)):
                    ids = encoder.encode(text.as_py()) + end
                    rows += [(doc_id, at // step, at // 4, min(step, len(ids) - at) // 4, ids[at: at + step])
                             for at in range(0, max(len(ids), 1), step)]
                    of_row += [row] * (len(rows) - len(of_row))
                yield pa.record_batch([*[pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    *[part.column(c).take(pa.array(of_row)) for c in keep]],
                    names=["doc_id", "piece", "start", "length", "ids", *keep])
        encoder.forget()

    kept = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *keep).mapInArrow(
        cut, f"doc_id long, piece int, start long, length long, ids binary{kept}")


# ------------------------------------------------------------------ packing
def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences these lengths need, from dual feasible functions.

    A function f is dual feasible if values that fit together have images that sum to
    at most 1; then no packing uses fewer sequences than the images sum to.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    at = np.flatnonzero(counts)
    counts = counts[at]
    best = -(-int(at @ counts) // capacity)
    # Lengths under t count nothing, those that leave less than t count as a whole sequence.
    how_many, total = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(at * counts))
    t = np.arange(1, capacity // 2 + 1)
    low, high = np.searchsorted(at, t), np.searchsorted(at, capacity - t, side="right")
    whole = how_many[-1] - how_many[high]
    best = max(best, int(np.max(whole + -(-(total[high] - total[low]) // capacity))))
    for k in range(1, 21):  # round lengths down to k-ths, unless they are exact (k + 1)-ths
        scaled = (k + 1) * at
        exact = scaled % capacity == 0
        images = np.where(exact, k * at, scaled // capacity * capacity)  # times k * capacity
        best = max(best, -(-int(images @ counts) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each length, and the room left in each sequence."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0   # bit r is set while some sequence has room for exactly r more
    left: list[int] = []
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(left)
            left.append(capacity)
        sequence[i], offset[i] = at, capacity - room
        left[at] = room - size
        if room > size:
            if not with_room[room - size]:
                rooms |= 1 << (room - size)
            with_room[room - size].append(at)
    return sequence, offset, np.array(left, np.int64)


_PACKED = [("sequence", "long"), ("offset", "long"), ("room", "long"), ("gap", "long")]


def _pack_groups(pieces: DataFrame, capacity: int, group_pieces: int, salt: int, by: Sequence[str] = ()) -> DataFrame:
    """Pack bounded groups, random ones or stretches of the order ``by``.

    Adds _group, _sequence, _offset, _room and _gap. In a stretch, sequences are numbered by their first piece.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    if by:
        dealt = pieces.repartitionByRange(groups, *by).withColumn("_group", F.spark_partition_id().cast("long"))
    else:
        dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(salt)), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in (*(by or ["length"]), *order)])
        lengths = table.column("length").to_numpy()
        sequence, offset, left = best_fit_decreasing(lengths, capacity)
        if by:
            firsts = np.argsort(np.unique(sequence, return_index=True)[1])
            sequence, left = np.argsort(firsts)[sequence], left[firsts]
        gap = np.full(len(lengths), len(left) - least_sequences(lengths, capacity))
        for (name, _), values in zip(_PACKED, (sequence, offset, left[sequence], gap), strict=True):
            table = table.append_column(f"_{name}", pa.array(values))
        return table

    order = [c for c in ("doc_id", "piece") if c in pieces.columns]
    schema = T.StructType(dealt.schema.fields + [T.StructField(f"_{n}", T.LongType()) for n, _ in _PACKED])
    return dealt.groupBy("_group").applyInArrow(pack, schema)


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS,
                   group_pieces: int = GROUP_PIECES, by: Sequence[str] = ()) -> DataFrame:
    """Pack rows with a ``length`` of at most ``capacity`` into as few sequences as it can.

    All columns stay; sequence_id and offset are added and replace columns of those
    names. The rows of a sequence lie in it without gaps from offset 0. Equal rows are
    packed like any others; an empty table gives an empty result.

    With the columns ``by``, ascending sequence_id follows their order: pieces move within
    stretches of about ``group_pieces`` only, which can take a few more sequences.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    loose, done = pieces, []
    before = None
    for salt in range(1 if by else MAX_EXCHANGES + 1):
        packed_now = stored(_pack_groups(loose, capacity, group_pieces, salt, by), "packing")
        packed_now = packed_now.withColumn("sequence_id", F.lit(salt << 56) + F.col("_group") * (1 << 24) + F.col("_sequence"))
        open_rows = (F.col("_gap") > 0) & (F.col("_room") > 0)
        used, unfilled = packed_now.where("_offset = 0").agg(
            F.countDistinct("sequence_id"), F.countDistinct(F.when(open_rows, F.col("sequence_id")))).first()
        if before is not None and used >= before[0]:
            done.append(before[1])
            break
        done.append(packed_now.where(~open_rows))
        before = (unfilled, packed_now.where(open_rows))
        if not unfilled:
            break
        loose = before[1].select(*names)
    else:
        done.append(before[1])
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select(*names, "sequence_id", F.col("_offset").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_json: str, by: Sequence[str] = ()) -> DataFrame:
    """The packed pieces of whole documents, each with a checksum of its ids.

    Sequences follow the documents' order by the columns ``by``, if any; these are kept.
    """
    pieces = document_pieces(docs, tokenizer_json, keep=by)
    return pack_sequences(stored(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *by), "pieces"), by=by)


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_corpus(spark, tables_dir, "documents"), tokenizer_text("word_bpe_49k.json"))
