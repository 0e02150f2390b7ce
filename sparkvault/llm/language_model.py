"""Log-likelihood of whole documents under a class-factored recurrent language model.

P(text) is the product over its tokens of P(class | the text so far), from a gated
recurrent network, and P(word | class), from the word's count in all training texts.

The network learns from every training text: in each round, tasks read a share of their
own texts, and the mean of their weights is where the next round begins.

Word counts are exact and can't be broadcast, so documents are gathered in chunks of
bounded size. Each chunk sends the distinct words it holds to be counted and gets back
the counts of just those; only then is it scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.llm.languages import held_out
from sparkvault.llm.recurrent import GatedNetwork
from sparkvault.llm.tables import read_corpus, stored
from sparkvault.llm.words import WordRuns, find_words, slices

CHUNK_BYTES = 9 << 20
SAMPLE_DOCUMENTS = 1_500      # training texts that the network starts from, about, before it reads all
SAMPLE_CHARACTERS = 20_000    # longer ones are left out of that start
ROUNDS = 4                    # shares of the training texts after which the tasks' weights are averaged
ROUND_RATE = 0.01
OWN_CLASSES = 40              # the commonest words are a class each
ENDING_CLASSES = 56           # other words share classes by their last two bytes
END = np.uint64(0)            # stands for the token that ends a text
_RARE = 1 + OWN_CLASSES
CLASSES = _RARE + ENDING_CLASSES


class WordClasses:
    """Gives each word a class: 0 ends a text, then common words, then endings."""

    def __init__(self, common: np.ndarray, by_ending: np.ndarray):
        self.order = np.argsort(common)
        self.common = common[self.order]
        self.by_ending = by_ending

    @classmethod
    def learn(cls, texts: DataFrame) -> WordClasses:
        """From the counts of all words of the column ``text``."""
        counts = stored(texts.select("text").mapInArrow(_count_words, "word long, ending long, n long")
                        .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "class-words")
        common = [row["word"] for row in counts.orderBy(F.desc("n"), "word").limit(OWN_CLASSES).collect()]
        # Endings by how often they occur, each to the class with the least tokens so far.
        found = (counts.where(~F.col("word").isin(common)).groupBy("ending").agg(F.sum("n").alias("n"))
                 .orderBy(F.desc("n"), "ending").collect())
        by_ending = np.arange(65_536) % ENDING_CLASSES
        filled = np.zeros(ENDING_CLASSES)
        for row in found:
            by_ending[row["ending"]] = filled.argmin()
            filled[by_ending[row["ending"]]] += row["n"]
        return cls(np.array(common, np.int64).view(np.uint64), by_ending)

    def of(self, words: WordRuns) -> np.ndarray:
        out = _RARE + self.by_ending[endings(words)]
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, words.hashes), len(self.common) - 1)
            same = self.common[at] == words.hashes
            out[same] = 1 + self.order[at[same]]
        return out


def endings(words: WordRuns) -> np.ndarray:
    """The last two bytes of each word as one number."""
    last = words.data[words.ends - 1].astype(np.int64)
    return np.where(words.ends - words.starts > 1, words.data[words.ends - 2].astype(np.int64), 0) << 8 | last


def with_ends(words: WordRuns, values: np.ndarray, end: int | np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end`` after each text's values; also give each text's first place."""
    return np.insert(values, words.first[1:], end), words.first + np.arange(len(words.first))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", CHUNK_BYTES):
            read = [(w.hashes, endings(w)) for w in (find_words(x.column("text")) for x in slices(part, "text")) if len(w.hashes)]
            if read:
                words, at, n = np.unique(np.concatenate([h for h, _ in read]), return_index=True, return_counts=True)
                yield pa.record_batch([words.view(np.int64), np.concatenate([e for _, e in read])[at], n],
                                      names=["word", "ending", "n"])


def _class_tokens(texts: pa.RecordBatch, classes: WordClasses) -> np.ndarray:
    runs = (find_words(piece.column("text")) for piece in slices(texts, "text"))
    return np.concatenate([with_ends(words, classes.of(words) if len(words.hashes) else np.zeros(0, np.int64), 0)[0]
                           for words in runs])


def _fit(texts: DataFrame) -> tuple[WordClasses, GatedNetwork]:
    """Word classes and a network that have seen all of the column ``text``."""
    classes, network = WordClasses.learn(texts), GatedNetwork(CLASSES)
    usable = texts.where(F.length("text").between(1, SAMPLE_CHARACTERS))
    share = min(1.0, SAMPLE_DOCUMENTS / max(usable.count(), 1))
    sample = usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))).select("text").distinct()
    if some := sorted(r["text"] for r in sample.toLocalIterator()):
        network.fit(_class_tokens(pa.record_batch([pa.array(some, pa.string())], names=["text"]), classes), 0)
    for k in range(ROUNDS):
        start = texts.sparkSession.sparkContext.broadcast((classes, network.packed()))

        def learn(batches: Iterator[pa.RecordBatch], start=start, rate: float = ROUND_RATE / (k + 1)) -> Iterator[pa.RecordBatch]:
            (classes, packed), own, n = start.value, GatedNetwork(CLASSES), 0
            own.unpack(packed)
            for batch in batches:
                for part in slices(batch, "text", CHUNK_BYTES):
                    tokens = _class_tokens(part, classes)
                    own.read_through(tokens, 0, rate)
                    n += len(tokens)
            if n:
                yield pa.record_batch([pa.array([n]), pa.array([own.packed().tobytes()], pa.binary())], names=["n", "weights"])

        turn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == k
        total, seen = np.zeros(len(network.packed())), 0
        for row in stored(texts.where(turn).select("text").mapInArrow(learn, "n long, weights binary"), "weights").toLocalIterator():
            total += row["n"] * np.frombuffer(row["weights"], np.float32).astype(float)
            seen += row["n"]
        if seen:
            network.unpack(total / seen)
    return classes, network


def score_documents(docs: DataFrame, trains: str) -> DataFrame:
    """Score every row; those where the boolean column ``trains`` holds are learned from.

    Gives doc_id, trains, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (a unigram model with one added to each count) and score, both as log10 of
    the text's probability. Words are lower-cased (A-Z), and each text ends with one end
    token. A null text is an empty one; a null in ``trains`` counts as false. Rows that repeat are scored, and learned from,
    each on their own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.col(trains), F.lit(False)).alias("trains"))
    classes, network = _fit(docs.where("trains").where(F.col("text").isNotNull()))
    model = docs.sparkSession.sparkContext.broadcast((classes, network))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", CHUNK_BYTES):
                words, learned, kinds, firsts = [], [], [], [0]
                for piece in slices(part, "text"):
                    runs = find_words(piece.column("text"))
                    hashes, first = with_ends(runs, runs.hashes, END)
                    words.append(hashes)
                    firsts += (first[1:] + firsts[-1]).tolist()
                    kinds.append(with_ends(runs, model.value[0].of(runs), 0)[0])
                    learned.append(np.repeat(piece.column("trains").to_numpy(zero_copy_only=False), np.diff(first)))
                distinct, at, inverse = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
                counts = np.bincount(inverse[np.concatenate(learned)], minlength=len(distinct))
                tokens = pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(inverse.astype(np.int32)))
                read = pa.record_batch([part.column("doc_id"), part.column("trains"), tokens], names=["doc_id", "trains", "tokens"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, read.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(read)
                yield pa.record_batch([
                    pa.array([sink.getvalue().to_pybytes()], pa.binary()),
                    *[pa.array([c.tobytes()], pa.binary()) for c in (
                        distinct, counts.astype(np.int64), np.concatenate(kinds)[at].astype(np.int64))]],
                    names=["docs", "words", "counts", "classes"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, *columns in zip(*batch.columns, strict=True):
                word, n, kind = (np.frombuffer(c.as_buffer(), np.int64) for c in columns)
                yield pa.record_batch([np.full(len(word), chunk.as_py()), np.arange(len(word)), word, n, kind],
                                      names=["chunk", "at", "word", "n", "class"])

    chunks = stored(docs.mapInArrow(gather, "docs binary, words binary, counts binary, classes binary")
                    .withColumn("chunk", F.monotonically_increasing_id()), "model-chunks")
    held = chunks.select("chunk", "words", "counts", "classes").mapInArrow(
        spread, "chunk long, at long, word long, n long, class long")
    totals = stored(held.groupBy("word").agg(F.sum("n").alias("total"), F.any_value("class").alias("class"))
                    .where("total > 0"), "word-counts")
    tokens, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in totals.groupBy("class").agg(F.sum("total").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        tokens[row["class"]], kinds[row["class"]] = row["n"], row["v"]
    n, v = int(tokens.sum()), int(kinds.sum())
    counted = (held.select("chunk", "at", "word").join(totals.select("word", "total"), "word")
               .groupBy("chunk").agg(F.collect_list("at").alias("at"), F.collect_list("total").alias("total")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = model.value[1]
        for batch in batches:
            for row in range(batch.num_rows):
                part = pa.ipc.open_stream(batch.column("docs")[row].as_buffer()).read_all().combine_chunks().to_batches()
                own = np.frombuffer(batch.column("classes")[row].as_buffer(), np.int64)
                count = np.zeros(len(own), np.int64)
                if batch.column("at")[row].is_valid:
                    count[batch.column("at")[row].values.to_numpy()] = batch.column("total")[row].values.to_numpy()
                for docs in part:
                    yield _scores(docs, network, own, count, tokens, kinds, n, v)

    return (chunks.select("chunk", "docs", "classes").join(counted, "chunk", "left").drop("chunk")
            .mapInArrow(score, "doc_id long, trains boolean, n_tokens long, n_known long, train_tokens long, "
                               "base_score double, score double"))


def _scores(docs: pa.RecordBatch, network: GatedNetwork, own: np.ndarray, count: np.ndarray,
            tokens: np.ndarray, kinds: np.ndarray, n: int, v: int) -> pa.RecordBatch:
    """Scores of documents whose tokens are places among distinct words, each with its class and count."""
    read = docs.column("tokens")
    at, first = read.flatten().to_numpy(), read.offsets.to_numpy().astype(np.int64)
    known = np.add.reduceat((count > 0)[at], first[:-1], dtype=np.int64)
    base = np.add.reduceat(np.log10((count + 1) / (n + 1 * (v + 1)))[at], first[:-1])
    within = np.add.reduceat(np.log((count + 1) / (tokens + kinds + 1)[own])[at], first[:-1])
    score = (network.score(own[at], first, 0) + within) / np.log(10)
    return pa.record_batch([docs.column("doc_id"), docs.column("trains"), pa.array(np.diff(first)), pa.array(known),
                            pa.array(np.full(len(score), n)), pa.array(base), pa.array(score)],
                           names=["doc_id", "trains", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def document_likelihood_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document, learned from six sevenths of them."""
    docs = read_corpus(spark, tables_dir, "documents").withColumn("trains", ~held_out("doc_id", 7, 2))
    return score_documents(docs, "trains").select(
        "doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
