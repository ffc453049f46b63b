"""A quality score for documents from a small convolutional network over their bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import documents, held_out, utf8
from eventlens.sources.tables import table_path

FOLDS = 3
SAMPLE_DOCS = 1_600
SAMPLE_BYTES = 20_000
STEP = 16  # bytes from one chunk to the next
CHUNK = 2 * STEP
GAP = 3 * STEP
CHANNELS, FILTERS = 8, 24
BATCHES, BATCH_DOCS = 1_500, 16
_BATCH_BYTES = 1 << 18


def blocks(text: bytes, size: int = _BATCH_BYTES) -> Iterator[tuple[bytes, int]]:
    """Cut a text into blocks of ``size`` bytes (whole steps) that together have the same
    chunks as the text. Later blocks repeat ``GAP`` bytes before their first chunk, so that
    repeats are told as in the whole text; the number is how many steps these take."""
    yield text[:size], 0
    for at in range(size - STEP, len(text) - STEP, size - STEP):
        yield text[at - GAP : at + size], GAP // STEP


def lay_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Put texts into one array of byte codes and tell where each begins, in steps.

    Every text has ``GAP`` zero bytes before it and fills whole chunks. A code is the
    byte, plus 256 if it and the three bytes before it stood there up to a chunk earlier
    already: repeated text is hard to tell by fixed filters alone.
    """
    steps = np.array([GAP // STEP + max(2, -(-len(t) // STEP)) for t in texts])
    starts = np.cumsum(steps) - steps + GAP // STEP
    codes = np.zeros(int(steps.sum()) * STEP, dtype=np.uint16)
    for start, text in zip(starts * STEP, texts):
        codes[start : start + len(text)] = np.frombuffer(text, dtype=np.uint8)
    four = codes.astype(np.uint32)
    for back in (1, 2, 3):
        four[back:] |= codes[:-back].astype(np.uint32) << np.uint32(8 * back)
    again = np.zeros(len(codes), dtype=bool)
    for lag in range(2, CHUNK + 1):
        again[lag:] |= four[lag:] == four[:-lag]
    codes[again & (codes > 0)] += 256
    return codes, starts


@dataclass
class ByteNetwork:
    """Learned filters read overlapping chunks of a text; the strongest response of each
    filter over the whole text counts, and these are weighed into one probability."""

    codes: np.ndarray  # 512 x CHANNELS: what the filters see of a byte
    filters: np.ndarray  # CHUNK * CHANNELS x FILTERS
    shift: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, seed: int) -> "ByteNetwork":
        rng = np.random.default_rng(seed)
        seen = rng.normal(0, 0.5, (512, CHANNELS))
        seen[256:] = seen[:256] + rng.normal(0, 1, CHANNELS)
        size = CHUNK * CHANNELS
        parts = (seen, rng.normal(0, size**-0.5, (size, FILTERS)), np.zeros(FILTERS), rng.normal(0, FILTERS**-0.5, FILTERS), np.zeros(1))
        return cls(*[p.astype(np.float32) for p in parts])

    def respond(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The response of every chunk to every filter, and where each text's chunks begin
        and end. A chunk is two steps, so each step meets both halves of the filters once."""
        halves = np.concatenate([self.filters[: STEP * CHANNELS], self.filters[STEP * CHANNELS :]], axis=1)
        met = self.codes[codes].reshape(-1, STEP * CHANNELS) @ halves
        ends = np.append(starts[1:] - GAP // STEP, len(met)) - 1
        return met[:-1, :FILTERS] + met[1:, FILTERS:], np.stack([starts, ends], axis=1)

    def probability(self, strongest: np.ndarray) -> np.ndarray:
        sums = np.maximum(strongest + self.shift, 0).astype(np.float64) @ self.weights + self.bias[0]
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))

    def score(self, texts: Iterable[bytes]) -> np.ndarray:
        """The probability that each text is good. Memory does not grow with a text's length."""
        strongest: list[np.ndarray] = []
        batch: list[tuple[int, bytes, int]] = []

        def read() -> None:
            found, spans = self.respond(*lay_out([block for _, block, _ in batch]))
            for (text, _, known), (start, end) in zip(batch, spans):
                best = found[start + known : end].max(axis=0)
                if text == len(strongest):
                    strongest.append(best)
                else:
                    np.maximum(strongest[text], best, out=strongest[text])
            batch.clear()

        size = 0
        for number, text in enumerate(texts):
            for block, known in blocks(text):
                if batch and size + len(block) > _BATCH_BYTES:
                    read()
                    size = 0
                batch.append((number, block, known))
                size += len(block) + GAP
        if batch:
            read()
        return self.probability(np.stack(strongest)) if strongest else np.empty(0)


def train(texts: list[bytes], good: np.ndarray, batches: int = BATCHES, seed: int = 0) -> ByteNetwork:
    """Fit a network to texts labelled good (1) or not (0), with Adam on small batches.

    Only the chunk that gives a filter its strongest response takes part in a text's
    gradient. With one label only, the network gives that label a high probability."""
    net, rng = ByteNetwork.untrained(seed), np.random.default_rng(seed)
    parts = [net.codes, net.filters, net.shift, net.weights, net.bias]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    every = np.arange(FILTERS)
    order = np.empty(0, dtype=np.int64)
    for step in range(1, batches + 1):
        if not len(order):
            order = rng.permutation(len(texts))
        batch, order = order[:BATCH_DOCS], order[BATCH_DOCS:]
        rate = 0.01 * (1 - step / batches) + 0.0005
        codes, starts = lay_out([texts[i] for i in batch])
        found, spans = net.respond(codes, starts)
        where = np.stack([found[a:b].argmax(axis=0) + a for a, b in spans])
        pooled = found[where, every] + net.shift
        off = (net.probability(pooled - net.shift) - good[batch]).astype(np.float32)
        back = off[:, None] * net.weights * (pooled > 0)
        read = codes[where[..., None] * STEP + np.arange(CHUNK)]
        to_codes = np.einsum("bf,fkc->bfkc", back, net.filters.T.reshape(FILTERS, CHUNK, CHANNELS))
        seen = np.zeros_like(net.codes)
        np.add.at(seen, read.ravel(), to_codes.reshape(-1, CHANNELS))
        slopes = [
            seen,
            np.einsum("bfi,bf->if", net.codes[read].reshape(len(batch), FILTERS, -1), back),
            back.sum(axis=0),
            off @ np.maximum(pooled, 0),
            off.sum(keepdims=True),
        ]
        for k, slope in enumerate(slopes):
            slope = slope / len(batch)
            first[k] += 0.1 * (slope - first[k])
            second[k] += 0.001 * (slope**2 - second[k])
            parts[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return net


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_bytes: int = SAMPLE_BYTES) -> ByteNetwork:
    """Learn from at most ``sample_docs`` labelled documents of at most ``sample_bytes``
    bytes, half of them of each label as far as there are as many.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 not; other rows are ignored).
    Documents held out by ``common.held_out`` are never read. The choice follows a hash of
    the id, so it does not depend on the order of the rows. Without any usable label every
    text scores one half.
    """
    known = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .where(~held_out(F.col("doc_id"), FOLDS))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    order = F.xxhash64(F.lit("sample"), "doc_id")
    # documents without text here and long ones are left out later, so some more are drawn
    drawn = [known.where(F.col("quality") == q).orderBy(order, "doc_id").limit(sample_docs) for q in (0, 1)]
    read = (
        docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .where(F.octet_length("text") <= sample_bytes)
        .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
        .withColumn("order", order)
    )
    halves = [read.where(F.col("quality") == q).orderBy("order", "doc_id", "text").limit(sample_docs // 2) for q in (0, 1)]
    rows = halves[0].union(halves[1]).select("text", "quality").collect()
    if not rows:
        blank = ByteNetwork.untrained(0)
        blank.weights[:] = 0
        return blank
    return train([r["text"].encode() for r in rows], np.array([r["quality"] for r in rows], dtype=np.float32))


def quality(net: ByteNetwork, text: Column) -> Column:
    """The probability that a text is good; null counts as empty. The whole text is read."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(net.score(utf8(texts)), pa.float64())

    return score(text.cast("string"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score at least one half, with all their columns."""
    net = fit(docs, labels)
    kept = docs.select(F.struct("*").alias("row"), quality(net, F.col("text")).alias("score"))
    return kept.where("score >= 0.5").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it was held out of learning."""
    docs, labels = documents(spark, folder), spark.read.parquet(table_path(folder, "labels"))
    score = quality(fit(docs, labels), F.col("text")).alias("score")
    return docs.select("doc_id", held_out(F.col("doc_id"), FOLDS).alias("held_out"), score).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
