"""Packing tokenised documents into as few training sequences as possible."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.llm.common import documents
from eventlens.sources.files import write_table

MAX_TOKENS = 1024
END_ID = 2
SENT_COUNTS = 500_000
TOKENIZER_FILE = "byte_bpe_50k.json"
# How a byte-level BPE tokenizer cuts a text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the tokenizer's patterns know it, in runs too long for them.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class ByteBpe:
    """A fast encoder for a byte-level BPE tokenizer stored as ``tokenizer.json``; it gives
    the same ids as that file, its special tokens included.

    Such a file writes each byte as one visible character and numbers its pieces in the
    order in which they merge, which is all the encoder needs. Only these are sent to tasks.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        split = spec["pre_tokenizer"]
        if spec["model"]["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("the tokenizer is not a plain byte-level BPE")
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in visible]
        bytes_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        vocabulary = spec["model"]["vocab"].items()
        self.pieces = {bytes(map(bytes_of.__getitem__, piece)): i for piece, i in vocabulary if piece not in self.special}

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte-bpe", pat_str=pattern, mergeable_ranks=self.pieces, special_tokens=self.special)

    @cached_property
    def _words(self) -> tiktoken.Encoding:
        return self._encoding(WORDS)

    @cached_property
    def _spaces(self) -> tiktoken.Encoding:
        return self._encoding(r"\s+")

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``.

        The pattern for words looks back over white space, which fails on very long runs. These
        are therefore encoded apart. That changes nothing: a run is a word of its own, but
        for its last character if more text follows.
        """
        found, start = [], 0
        for run in LONG_SPACE.finditer(text):
            stop = run.end() - (run.end() < len(text))
            found += [self._words.encode_to_numpy(text[start : run.start()], allowed_special="all")]
            found += [self._spaces.encode_to_numpy(text[run.start() : stop])]
            start = stop
        found.append(self._words.encode_to_numpy(text[start:], allowed_special="all"))
        return np.concatenate(found).astype("<u4")


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Tokenise ``docs`` and cut documents of more than ``max_tokens`` ids.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    ids before it), ``length`` and ``ids`` (little-endian unsigned 32-bit). Every piece
    but a document's first has ``max_tokens`` ids. A document ends with ``end_id``; one
    without text (null or empty) consists of it alone. Repeated rows are documents of their
    own, and other columns are ignored.

    Two more columns number the pieces for ``pack``: the ``part`` that a task worked on, and
    the ``rank`` of a piece among those of its length there, from 0.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(ByteBpe(file.read()))
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        seen = [0] * (max_tokens + 1)
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows: list[tuple] = []
                for doc_id, text, part in zip(*(column.to_pylist() for column in batch.slice(at, 500).columns)):
                    ids = encoder.encode(text or "").tobytes() + end
                    total = len(ids) // 4
                    stop = (total - 1) % max_tokens + 1
                    start = piece = 0
                    while start < total:
                        length = stop - start
                        rows.append((doc_id, piece, start, length, ids[4 * start : 4 * stop], part, seen[length]))
                        seen[length] += 1
                        start, stop, piece = stop, stop + max_tokens, piece + 1
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids", "part", "rank"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.spark_partition_id()).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary, part int, rank long"
    )


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Pack ``counts[length]`` items of each length into few bins of ``capacity``.

    Returns kinds of bins: how many there are, and the (length, how many) they hold. The
    work depends on the number of lengths, not of items.

    First, sets of up to three items that dominate are fixed (Martello and Toth): some
    best packing holds them, because whatever else could share a bin with the longest
    item can trade places with them. The rest is packed best-fit, longest first.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    bins: list[tuple[int, tuple[tuple[int, int], ...]]] = []

    def fix(n: int, *lengths: int) -> None:
        kind = {x: lengths.count(x) for x in lengths}
        for length, times in kind.items():
            left[length] -= n * times
        bins.append((int(n), tuple(kind.items())))

    for longest in range(capacity, 0, -1):
        room = capacity - longest
        while left[longest] > 0:
            others = left.copy()
            others[longest] -= 1
            fitting = np.flatnonzero(others[: room + 1])
            if not len(fitting):  # nothing fits beside it
                fix(left[longest], longest)
                continue
            best = int(fitting[-1])
            smallest = np.repeat(fitting[:3], np.minimum(others[fitting[:3]], 3))[:3]
            pair = left[longest] // 2 if best == longest else min(left[longest], left[best])
            if best == room or smallest[:2].sum() > room or len(smallest) == 1:
                fix(pair, longest, best)  # it fills the bin, or only one more item fits
                continue
            if smallest.sum() > room or len(smallest) == 2:  # two more items fit at most
                half = int(fitting[fitting <= room // 2][-1]) if (fitting <= room // 2).any() else 0
                second = fitting[fitting <= room - best]
                second = int(second[-1]) if len(second) else 0
                if second and second >= half and (second != best or others[best] > 1):
                    three = [longest, best, second]
                    fix(min(left[x] // three.count(x) for x in three), *three)
                    continue
            break  # no set of this item is known to dominate

    open_bins: dict[int, list[list]] = {}
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            room = next((r for r in range(length, capacity) if open_bins.get(r)), capacity)
            many, held = open_bins[room].pop() if room < capacity else (n, ())
            each = min(room // length, n)
            used = min(many, n // each)
            if many > used and room < capacity:
                open_bins[room].append([many - used, held])
            open_bins.setdefault(room - each * length, []).append([used, (*held, (length, each))])
            n -= used * each
    bins += [(many, held) for kinds in open_bins.values() for many, held in kinds]
    return bins


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``pieces`` as ``token_pieces`` gives them, with two columns in place of ``part`` and
    ``rank``: ``sequence_id`` and ``offset``, the place in that sequence, gapless from 0.

    Pieces of one length are interchangeable, so only the number of pieces of each length
    (``max_tokens`` numbers) is gathered and packed. Each piece then finds its place from its
    rank among all of its length: its rank in its part, after those of the parts before. Up
    to ``SENT_COUNTS`` of these counts, by part and length, are sent to all tasks, and the
    ids do not move; with more, pieces and counts are joined by a shuffle. Which of two
    equal-length pieces goes where is arbitrary. An empty table gives an empty result.
    ``pieces`` has to be a written table: it is read twice.
    """
    here = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = here.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    sums = here.groupBy("length").agg(F.sum("n").alias("n"), F.count("*").alias("parts")).collect()
    if sum(r["parts"] for r in sums) <= SENT_COUNTS:
        before = F.broadcast(before)
    counts = {r["length"]: r["n"] for r in sums}
    places, first, sequence = [], dict.fromkeys(counts, 0), 0
    for many, held in pack_lengths(counts, max_tokens):
        offset = 0
        for length, each in held:
            places.append((length, first[length], each, sequence, offset))
            first[length] += many * each
            offset += length * each
        sequence += many
    sizes, starts, eachs, sequences, offsets = np.array(sorted(places), dtype=np.int64).reshape(-1, 5).T
    keys = sizes * 2**50 + starts

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths_: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths_.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        at = np.searchsorted(keys, length * 2**50 + rank, side="right") - 1
        bin_, turn = np.divmod(rank - starts[at], eachs[at])
        found = [pa.array(sequences[at] + bin_), pa.array(offsets[at] + turn * length)]
        return pa.StructArray.from_arrays(found, ["sequence_id", "offset"])

    placed = pieces.join(before, ["length", "part"]).withColumn("place", place("length", F.col("before") + F.col("rank")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")


def packed_sequences(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``: the pieces of ``token_pieces`` with their places in the
    sequences. ``tokenizer_file`` defaults to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(write_table(token_pieces(docs, path), spark, "token-pieces"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum
    of its ids."""
    return packed_sequences(spark, documents(spark, folder)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
