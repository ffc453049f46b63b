"""SentencePiece encoding and decoding with an existing BPE model."""

from __future__ import annotations

import os
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import documents, numbered

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.int64(2**62)
ENCODED_TOGETHER = 4_000  # texts
JOINED_TOGETHER = 200  # texts
_CACHED_WORDS = 400_000
# Slots for pieces and for pairs of pieces are found by the top bits of a hash.
_SLOTS, _SLOT_SHIFT = 1 << 20, np.uint64(44)


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> _SLOT_SHIFT).view(np.int64)


@dataclass
class PieceModel:
    """The pieces of a SentencePiece BPE model, as a Viterbi search over words needs them.

    BPE joins neighbours again and again, the pair with the best score first. Its result
    is the one way to cut a word in which no two neighbouring pieces would have been
    joined across their border on the way. So a search from left to right finds it: at
    each place it keeps the one last piece that goes with the last piece before it.
    """

    pieces: list[str]
    scores: list[float]
    bytes_: list[int]  # ids of the pieces for single bytes
    usable: list[bool]

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rule, kinds = model.normalizer_spec, model.SentencePiece
        plain = rule.name == "identity" and rule.add_dummy_prefix and not rule.remove_extra_whitespaces
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not plain or not model.trainer_spec.byte_fallback:
            raise ValueError("the model is not a BPE model with byte fallback that leaves texts as they are")
        pieces = [p.piece for p in model.pieces]
        return cls(
            pieces,
            [p.score for p in model.pieces],
            [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE],
            [p.type == kinds.NORMAL for p in model.pieces],
        )

    def __post_init__(self) -> None:
        used = [i for i, ok in enumerate(self.usable) if ok]
        self._ids = {self.pieces[i]: i for i in used}
        ranks = np.unique(-np.array(self.scores), return_inverse=True)[1].astype(np.int64)
        self._longest = max(map(len, self._ids))
        size = len(self.pieces)
        self._born = np.where([len(p) == 1 for p in self.pieces], -1, ranks)
        self._rank = ranks
        self._length = np.array([len(p) for p in self.pieces])
        hashes = np.zeros(size, dtype=np.uint64)
        for i in used:
            h = 0
            for c in self.pieces[i]:
                h = (h * int(_BASE) + ord(c) + 1) & (2**64 - 1)
            hashes[i] = h
        self._hashes = hashes
        order = np.array(used)[np.argsort(hashes[used])]
        self._keys, self._key_ids = hashes[order], order
        self._filled = np.zeros(_SLOTS, dtype=bool)
        self._filled[_slot(self._keys)] = True
        self._pairs, self._verdicts = np.full(_SLOTS, -1, dtype=np.int64), np.zeros(_SLOTS, dtype=bool)
        self._forget()
        self._powers = np.array([pow(int(_BASE), k, 2**64) for k in range(self._longest + 1)], dtype=np.uint64)
        # the last join that makes each piece, and the pieces along its left and right edge
        parts = np.full((size, 2), -1)
        self._whole = np.zeros(size, dtype=bool)
        for i in used:
            last: list[str] = []
            self._whole[i] = self.merge(self.pieces[i], last) == [self.pieces[i]]
            if self._whole[i] and last:
                parts[i] = [self._ids[p] for p in last]
        self._cut = self._word_pattern()
        self._edges = []
        for side in (1, 0):
            at, died, chain = np.arange(size), np.full(size, _NEVER), []
            while (at >= 0).any():
                chain.append((at, died))
                died = np.where(at >= 0, ranks[at], 0)
                at = np.where(at >= 0, parts[at, side], -1)
            self._edges.append(chain)

    def _word_pattern(self) -> re.Pattern:
        """Cuts texts where no piece reaches across: before spaces, around line breaks, and
        before punctuation that no piece has after another kind of character."""
        closing = set(string.punctuation)
        while True:
            inner = {b for p in self._ids for a, b in zip(p, p[1:]) if b in closing and a not in closing and a != SPACE}
            if not inner:
                break
            closing -= inner
        line = "\n" if not any("\n" in p for p in self._ids) else ""
        marks = re.escape("".join(sorted(closing)))
        body = f"{SPACE}+[{marks}]*[^{SPACE}{marks}{line}]*|[{marks}]+[^{SPACE}{marks}{line}]*" if marks else f"{SPACE}+[^{SPACE}{line}]*"
        return re.compile(f"{body}|[^{SPACE}{marks}{line}]+" + (f"|{line}" if line else ""))

    def merge(self, word: str, last: list[str] | None = None) -> list[str]:
        """Join neighbours step by step, the pair with the best score first and the leftmost
        of equal ones. ``last`` receives the last pair."""
        parts: list[str] = list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting: list[tuple[float, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                both = parts[i] + parts[after[i]]
                if both in self._ids:
                    heappush(waiting, (-self.scores[self._ids[both]], i, len(both)))

        for i in range(len(parts)):
            offer(i)
        while waiting:
            _, i, size = heappop(waiting)
            j = after[i]
            # An offer is void once either side has been joined to something else.
            if not parts[i] or j == len(parts) or len(parts[i]) + len(parts[j]) != size:
                continue
            if last is not None:
                last[:] = parts[i], parts[j]
            parts[i], parts[j], after[i] = parts[i] + parts[j], "", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [part for part in parts if part]

    def _forget(self) -> None:
        """Forget all words. Each one's place is its number; its ids are a part of ``_flat``."""
        self._places: dict[str, int] = defaultdict(count().__next__)
        self._flat = np.empty(0, dtype="<i4")
        self._starts = self._sizes = np.empty(0, dtype=np.int64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The pieces with these hashes, or -1."""
        out = np.full(len(hashes), -1)
        some = np.flatnonzero(self._filled[_slot(hashes)])
        at = np.minimum(np.searchsorted(self._keys, hashes[some]), len(self._keys) - 1)
        out[some] = np.where(self._keys[at] == hashes[some], self._key_ids[at], -1)
        return out

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether BPE leaves the border between two neighbouring pieces alone.

        A piece at the border lives from its own join to the next one that takes it in.
        The border falls if two pieces that live at the same time join there."""
        apart = np.ones(len(left), dtype=bool)
        outer = np.arange(len(left))
        for x_all, x_died in self._edges[0]:
            outer = outer[apart[outer] & (x_all[left[outer]] >= 0)]
            inner = outer
            for y_all, y_died in self._edges[1]:
                inner = inner[apart[inner] & (y_all[right[inner]] >= 0)]
                if not len(inner):
                    break
                x, y = x_all[left[inner]], y_all[right[inner]]
                joined = self._find(self._hashes[x] * self._powers[np.minimum(self._length[y], self._longest)] + self._hashes[y])
                time = np.maximum(self._rank[joined], np.maximum(self._born[x], self._born[y]))
                falls = (joined >= 0) & (time < x_died[left[inner]]) & (time <= y_died[right[inner]])
                apart[inner[falls]] = False
        return apart

    def _goes_with(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_stay_apart``, remembering the last pair judged in each slot."""
        keys = left.astype(np.int64) << 32 | right
        slot = _slot(keys.astype(np.uint64) * _BASE)
        out = self._verdicts[slot]
        new = np.flatnonzero(self._pairs[slot] != keys)
        if len(new):
            fresh, first, at = np.unique(keys[new], return_index=True, return_inverse=True)
            verdicts = self._stay_apart(fresh >> 32, fresh & 0xFFFFFFFF)
            out[new] = verdicts[at]
            slot, own = np.unique(slot[new[first]], return_index=True)
            self._pairs[slot], self._verdicts[slot] = fresh[own], verdicts[own]
        return out

    def _search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cut words of one length, given as rows of code points, all at once. Returns rows
        of ids and where each row's ids begin. A character without a piece stands alone,
        as -1 minus its code point."""
        rows, length = points.shape
        prefix = np.zeros((length + 1, rows), dtype=np.uint64)  # hashes of all prefixes
        for i in range(length):
            prefix[i + 1] = prefix[i] * _BASE + points[:, i].astype(np.uint64) + np.uint64(1)
        last = np.full((length + 1, rows), -2, dtype=np.int64)  # the last piece up to here; -2: none
        back = np.ones((length + 1, rows), dtype=np.int64)
        for end in range(1, length + 1):
            # At most one piece fits, so rows that have theirs need no further look.
            open_ = np.ones(rows, dtype=bool)
            for size in range(min(end, self._longest), 0, -1):
                hashes = prefix[end] - prefix[end - size] * self._powers[size]
                some = np.flatnonzero(self._filled[_slot(hashes)] & open_)
                piece = self._find(hashes[some])
                fits = (piece >= 0) & self._whole[piece]
                if end > size:
                    before = last[end - size, some]
                    judged = np.flatnonzero(fits & (before >= 0))
                    fits[judged] = self._goes_with(before[judged], piece[judged])
                some = some[fits]
                last[end, some], back[end, some], open_[some] = piece[fits], size, False
        # follow the last pieces back, filling each row of ids from its right end
        ids, at, end = np.zeros((rows, length), dtype="<i4"), np.zeros(rows, dtype=np.int64), np.full(rows, length)
        going = np.arange(rows)
        while len(going):
            stop = end[going]
            piece = last[stop, going]
            at[going] += 1
            ids[going, length - at[going]] = np.where(piece >= 0, piece, -1 - points[going, stop - 1].astype(np.int64))
            end[going] = stop - back[stop, going]
            going = going[end[going] > 0]
        return ids, length - at

    def _spelled(self, ids: list[int]) -> np.ndarray:
        """The ids of a word in which characters without a piece become their bytes."""
        return np.array([i for x in ids for i in ([x] if x >= 0 else [self.bytes_[b] for b in chr(-1 - x).encode("utf-8", "replace")])], dtype="<i4")

    def _learn(self, words: list[str]) -> None:
        """Encode words (each with its leading spaces) and remember them after those known."""
        starts, sizes = np.empty((2, len(words)), dtype=np.int64)
        found, end = [self._flat], len(self._flat)

        def keep(places: np.ndarray | list[int], ids: np.ndarray, size: np.ndarray | list[int]) -> None:
            nonlocal end
            starts[places], sizes[places] = end + np.cumsum(size) - size, size
            found.append(ids)
            end += len(ids)

        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if word.startswith(SPACE * 2):  # runs of spaces have pieces without an order
                ids = self._spelled([self._ids.get(p, -1 - ord(p[0])) for p in self.merge(word)])
                keep([i], ids, [len(ids)])
            else:
                by_length.setdefault(len(word), []).append(i)
        for length, group in by_length.items():
            step = max(1, 400_000 // length)
            for at in range(0, len(group), step):
                part = np.array(group[at : at + step])
                text = "".join([words[i] for i in part])
                points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4").reshape(len(part), length)
                ids, first = self._search(points)
                bare = (ids < 0).any(axis=1)
                used = (np.arange(length) >= first[:, None]) & ~bare[:, None]
                keep(part[~bare], ids[used], length - first[~bare])
                for row in np.flatnonzero(bare):
                    spelled = self._spelled(ids[row, first[row] :].tolist())
                    keep([part[row]], spelled, [len(spelled)])
        self._flat = np.concatenate(found)
        self._starts, self._sizes = np.append(self._starts, starts), np.append(self._sizes, sizes)

    def _words(self, text: str) -> list[str]:
        return self._cut.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; none for an empty text.

        The different words of all texts are searched together, since one step for many words
        costs little more than for few."""
        if len(self._places) > _CACHED_WORDS:
            self._forget()
        known = len(self._places)
        found = [np.fromiter(map(self._places.__getitem__, self._words(text)), np.int32) for text in texts]
        self._learn(list(islice(self._places, known, None)))
        out = []
        for at in range(0, len(found), JOINED_TOGETHER):
            part = found[at : at + JOINED_TOGETHER]
            words = np.concatenate(part)
            size = self._sizes[words]
            ends = np.concatenate(([0], np.cumsum(size)))
            ids = self._flat[np.arange(ends[-1]) + np.repeat(self._starts[words] - ends[:-1], size)].tobytes()
            cuts = 4 * ends[np.cumsum([0, *map(len, part)])]
            out += [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        return out

    def decoder(self) -> list[bytes]:
        """What each id stands for, in UTF-8."""
        plain = [p.replace(SPACE, " ").encode() if ok else b"" for p, ok in zip(self.pieces, self.usable)]
        for byte, i in enumerate(self.bytes_):
            plain[i] = bytes([byte])
        return plain


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``row``, ``doc_id`` and ``ids`` of every text in ``docs``, as the model's own
    encoder gives them. Null and empty texts have no ids. Columns other than ``doc_id``
    and ``text`` are ignored; ``row`` numbers the rows."""
    spec = docs.sparkSession.sparkContext.broadcast(_parts(PieceModel.load(model_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(*spec.value)
        for batch in batches:
            for at in range(0, len(batch), ENCODED_TOGETHER):
                part = batch.slice(at, ENCODED_TOGETHER)
                found = model.encode([text or "" for text in part.column(2).to_pylist()])
                offsets = np.cumsum([0, *[len(ids) // 4 for ids in found]], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), dtype="<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), ids], ["row", "doc_id", "ids"])

    return numbered(docs, "doc_id", "text").mapInArrow(run, "row long, doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (``row``, ``doc_id``, ``ids``) with the ``text`` its ids stand for.
    Unknown ids stand for nothing, bytes that are no UTF-8 for a replacement character."""
    spec = encoded.sparkSession.sparkContext.broadcast(PieceModel.load(model_file).decoder())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = pa.array([*spec.value, b""], pa.binary())
        for batch in batches:
            for at in range(0, len(batch), JOINED_TOGETHER):
                part = batch.slice(at, JOINED_TOGETHER)
                sizes = pc.fill_null(pc.list_value_length(part.column(2)), 0).to_numpy()
                ids = pc.fill_null(part.column(2).flatten(), -1).to_numpy()
                ids = np.where((ids >= 0) & (ids < len(plain)), ids, len(plain) - 1)
                pieces = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), plain.take(pa.array(ids)))
                texts = [text.removeprefix(b" ").decode("utf-8", "replace") for text in pc.binary_join(pieces, b"").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(texts, pa.string())], ["row", "doc_id", "ids", "text"])

    return encoded.select("row", "doc_id", "ids").mapInArrow(run, "row long, doc_id long, ids array<int>, text string")


def _parts(model: PieceModel) -> tuple:
    return model.pieces, model.scores, model.bytes_, model.usable


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and a checksum of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return decode(encode(documents(spark, folder), path), path).select(
        "doc_id", "ids", F.size("ids").alias("n_ids"), F.crc32("text").alias("decoded_crc32")
    )
