"""How likely a language model, learned from the documents themselves, finds each text."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import documents, held_out, utf8, with_numbers
from eventlens.sources.files import passing_table, write_table

FOLDS = 5
# Rows are read in groups of neighbours; a text of more than LONG_TEXT bytes is a group of its own.
GROUP_BITS, LONG_TEXT = 12, 1 << 15
# Contexts and words are dealt into one part for each PART_BYTES of text.
PART_BYTES, LEAST_PARTS = 1 << 23, 16
# Bytes of text, and contexts, that a task works on at a time, and bytes that it counts together.
BLOCK_BYTES, BLOCK_CONTEXTS, COUNTED_TOGETHER = 1 << 20, 1 << 16, 1 << 20
# Log probabilities travel as 16-bit numbers in steps of 1/STEPS_A_NAT.
STEPS_A_NAT = 1024
ORDERS = 6
# The most steps in learning the weights, which end once a step gains less than GAIN.
STEPS, GAIN = 8, 1e-4
LEVELS, START_WEIGHT, PRIOR = 6, 0.3, 50.0
GATES = LEVELS**3
# Stands before and after every text; UTF-8 never uses it.
EDGE = b"\xff"
# A context and the byte after it have CONTEXT_BITS bits, of which the last three bytes before it take SPREAD_BITS.
CONTEXT_BITS, SPREAD_BITS = 8 * (ORDERS + 1), 24
# An odd number and its inverse modulo 2**SPREAD_BITS.
_MIX = 0x9E3779
_UNMIX = pow(_MIX, -1, 1 << SPREAD_BITS)


def contexts_of(texts: Iterator[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of every text, A-Z in lower case, and its end, each below the ``ORDERS``
    bytes before it, the nearest one highest, in one number; with the text's position. Comes
    in blocks of bounded size, 256 positions at most, however long a text is."""
    pieces, owners, size = [], [], 0
    for i, text in enumerate(texts):
        whole = EDGE * ORDERS + text.lower() + EDGE
        for at in range(0, len(whole) - ORDERS, BLOCK_BYTES):
            pieces.append(whole[at : at + BLOCK_BYTES + ORDERS])
            owners.append(i)
            size += len(pieces[-1])
            if size >= BLOCK_BYTES or len(pieces) == 256:
                yield _contexts(pieces, owners)
                pieces, owners, size = [], [], 0
    if pieces:
        yield _contexts(pieces, owners)


def _contexts(pieces: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    # Eight bytes from each place on, read as one number: the byte itself is highest, then those before it.
    text = np.ndarray(sum(map(len, pieces)), "<u8", b"".join([bytes(7), *pieces]), strides=(1,)).astype(np.uint64)
    found = text >> np.uint64(56)
    text &= np.uint64((1 << CONTEXT_BITS) - (1 << 8))
    found |= text
    lengths = np.array([len(p) for p in pieces])
    told = np.ones(len(text), dtype=bool)
    for k in range(ORDERS):
        told[np.cumsum(lengths) - lengths + k] = False
    return found[told], np.repeat(np.array(owners), lengths)[told]


def scattered(keys: np.ndarray, by: int = _MIX) -> np.ndarray:
    """Contexts with their last three bytes replaced by another number, one for one, so that
    equal ranges of all numbers hold similar shares of them. ``gathered`` undoes it."""
    low = np.uint64(CONTEXT_BITS - SPREAD_BITS)
    near = (keys >> low) * np.uint64(by) & np.uint64((1 << SPREAD_BITS) - 1)
    return near << low | keys & np.uint64((1 << int(low)) - 1)


def gathered(keys: np.ndarray) -> np.ndarray:
    """Undo ``scattered``. Contexts in order are no longer so, but those with the same last
    three bytes stay together and in order."""
    return scattered(keys, _UNMIX)


def runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, dtype=np.int64)


def sums(counts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each run of counts."""
    return np.diff(np.cumsum(counts, dtype=np.int64)[np.append(first[1:], len(counts)) - 1], prepend=0) if len(first) else np.zeros(0, dtype=np.int64)


def added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's counts."""
    if not keys:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    all_keys, all_counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(all_keys)
    all_keys = all_keys[order]
    first = runs(all_keys)
    return all_keys[first], sums(all_counts[order], first)


def totalled(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct contexts in order, and each one's count, of lists of contexts that each
    have a count in the byte below them. The lists are emptied."""
    found = np.concatenate(lists)
    lists.clear()
    found.sort()
    counts = found.astype(np.uint8)  # the lowest byte
    found >>= np.uint64(8)
    first = runs(found)
    found = found[first]
    return found, sums(counts, first)


def tallied(lists: list[np.ndarray]) -> np.ndarray:
    """Join such lists into one. Counts beyond a byte are kept in copies that hold 255 each."""
    found, counts = totalled(lists)
    found <<= np.uint64(8)
    more = np.repeat(found | np.uint64(0xFF), counts // 255)
    found |= (counts % 255).astype(np.uint64)
    return np.concatenate([found, more])


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``added`` for lists of distinct keys in order, a range at a time to save memory."""
    longest = max(keys, key=len)
    edges = longest[:: max(1, len(longest) // 8)][1:]
    cuts = [np.concatenate(([0], np.searchsorted(k, edges), [len(k)])) for k in keys]
    # The unused ends of these arrays are never touched, so they take no memory.
    all_keys, all_counts, end = np.empty(sum(map(len, keys)), np.uint64), np.empty(sum(map(len, keys)), np.int64), 0
    for i in range(len(edges) + 1):
        own = [slice(c[i], c[i + 1]) for c in cuts]
        part, times = added([k[r] for k, r in zip(keys, own)], [c[r] for c, r in zip(counts, own)])
        start, end = end, end + len(part)
        all_keys[start:end], all_counts[start:end] = part, times
    return all_keys[:end], all_counts[:end]


class BitMixer:
    """Predicts each byte of a text bit by bit. The last 1 to ``ORDERS`` bytes, with the bits
    before in the current byte, each predict the next bit by what followed them in learning.
    A set of weights, chosen by how often the three longest contexts were seen, mixes the
    predictions in the logistic domain.

    ``short`` holds the counts of every context of two bytes with the byte after it.
    """

    def __init__(self, short: tuple[np.ndarray, np.ndarray], weights: np.ndarray | None = None):
        self.short, self.weights = short, np.full((GATES, ORDERS), START_WEIGHT) if weights is None else weights
        self._best, self._cost = self.weights, np.full(GATES, np.inf)
        keys, counts = short
        self._short = {2: (keys, self._seen(keys, counts))}
        single, place = np.unique(keys & np.uint64(0xFF) | keys >> np.uint64(16) << np.uint64(8), return_inverse=True)
        self._short[1] = single, self._seen(single, np.bincount(place, counts, len(single)))

    @staticmethod
    def _seen(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each key's context was seen with the first 0 to 8 bits of its byte."""
        sums, out = np.append(0, np.cumsum(counts)), np.empty((9, len(keys)), dtype=np.float32)
        for bits in range(9):
            first = runs(keys >> np.uint64(8 - bits))
            out[bits] = np.repeat(np.diff(sums[np.append(first, len(keys))]), np.diff(np.append(first, len(keys))))
        return out

    def seen(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """``_seen`` for the contexts of each order. ``keys`` hold all there are with
        the same last three bytes, together and in order."""
        out = np.empty((ORDERS, 9, len(keys)), dtype=np.float32)
        for order in range(1, ORDERS + 1):
            part = keys >> np.uint64(8 * (ORDERS + 1 - order)) << np.uint64(8) | keys & np.uint64(0xFF)
            if order <= 2:
                known, seen = self._short[order]
                out[order - 1] = seen[:, np.searchsorted(known, part)]
            elif order == ORDERS:
                out[order - 1] = self._seen(keys, counts)
            else:
                known, place = np.unique(part, return_inverse=True)
                out[order - 1] = self._seen(known, np.bincount(place, counts, len(known)))[:, place]
        return out

    def predict(self, seen: np.ndarray, bit: int, own: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The log odds of the bit that follows, with the predictions and weight sets they
        came from, as if ``own`` of the times it was seen had not been."""
        right, wrong = seen[:, bit + 1] - np.float32(own), seen[:, bit] - seen[:, bit + 1]
        gate = np.zeros(seen.shape[2], dtype=np.int64)
        for times in (right + wrong)[-3:]:
            gate = gate * LEVELS + np.minimum(np.frexp(times)[1], LEVELS - 1)
        known = np.log((right + np.float32(0.3)) / (wrong + np.float32(0.3)))
        return np.einsum("kn,nk->n", known, self.weights.take(gate, axis=0)), known, gate

    def log_probability(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The natural logarithm of each byte's probability after its context."""
        seen, out = self.seen(keys, counts), np.zeros(len(keys))
        for bit in range(8):
            out -= np.logaddexp(0, -self.predict(seen, bit)[0])
        return out

    def errors(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What every learned bit adds to each weight set's gradient and curvature. Each bit
        is predicted from all others, without itself."""
        learned, out = counts > 0, np.zeros((ORDERS + 2, ORDERS, GATES))
        seen, times = self.seen(keys, counts)[:, :, learned], counts[learned].astype(np.float64)
        for bit in range(8):
            odds, known, gate = self.predict(seen, bit, own=1)
            missed = 1 / (1 + np.exp(np.clip(odds, -500, 500)))
            out[ORDERS + 1, 0] += np.bincount(gate, times * np.logaddexp(0, -odds), GATES)
            bent = times * missed * (1 - missed)
            missed *= times
            order = np.argsort(gate.astype(np.uint8), kind="stable")
            known, bent, missed = known[:, order], bent[order], missed[order]
            first = runs(gate[order])
            for start, end in zip(first, np.append(first[1:], len(order))):
                at, one = gate[order[start]], known[:, start:end]
                out[:ORDERS, :, at] += (one * bent[start:end]) @ one.T
                out[ORDERS, :, at] += one @ missed[start:end]
        return out

    def follow(self, errors: np.ndarray) -> float:
        """Move each weight set by its errors (a Newton step), or halfway back to its best
        weights so far if the last step made it worse. Returns the least cost so far."""
        cost = errors[ORDERS + 1, 0] + PRIOR / 2 * ((self.weights - START_WEIGHT) ** 2).sum(axis=1)
        better = cost <= self._cost
        self._cost, self._best = np.where(better, cost, self._cost), np.where(better[:, None], self.weights, self._best)
        curvature = errors[:ORDERS].transpose(2, 0, 1) + PRIOR * np.eye(ORDERS)
        gradient = errors[ORDERS].T - PRIOR * (self.weights - START_WEIGHT)
        step = np.linalg.solve(curvature, gradient[..., None])[..., 0]
        self.weights = np.where(better[:, None], self.weights + step, (self.weights + self._best) / 2)
        return float(self._cost.sum())

    def settle(self) -> None:
        """Keep the best weights found."""
        self.weights = self._best


class Asked:
    """The distinct words and contexts of a group of texts, each dealt into one of ``parts``
    parts, and how often those texts hold them that learning may read (``held`` is false).

    Words go by a hash and contexts are ``scattered``. Both stay in the order of these
    numbers, in which a part is one stretch, so nothing has to be copied to deal them."""

    def __init__(self, texts: pa.Table, parts: int):
        self._parts, held = parts, texts.column("held_out").to_numpy()
        self._count_words(texts.column("text"), held)
        self._count_contexts(texts.column("text"), held)

    def _count_words(self, texts: pa.ChunkedArray, held: np.ndarray) -> None:
        found = [tokens(texts.slice(at, 200).combine_chunks()) for at in range(0, len(texts), 200)]
        self.lengths = np.concatenate([pc.list_value_length(f) for f in found]).astype(np.int64)
        numbered = pa.chunked_array([f.flatten() for f in found]).dictionary_encode()
        del found
        # Every word of every text, as its place among the distinct ones.
        distinct, self.words = numbered.chunk(0).dictionary, np.concatenate([c.indices for c in numbered.chunks])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)), np.uint64, len(distinct))
        self._order = np.argsort(hashes)
        learned = np.bincount(self.words[np.repeat(~held, self.lengths)], minlength=len(distinct))
        self._hashes, self._learned = hashes[self._order], learned[self._order].astype(np.uint32)
        del distinct, numbered
        pa.default_memory_pool().release_unused()

    def _count_contexts(self, texts: pa.ChunkedArray, held: np.ndarray) -> None:
        lists, waiting, size = [], [], 0
        for found, owner in contexts_of(utf8(texts)):
            waiting.append(scattered(found) << np.uint64(8) | ~held[owner])
            size += len(found)
            if size >= COUNTED_TOGETHER:
                lists.append(tallied(waiting))
                size = 0
                if sum(map(len, lists[1:])) > max(len(lists[0]), 2 * COUNTED_TOGETHER):
                    lists = [tallied(lists)]
        lists += waiting
        del waiting
        self.contexts, times = totalled(lists)
        self._times = times.astype(np.uint32)

    def rows(self) -> pa.Table:
        """A row for each part that words or contexts fell into."""
        tables = []
        for spelled, keys, counts, bits in ((False, self._hashes, self._learned, 64), (True, self.contexts, self._times, CONTEXT_BITS)):
            part = ((keys >> np.uint64(bits - SPREAD_BITS)) * np.uint64(self._parts) >> np.uint64(SPREAD_BITS)).astype(np.int32)
            first = runs(part)
            cuts = [slice(*ends) for ends in zip(first, np.append(first[1:], len(part)))]
            tables.append(pa.table({
                "spelled": pa.array([spelled] * len(cuts), pa.bool_()), "part": part[first],
                "keys": pa.array((packed(keys[c]) for c in cuts), pa.binary(), size=len(cuts)),
                "counts": pa.array((packed(counts[c]) for c in cuts), pa.binary(), size=len(cuts)),
                "n": pa.array([int(counts[c].sum()) for c in cuts], pa.int64()),
            }))
        return pa.concat_tables(tables)

    def answered(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The answers to ``rows``, for the distinct words and for ``contexts``."""
        answers = answers.sort_by("part")
        told = answers.column("answers")
        spelled = answers.column("spelled")
        times, chances = np.empty(len(self._order), dtype=np.int64), np.empty(len(self.contexts), dtype=np.uint16)
        times[self._order] = np.concatenate([unpacked(t.as_py(), np.int64) for t in told.filter(pc.invert(spelled))])
        np.concatenate([unpacked(t.as_py(), np.uint16) for t in told.filter(spelled)], out=chances)
        return times, chances


def tokens(texts: pa.StringArray) -> pa.ListArray:
    """The words of each text with A-Z in lower case, split at ASCII white space, and its
    end, an empty word; null counts as empty."""
    words = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    return pc.ascii_split_whitespace(pc.binary_join_element_wise(words, pc.if_else(pc.equal(words, ""), "", " "), ""))


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as bytes: first the lowest byte of each, then the next of each, and so on. In
    ordered or small numbers, most of these rows of bytes compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def unpacked(data: bytes, type_: type | np.dtype) -> np.ndarray:
    size = np.dtype(type_).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(type_).ravel()


def _asked(rows: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
    return [unpacked(k, np.uint64) for k in rows.column("keys").to_pylist()], [unpacked(c, np.uint32) for c in rows.column("counts").to_pylist()]


def _slices(keys: np.ndarray) -> Iterator[slice]:
    """Parts of about ``BLOCK_CONTEXTS`` contexts that keep those with the same last three bytes together."""
    start, ends = 0, np.append(runs(keys >> np.uint64(8 * (ORDERS - 2)))[1:], len(keys))
    while start < len(keys):
        end = int(ends[min(np.searchsorted(ends, start + BLOCK_CONTEXTS), len(ends) - 1)])
        yield slice(start, end)
        start = end


def _short_contexts(contexts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each byte follows each two bytes: 2**24 numbers at most, whatever the input."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column(0), batch.column(1)):
                keys = np.frombuffer(keys.as_py(), np.uint64)
                short = keys >> np.uint64(8 * (ORDERS - 1)) << np.uint64(8) | keys & np.uint64(0xFF)
                short, sums = added([short], [np.frombuffer(counts.as_py(), np.int64)])
                first = runs(short >> np.uint64(16))
                ends = np.append(first[1:], len(short))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((short[first] >> np.uint64(16)).astype(np.int32)), *[pa.array([c[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()) for c in (short, sums)]],
                    ["last", "keys", "counts"],
                )

    def add(rows: pa.Table) -> pa.Table:
        keys, sums = added([np.frombuffer(k, np.uint64) for k in rows.column("keys").to_pylist()], [np.frombuffer(c, np.int64) for c in rows.column("counts").to_pylist()])
        return pa.table({"keys": [keys.tobytes()], "counts": [sums.tobytes()]})

    found = contexts.select("keys", "counts").mapInArrow(shorten, "last int, keys binary, counts binary")
    rows = found.groupBy("last").applyInArrow(add, "keys binary, counts binary").collect()
    return added([np.frombuffer(r["keys"], np.uint64) for r in rows], [np.frombuffer(r["counts"], np.int64) for r in rows])


def _train(asked: DataFrame) -> BitMixer:
    """Learn the mixer from every bit of the learning texts: each step adds up the errors that
    all tasks find with the same weights, so the result does not depend on how texts are split."""

    def merge(rows: pa.Table) -> pa.Table:
        keys, counts = merged(*_asked(rows))
        keys = gathered(keys)
        parts = list(_slices(keys))
        return pa.table({"keys": pa.array([keys[p].tobytes() for p in parts], pa.binary()), "counts": pa.array([counts[p].tobytes() for p in parts], pa.binary())})

    spark = asked.sparkSession
    grouped = asked.where("spelled").select("part", "keys", "counts").groupBy("part").applyInArrow(merge, "keys binary, counts binary")
    with passing_table(grouped, spark, "contexts") as contexts:
        mixer = BitMixer(_short_contexts(contexts))
        cost = math.inf
        for _ in range(STEPS):
            shared = spark.sparkContext.broadcast((mixer.short, mixer.weights))

            def errors(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                own, sums = BitMixer(*shared.value), np.zeros((ORDERS + 2, ORDERS, GATES))
                for batch in batches:
                    for keys, counts in zip(batch.column(0), batch.column(1)):
                        sums += own.errors(np.frombuffer(keys.as_py(), np.uint64), np.frombuffer(counts.as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["at", "error"])

            total = np.zeros((ORDERS + 2, ORDERS, GATES))
            for r in contexts.mapInArrow(errors, "at long, error double").groupBy("at").agg(F.sum("error").alias("error")).collect():
                total.ravel()[r["at"]] = r["error"]
            shared.unpersist()
            before, cost = cost, mixer.follow(total)
            if before - cost <= GAIN * cost:
                break
    mixer.settle()
    return mixer


def score_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``); null counts as empty, other
    columns are ignored, and repeated rows are all returned.

    The model learns from the documents that ``common.held_out`` leaves in. It predicts a
    whole text, A-Z in lower case, and its end bit by bit (see ``BitMixer``), so every text
    has a probability, unseen words included. Counts of words and contexts stay in tables
    dealt by word and context; each group of texts asks them for what it holds.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those
    seen in learning), ``train_tokens``, ``base_score`` (log10 probability by smoothed word
    counts alone), ``score`` (log10 probability by the model) and ``bits_per_byte``.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    texts = with_numbers(
        docs,
        F.col("doc_id").cast("long").alias("doc_id"),
        held_out(F.col("doc_id"), FOLDS).alias("held_out"),
        F.col("text").cast("string").alias("text"),
    ).select("doc_id", "held_out", "text", F.when(size > LONG_TEXT, -1 - F.col("row")).otherwise(F.shiftright("row", GROUP_BITS)).alias("group"))
    parts = max(LEAST_PARTS, (texts.agg(F.sum(size)).first()[0] or 0) // PART_BYTES)

    def ask(key: tuple, texts_: pa.Table) -> pa.Table:
        rows = Asked(texts_, parts).rows()
        return rows.append_column("group", pa.array([key[0].as_py()] * len(rows), pa.int64()))

    asks = texts.groupBy("group").applyInArrow(ask, "spelled boolean, part int, keys binary, counts binary, n long, group long")
    with passing_table(asks, spark, "asked") as asked:
        mixer = _train(asked)
        model = spark.sparkContext.broadcast((mixer.short, mixer.weights))

        def answer(rows: pa.Table) -> pa.Table:
            spelled = rows.column("spelled")[0].as_py()
            keys, counts = _asked(rows)
            known, values = merged(keys, counts)
            distinct = int((values > 0).sum())
            if spelled:
                own = BitMixer(*model.value)
                chances = [own.log_probability(gathered(known[p]), values[p]) for p in _slices(known)]
                values, distinct = np.minimum(np.rint(np.concatenate(chances) * -STEPS_A_NAT), 65_535).astype(np.uint16), 0
            told = [packed(values[np.searchsorted(known, k)]) for k in keys]
            return pa.table({"spelled": rows.column("spelled"), "part": rows.column("part"), "group": rows.column("group"),
                             "answers": pa.array(told, pa.binary()), "distinct": pa.array([distinct] + [0] * (len(told) - 1), pa.int64())})

        answers = write_table(
            asked.groupBy("spelled", "part").applyInArrow(answer, "spelled boolean, part int, group long, answers binary, distinct long"), spark, "answers"
        )
        total = asked.where("not spelled").agg(F.sum("n")).first()[0] or 0
    floor = math.log10(total + 0.5 * ((answers.agg(F.sum("distinct")).first()[0] or 0) + 1))

    def score(texts_: pa.Table, answers_: pa.Table) -> pa.Table:
        asked_ = Asked(texts_, parts)
        times, chances = asked_.answered(answers_)
        sums = np.zeros(len(texts_))
        for found, owner in contexts_of(utf8(texts_.column("text"))):
            start = owner[0]
            found = np.sort(scattered(found) << np.uint64(8) | (owner - start).astype(np.uint64))
            first = runs(found >> np.uint64(8))
            chance = chances[np.searchsorted(asked_.contexts, found[first] >> np.uint64(8))] / -STEPS_A_NAT
            of_text = np.bincount(found.astype(np.uint8), np.repeat(chance, np.diff(np.append(first, len(found)))))
            sums[start : start + len(of_text)] += of_text
        owner = np.repeat(np.arange(len(texts_)), asked_.lengths)
        n_known, base = (np.bincount(owner, w[asked_.words], len(texts_)) for w in (times > 0, np.log10(times + 0.5) - floor))
        n_bytes = np.array([len(text) for text in utf8(texts_.column("text"))])
        columns = [asked_.lengths, n_known.astype(np.int64), base, sums / math.log(10), -sums / math.log(2) / (n_bytes + 1)]
        names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "bits_per_byte"]
        return pa.table([texts_.column("doc_id"), texts_.column("held_out"), *map(pa.array, columns)], names=names)

    scored = texts.groupBy("group").cogroup(answers.select("group", "spelled", "part", "answers").groupBy("group")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, bits_per_byte double"
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The score of every document."""
    return score_texts(spark, documents(spark, folder))
