"""Scoring texts with a language model that mixes hashed contexts.

Every word has a code, and a text is predicted code bit by code bit.  Frequent
words have short codes; the others share a mark, followed by bits of their hash.
For every bit, one predictor per context length looks up, by a hash of the words
before it, how often 0 and 1 followed there.  A logistic mixer adds up their
opinions; a gate chooses its weights by the number of contexts that have been
seen.  The predictors count one half of the documents, then the other; while they
count the second half, the weights are learned online on it from what the first
half has taught, each worker on its own texts, and then averaged.  A last table
corrects mixed predictions by how such predictions turned out.

What a code leaves open is which of the words with the same hash bits it is: seen
ones have their share of the training text, unseen ones are spelled by a mixer of
the same kind whose contexts are letters.  This doesn't depend on the neighbours,
so it is worked out once for each distinct word.  Documents are kept in blocks with
a dictionary each, and what is shuffled are distinct words, not tokens.

While a document is read, the model adapts to it: words, and pairs of words,
that have come up before in the document become likelier.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import in_fold, small_batches, stored, table, text_or_empty
from landfall.session import send_with_tasks

send_with_tasks(__name__)

# Letters before a bit that each predictor of the spelling sees.
ORDERS = (1, 2, 3, 4, 6)
SLOT_BITS = 20
# Each predictor of the text sees 0, 1 or 2 words before a word.
REACH = 2
TEXT_SLOT_BITS = 21
# So many words have a code of their own; the others are told apart by bits of their hash.
FREQUENT = 1 << 16
HASH_BITS = 18
# Log odds are kept in steps of this size, in one byte.
STEP = 1 / 12
# Added to both counts of a context.
PRIOR = 0.1
RATE = 0.3
# Mixed predictions fall in this many classes for the last correction.
CLASSES = 24
# Each class is cut into so many narrow ranges, for which probabilities are worked out once.
FINE = 40
# Weight of the mixed prediction against the outcomes of its class.
TRUST = 50.0
# Shares of the corpus model, the document's words and the document's pairs in a
# prediction, by how often the word before it has come up (up to 3 times).
# They were fitted on held-out texts by expectation maximisation.
ADAPTED = np.array([[0.88, 0.12, 0.0], [0.82, 0.12, 0.06], [0.79, 0.12, 0.09], [0.70, 0.14, 0.16]])
# Characters of text in a block of documents with one dictionary.
BLOCK_CHARACTERS = 1 << 24
# Tokens, and words to spell, that are worked on at once, so that they stay in the processor's cache.
TOKENS_AT_ONCE = 1 << 13
WORDS_AT_ONCE = 1 << 13
BATCH_BYTES = 1 << 23
# Counters travel in pieces of this many, so that sums need little memory.
PIECE = 1 << 14

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# The seed of Spark's own hash function, which hashes the vocabulary.
_SEED = 42
# What ends every word; a text's end is a word without letters.
_END = b" "


def word_bits(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bits of the words and their ends, the counter slots of each predictor, and every letter's word.

    Bits have the shape (8, letters), slots (predictors, 8, letters).
    """
    letters = np.frombuffer(_END.join(words) + _END, np.uint8).astype(np.uint64)
    length = np.array([len(w) + 1 for w in words])
    word = np.repeat(np.arange(len(words)), length)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(length) - length, length)
    context = np.zeros(len(letters), np.uint64)
    slots = np.empty((len(ORDERS), 8, len(letters)), np.int32)
    shifts = np.arange(8, dtype=np.uint64)[:, None]
    node = (np.uint64(1) << shifts) | (letters >> (np.uint64(8) - shifts))
    for back in range(1, max(ORDERS) + 1):
        before = np.zeros(len(letters), np.uint64)
        before[back:] = letters[:-back] if back < len(letters) else 0
        context = (context + np.where(place >= back, before, 0) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        if back in ORDERS:
            mixed = (context ^ (context >> np.uint64(29))) + node * np.uint64(0xBF58476D1CE4E5B9)
            slots[ORDERS.index(back)] = (mixed * np.uint64(0x94D049BB133111EB)) >> np.uint64(64 - SLOT_BITS)
    bits = (letters >> (np.uint64(7) - shifts) & np.uint64(1)).astype(np.float32)
    return bits, slots, word


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Every context's log odds for a 1; exactly 0 only if the context is unknown."""
    odds = np.log((counts[:, 1] + PRIOR) / (counts[:, 0] + PRIOR))
    return np.where((odds == 0) & (counts[:, 0] > 0), np.float32(1e-6), odds).astype(np.float32)


def without_own(counts: np.ndarray, slots: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Log odds of the bits' contexts, where each bit is taken out of the counts that hold it."""
    odds = np.empty(slots.shape, np.float32)
    for i in range(len(ORDERS)):
        zeros, ones = counts[i, 0][slots[i]] - (1 - bits), counts[i, 1][slots[i]] - bits
        odds[i] = np.log((np.maximum(ones, 0) + PRIOR) / (np.maximum(zeros, 0) + PRIOR))
        odds[i][(odds[i] == 0) & (zeros > 0.5)] = 1e-6
    return odds


def mixed_odds(odds: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The predictors' weighted sum, and the gate: how many of them know the context."""
    known = np.zeros(odds.shape[1:], np.int8)
    for odd in odds:
        known += odd != 0
    total = np.tensordot(weights[-1].astype(np.float32), odds, 1)
    few = known < len(odds)
    total[few] = (weights[known[few]].T * odds[:, few]).sum(axis=0)
    return total, known


def _class_of(odds: np.ndarray, known: np.ndarray) -> np.ndarray:
    """One number for the gate and the narrow range of odds that a prediction falls in."""
    fine = odds * np.float32(FINE * CLASSES / 16)
    fine += np.float32(FINE * CLASSES / 2)
    np.clip(fine, 0, FINE * CLASSES - 1, out=fine)
    return fine.astype(np.int64) + known * np.int64(FINE * CLASSES)


# The probability of a 1 in the middle of each narrow range.
_CHANCE = (1 / (1 + np.exp(8 - (np.arange(FINE * CLASSES) + 0.5) * 16 / (FINE * CLASSES)))).astype(np.float32)


def _log_chances(outcomes: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probabilities of 0 and 1 for every class, corrected by how such predictions turned out."""
    zeros, ones = np.repeat(outcomes.astype(float), FINE, axis=2)
    one = (ones + TRUST * _CHANCE) / (zeros + ones + TRUST)
    return np.log(np.maximum([1 - one, one], 1e-9)).astype(np.float32).ravel()


def _chosen_chances(chances: np.ndarray, kind: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return chances.take(kind + bits.astype(np.int64) * (len(chances) // 2))


def word_scores(words: list[bytes], table: np.ndarray, weights: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Natural logarithm of each word's probability, letter by letter; ``table`` holds all log odds."""
    bits, slots, word = word_bits(words)
    kind = _class_of(*mixed_odds(np.stack([table[i][slots[i]] for i in range(len(ORDERS))]), weights))
    return np.bincount(word, _chosen_chances(chances, kind, bits).sum(axis=0), minlength=len(words))


def _repeats(values: np.ndarray) -> np.ndarray:
    """How often each value has come up before its place."""
    order = np.argsort(values, kind="stable")
    new = np.append(True, values[order[1:]] != values[order[:-1]])
    out = np.empty(len(values), np.int64)
    out[order] = np.arange(len(values)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return out


def adapted_score(tokens: np.ndarray, probability: np.ndarray) -> float:
    """Base-10 log probability of a text's tokens, given each one's probability in the corpus model."""
    tokens = tokens.astype(np.int64)
    before = np.append(-1, tokens[:-1])
    words = _repeats(tokens)
    # The word before a token has come up as often as it had at its own place.
    seen = np.append(0, words[:-1])
    words = words / np.maximum(np.arange(len(tokens)), 1)
    pairs = _repeats((before + 1 << 32) + tokens) / np.maximum(seen, 1)
    parts = np.stack([probability, words, pairs], axis=1)
    return float(np.log10((parts * ADAPTED[np.minimum(seen, 3)]).sum(axis=1)).sum())


def _encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of documents, whose tokens are numbers of words in the block's dictionary."""
    block = TaskContext.get().partitionId() << 32
    numbers: dict[bytes, int] = {}
    ids, held_out, found, size = [], [], [], 0

    def done() -> pd.DataFrame:
        learned = np.concatenate([np.zeros(0, np.uint32), *(f for f, held in zip(found, held_out, strict=True) if not held)])
        counts = np.bincount(learned.astype(np.int64), minlength=len(numbers))
        hashes = np.array([xxhash.xxh64_intdigest(w, _SEED) for w in numbers], np.uint64)
        row = block, ids, held_out, [len(f) for f in found], np.concatenate(found).tobytes(), hashes.tobytes(), list(numbers), counts
        return pd.DataFrame([row], columns=["block", "doc_id", "held_out", "length", "tokens", "hashes", "words", "counts"])

    for batch in batches:
        for doc_id, text, held in zip(batch["doc_id"], batch["text"], batch["held_out"], strict=True):
            tokens = text.encode().translate(_LOWER).split()
            tokens.append(b"")
            found.append(np.array([numbers.setdefault(t, len(numbers)) for t in tokens], np.uint32))
            ids.append(doc_id)
            held_out.append(held)
            size += len(text)
            if size >= BLOCK_CHARACTERS:
                yield done()
                block, numbers = block + 1, {}
                ids, held_out, found, size = [], [], [], 0
    if ids:
        yield done()


@dataclass
class Codes:
    """A binary code for every word.

    Frequent words, known by their sorted ``hashes``, are leaves of a tree; the last
    leaf stands for all others.  ``start`` tells where each leaf's path to the root
    begins in ``steps``.  A step is 16 times a node, plus twice a place, plus the bit.
    Up to seven neighbouring nodes share a number and differ in their place, so that
    their counters lie together.
    """

    hashes: np.ndarray
    start: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray, others: int) -> Codes:
        """The shortest code for words that occur so often; ``others`` is how often all other words do."""
        order = np.argsort(hashes)
        weights = np.maximum(np.append(counts[order], others), 1).tolist()
        heap = [(w, i) for i, w in enumerate(weights)]
        heapq.heapify(heap)
        root = 2 * len(heap) - 2
        parent, side = [root] * (root + 1), [0] * (root + 1)
        for node in range(len(heap), root + 1):
            (left, i), (right, j) = heapq.heappop(heap), heapq.heappop(heap)
            parent[i] = parent[j] = node
            side[j] = 1
            heapq.heappush(heap, (left + right, node))
        top, place = list(range(root + 1)), [1] * (root + 1)
        for node in range(root - 1, len(weights) - 1, -1):
            if place[parent[node]] < 4:
                top[node], place[node] = top[parent[node]], 2 * place[parent[node]] + side[node]
        parent, inner = np.array(parent), 16 * np.array(top) + 2 * np.array(place)
        leaf, at, steps = np.arange(len(weights)), np.arange(len(weights)), [np.zeros((2, 0), np.int64)]
        while len(leaf := leaf[at != root]):
            at = at[at != root]
            steps.append(np.stack([leaf, inner[parent[at]] + np.array(side)[at]]))
            at = parent[at]
        leaves, steps = np.concatenate(steps, axis=1)
        path = np.argsort(leaves, kind="stable")
        start = np.searchsorted(leaves[path], np.arange(len(weights) + 1))
        return cls(hashes[order], start, steps[path].astype(np.uint32))

    def leaves(self, hashes: np.ndarray) -> np.ndarray:
        """The leaf of each word."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        found = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[found] == hashes, found, len(self.hashes))


def _hash_code(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _hash_steps(hashes: np.ndarray) -> np.ndarray:
    """The steps that tell words apart by their hash, with the shape (bits, words)."""
    hashed, depth = _hash_code(hashes).astype(np.uint32), np.arange(HASH_BITS, dtype=np.uint32)[:, None]
    low = depth % np.uint32(3)
    prefix = hashed >> np.uint32(HASH_BITS) - depth
    node = np.uint32(2 * FREQUENT + 2) + (np.uint32(1) << depth - low | prefix >> low)
    place = np.uint32(1) << low | prefix & (np.uint32(1) << low) - np.uint32(1)
    return node << np.uint32(4) | place << np.uint32(1) | hashed >> np.uint32(HASH_BITS - 1) - depth & np.uint32(1)


def text_bits(codes: Codes, block: tuple, chosen: np.ndarray | None = None) -> Iterator[tuple[Callable, np.ndarray, np.ndarray]]:
    """A block's running text in parts: what adds up values of bits by token, the bits, and every predictor's slots.

    ``block`` holds the documents' lengths, their tokens and the hashes of the words.
    Contexts begin anew with every document.  Only ``chosen`` documents are read, if given.
    """
    lengths, tokens, hashes = block
    tokens, hashes = np.frombuffer(tokens, np.uint32), np.frombuffer(hashes, np.uint64)
    leaves, short = codes.leaves(hashes), hashes.astype(np.uint32) | np.uint32(1)
    place = np.arange(len(tokens), dtype=np.int32) - np.repeat((np.cumsum(lengths) - lengths).astype(np.int32), lengths)
    if chosen is not None:
        here = np.repeat(chosen, lengths)
        tokens, place = tokens[here], place[here]
    for at in range(0, len(tokens), TOKENS_AT_ONCE):
        part = tokens[at : at + TOKENS_AT_ONCE]
        contexts = np.zeros((REACH + 1, len(part)), np.uint32)
        for back in range(1, REACH + 1):
            before = np.zeros(len(part), np.uint32)
            seen = np.flatnonzero(place[at : at + len(part)] >= back)
            before[seen] = short[tokens[at + seen - back]]
            context = contexts[back - 1]
            contexts[back] = (context ^ context >> np.uint32(15)) * np.uint32(0x2C1B3C6D) + before * np.uint32(0x297A2D39)
        yield _part_bits(codes, leaves[part], hashes[part], contexts)


def _part_bits(codes: Codes, leaves: np.ndarray, hashes: np.ndarray, contexts: np.ndarray) -> tuple[Callable, np.ndarray, np.ndarray]:
    # Tokens with long codes come first, so those with a bit at any depth are a slice.
    start, length = codes.start[leaves], codes.start[leaves + 1] - codes.start[leaves]
    order = np.argsort(-length.astype(np.int16), kind="stable")
    widths = (len(leaves) - np.cumsum(np.bincount(length)))[:-1].tolist()
    start, sorted_contexts = start[order], contexts[:, order]
    other = np.flatnonzero(leaves == len(codes.hashes))
    cut = sum(widths)
    steps = np.empty(cut + HASH_BITS * len(other), np.uint32)
    slots = np.empty((len(contexts), len(steps)), np.uint32)
    at = 0
    for depth, width in enumerate(widths):
        steps[at : at + width] = codes.steps.take(start[:width] + depth)
        slots[:, at : at + width] = sorted_contexts[:, :width]
        at += width
    steps[cut:] = _hash_steps(hashes[other]).ravel()
    slots[:, cut:].reshape(len(contexts), HASH_BITS, -1)[:] = contexts[:, None, other]
    slots += (steps >> np.uint32(4)) * np.uint32(0x9E3779B1)
    slots *= np.uint32(0x85EBCA6B)
    slots >>= np.uint32(35 - TEXT_SLOT_BITS)
    slots <<= np.uint32(3)
    slots += steps >> np.uint32(1) & np.uint32(7)

    def add_up(values: np.ndarray) -> np.ndarray:
        total, at = np.zeros(len(leaves)), 0
        for width in widths:
            total[:width] += values[at : at + width]
            at += width
        out = np.empty(len(leaves))
        out[order] = total
        out[other] += values[cut:].reshape(HASH_BITS, -1).sum(axis=0)
        return out

    return add_up, (steps & np.uint32(1)).astype(np.int64), slots.astype(np.int64)


def _pieces(total: np.ndarray) -> pd.DataFrame:
    flat = total.astype(np.float32, copy=False).ravel()
    return pd.DataFrame({"piece": range(-(-len(flat) // PIECE)), "value": [zlib.compress(flat[i : i + PIECE], 1) for i in range(0, len(flat), PIECE)]})


def _add_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    piece, total = None, None
    for batch in batches:
        for number, value in zip(batch["piece"], batch["value"], strict=True):
            array = np.frombuffer(zlib.decompress(value), np.float32)
            if number == piece:
                total = total + array
            else:
                if piece is not None:
                    yield pd.DataFrame({"piece": [piece], "value": [zlib.compress(total, 1)]})
                piece, total = number, array.astype(float).astype(np.float32)
    if piece is not None:
        yield pd.DataFrame({"piece": [piece], "value": [zlib.compress(total, 1)]})


def _summed(rows: DataFrame, work: Callable[[Iterator[pd.DataFrame]], np.ndarray]) -> np.ndarray:
    """The sum over all workers of a flat array that ``work`` makes from each one's rows; empty if there are none."""

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield _pieces(work(batches))

    # One task a core: every task makes a whole array, however few rows it has.
    rows = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    parts = rows.mapInPandas(make, "piece int, value binary").repartition("piece").sortWithinPartitions("piece")
    whole = parts.mapInPandas(_add_pieces, "piece int, value binary").toPandas().sort_values("piece")
    return np.frombuffer(b"".join(map(zlib.decompress, whole["value"])), np.float32)


def _learn(weights: np.ndarray, outcomes: np.ndarray, odds: np.ndarray, bits: np.ndarray) -> None:
    """Move the gated weights towards what would have predicted the bits better, and note how predictions turned out."""
    gates = len(weights)
    mixed, known = mixed_odds(odds, weights)
    kind, known = _class_of(mixed, known).ravel(), known.ravel()
    wrong = bits.ravel().astype(np.float32) - np.tile(_CHANCE, gates).take(kind)
    both = np.bincount(kind + bits.ravel().astype(np.int64) * (gates * len(_CHANCE)), minlength=2 * gates * len(_CHANCE))
    outcomes += both.reshape(2, gates, CLASSES, FINE).sum(axis=3)
    odds = odds.reshape(len(odds), -1)
    few = np.flatnonzero(known < gates - 1)
    size, change = np.bincount(known[few], minlength=gates), np.zeros(weights.shape)
    for i, odd in enumerate(odds):
        change[:, i] = np.bincount(known[few], odd[few] * wrong[few], gates)
    size[-1], change[-1] = len(known) - len(few), odds @ wrong - change.sum(axis=0)
    weights += RATE * change / np.maximum(size, 1)[:, None]


def _averaged(found: np.ndarray, predictors: int) -> tuple[np.ndarray, np.ndarray]:
    """Mixing weights and chances from the workers' sums of weights times bits, bits, and outcomes."""
    gates, cut = predictors + 1, (predictors + 1) * predictors
    if not len(found) or not found[cut]:
        return _first_weights(predictors), _log_chances(np.zeros((2, gates, CLASSES)))
    return (found[:cut] / found[cut]).reshape(gates, -1), _log_chances(found[cut + 1 :].reshape(2, gates, CLASSES))


def _first_weights(predictors: int) -> np.ndarray:
    return np.full((predictors + 1, predictors), 1.5 / predictors, np.float32)


def _lists(batches: Iterator[pd.DataFrame]) -> Iterator[list[bytes]]:
    """The words of all batches, many at once."""
    words: list[bytes] = []
    for batch in batches:
        words += [w or b"" for w in batch["word"]]
        if len(words) >= WORDS_AT_ONCE:
            yield words
            words = []
    if words:
        yield words


def train(words: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Learn to spell from distinct words (binary column ``word``): log odds, mixing weights and chances."""
    shape = len(ORDERS), 1 << SLOT_BITS, 2

    def count(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        counts = np.zeros(shape, np.float32)
        for batch in _lists(batches):
            bits, slots, _ = word_bits(batch)
            for total, slot in zip(counts, slots, strict=True):
                np.add.at(total.reshape(-1), (slot * 2 + bits.astype(np.int32)).ravel(), np.float32(1))
        return counts

    counts = _summed(words, count)
    counts = counts.reshape(shape) if len(counts) else np.zeros(shape, np.float32)
    counts = np.ascontiguousarray(counts.transpose(0, 2, 1))
    shared = words.sparkSession.sparkContext.broadcast(counts)

    def mix(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        """Weights times the number of bits they were learned on, then that number and the outcomes."""
        weights, outcomes, seen = _first_weights(len(ORDERS)), np.zeros((2, len(ORDERS) + 1, CLASSES)), 0
        for batch in _lists(batches):
            bits, slots, _ = word_bits(batch)
            _learn(weights, outcomes, without_own(shared.value, slots, bits), bits)
            seen += bits.size
        return np.concatenate([weights.ravel() * seen, [seen], outcomes.ravel()])

    found = _summed(words, mix)
    shared.destroy()
    return log_odds(counts), *_averaged(found, len(ORDERS))


def _steps(counts: np.ndarray) -> np.ndarray:
    """Every context's log odds for a 1 in whole steps; 0 only if the context is unknown."""
    counts = counts.reshape(REACH + 1, -1, 2)
    out = np.zeros(counts.shape[:2], np.int8)
    for steps, count in zip(out, counts, strict=True):
        odds = np.rint(np.log((count[:, 1] + PRIOR) / (count[:, 0] + PRIOR)) / STEP)
        steps[:] = np.where((odds == 0) & (count[:, 0] > 0), 1, np.clip(odds, -127, 127))
    return out


def _text_odds(steps: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return np.stack([step.take(slot) for step, slot in zip(steps, slots, strict=True)]) * np.float32(STEP)


def train_on_text(blocks: DataFrame, codes: Broadcast) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Learn to predict the running text of the blocks' documents that aren't held out: log odds, weights and chances."""
    size = (REACH + 1) << TEXT_SLOT_BITS + 1

    def count(half: int, first: Broadcast | None) -> Callable[[Iterator[pd.DataFrame]], np.ndarray]:
        def work(batches: Iterator[pd.DataFrame]) -> np.ndarray:
            weights, outcomes, seen = _first_weights(REACH + 1), np.zeros((2, REACH + 2, CLASSES)), 0
            found = np.zeros(size + weights.size + 1 + outcomes.size, np.float32)
            counts = found[:size].reshape(REACH + 1, -1)
            for batch in batches:
                for held_out, *block in zip(batch["held_out"], batch["length"], batch["tokens"], batch["hashes"], strict=True):
                    chosen = ~held_out.astype(bool) & (np.arange(len(held_out)) % 2 == half)
                    for _, bit, slots in text_bits(codes.value, block, chosen):
                        if first:
                            _learn(weights, outcomes, _text_odds(first.value, slots), bit)
                            seen += len(bit)
                        for total, slot in zip(counts, slots, strict=True):
                            np.add.at(total, 2 * slot + bit, np.float32(1))
            found[size:] = np.concatenate([weights.ravel() * seen, [seen], outcomes.ravel()])
            return found

        return work

    # A block is large, so few of them may travel to a task at once.
    conf, limit = blocks.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    before = conf.get(limit)
    conf.set(limit, BATCH_BYTES)
    try:
        counts = _summed(blocks, count(0, None))[:size]
        if not len(counts):
            return np.zeros((REACH + 1, 1 << TEXT_SLOT_BITS), np.int8), *_averaged(counts, REACH + 1)
        first = blocks.sparkSession.sparkContext.broadcast(_steps(counts))
        found = _summed(blocks, count(1, first))
        first.destroy()
    finally:
        conf.set(limit, before)
    return _steps(counts + found[:size]), *_averaged(found[size:], REACH + 1)


def code_scores(codes: Codes, model: tuple[np.ndarray, np.ndarray, np.ndarray], block: tuple) -> np.ndarray:
    """Natural logarithm of the probability of each token's code, given the words before it."""
    steps, weights, chances = model
    out = [np.zeros(0)]
    for add_up, bit, slots in text_bits(codes, block):
        kind = _class_of(*mixed_odds(_text_odds(steps, slots), weights))
        out.append(add_up(_chosen_chances(chances, kind, bit)))
    return np.concatenate(out)


def text_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte`` for every row.

    Texts are lower-cased (A-Z) and cut into words, and every text ends with one
    more token.  The model learns from the rows that aren't held out.
    ``base_score`` is the base-10 log probability under smoothed word counts,
    ``score`` that of the model, also given as bits per byte of the words with one
    separator each.  A null text is one with no words.
    """
    small_batches(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    rows = docs.select("doc_id", text_or_empty().alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    schema = "block long, doc_id array<long>, held_out array<boolean>, length array<long>, tokens binary, hashes binary, words array<binary>, counts array<long>"
    encoded = stored(rows.mapInPandas(_encoded, schema), "encoded")
    entries = encoded.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("number", "entry"))
    places = F.collect_list(F.struct("block", "number"))
    vocabulary = entries.groupBy(F.col("entry.words").alias("word")).agg(F.sum("entry.counts").alias("count"), places.alias("places"))
    vocabulary = stored(vocabulary, "vocabulary")
    tokens, distinct, once = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.expr("count_if(count > 0)"), F.expr("count_if(count = 1)")).first()

    seen = vocabulary.where("count > 0").select("word", "count", F.xxhash64("word").alias("hash"))
    frequent = seen.orderBy(F.desc("count"), "word").limit(FREQUENT).select("hash", "count").toPandas()
    known = frequent["hash"].to_numpy(np.int64).view(np.uint64), frequent["count"].to_numpy(np.int64)
    codes = context.broadcast(Codes.of(*known, tokens - int(known[1].sum())))
    text_model = context.broadcast(train_on_text(encoded.select("held_out", "length", "tokens", "hashes"), codes))
    spelling = context.broadcast(train(seen.select("word")))

    # How often the words without a code of their own occur, by the bits of their hash.
    totals = np.zeros(1 << HASH_BITS)
    sums = seen.groupBy(F.shiftrightunsigned("hash", 64 - HASH_BITS).alias("code")).agg(F.sum("count").alias("count")).toPandas()
    totals[sums["code"].to_numpy(np.int64)] = sums["count"]
    np.subtract.at(totals, _hash_code(known[0]), known[1])
    # The share of these words' text that those seen once take is what unseen words can expect.
    unseen = min(max(once, 1) / max(totals.sum(), 1), 0.5)
    totals = context.broadcast(totals)

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word's probability among all words with its code."""
        for batch in batches:
            words = batch["word"].to_pylist()
            count, hashes = batch["count"].to_numpy(), batch["hash"].to_numpy().view(np.uint64)
            total = totals.value[_hash_code(hashes)]
            chance = (1 - unseen) * count / np.maximum(total, 1)
            new = np.flatnonzero(count == 0)
            if len(new):
                spelled = word_scores([words[i] for i in new], *spelling.value) + HASH_BITS * np.log(2)
                chance[new] = np.where(total[new] > 0, unseen, 1) * np.exp(np.minimum(spelled, 0))
            chance[codes.value.leaves(hashes) < len(codes.value.hashes)] = 1
            length = pa.array([len(w) + 1 for w in words], pa.int32())
            columns = [batch["places"], batch["count"], pa.array(np.maximum(chance, 1e-300)), length]
            yield pa.RecordBatch.from_arrays(columns, ["places", "count", "rest", "length"])

    counted = vocabulary.withColumn("hash", F.xxhash64("word"))
    counted = counted.mapInArrow(rest, "places array<struct<block long, number int>>, count long, rest double, length int")
    counted = counted.select(F.inline("places"), "count", "rest", "length")

    def add_up(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        words = words.sort_values("number")
        count, rest, size = (words[c].to_numpy() for c in ("count", "rest", "length"))
        base = np.log10((count + 1) / (tokens + distinct + 1))
        found = []
        for doc_ids, held_out, *block in zip(*(texts[c] for c in ("doc_id", "held_out", "length", "tokens", "hashes")), strict=True):
            number = np.frombuffer(block[1], np.uint32)
            chance = np.maximum(np.exp(code_scores(codes.value, text_model.value, block)) * rest[number], 1e-300)
            ends = np.cumsum(block[0])
            for doc_id, held, start, end in zip(doc_ids, held_out, ends - block[0], ends, strict=True):
                t = number[start:end]
                score = adapted_score(t, chance[start:end])
                bits = -score * np.log2(10) / size[t].sum()
                found.append((doc_id, held, len(t), int((count[t] > 0).sum()), tokens, base[t].sum(), score, bits))
        return pd.DataFrame(found, columns=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"])

    result = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    texts = encoded.select("block", "doc_id", "held_out", "length", "tokens", "hashes")
    return texts.groupBy("block").cogroup(counted.groupBy("block")).applyInPandas(add_up, result)


def score_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The score of every document, with six sevenths of the ids to learn from."""
    return text_scores(table(spark, folder, "documents"), in_fold("doc_id", 7, 2))
