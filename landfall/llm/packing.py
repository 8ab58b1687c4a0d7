"""Packing tokenised documents into sequences of a fixed length by harmonic classes.

The rest of a document that is shorter than a sequence belongs to class ``k``
if ``k`` such rests fit a sequence but ``k + 1`` need not: its length is above
``1 / (k + 1)`` and at most ``1 / k`` of the capacity.  A bin of class ``k``
takes exactly ``k`` rests, so packing needs no search and every worker packs
its own documents alone.  The gap that a full bin leaves is closed with tokens
cut from the documents that follow, so sequences hold no padding.  What is left
in open bins at the end is chained into full sequences, and the last tokens go
into sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm.common import small_batches, table, text_or_empty
from landfall.session import send_with_tasks

send_with_tasks(__name__)

CAPACITY = 4096
END_OF_DOCUMENT = 2
VOCABULARY = "word_bpe_49k.json"
# The class of the shortest rests; its bins take this many.
MOST_IN_BIN = 64
# Words whose ids are kept for the next documents, and the longest such word.
KNOWN_WORDS = 1 << 20
KNOWN_LENGTH = 64

# Byte-level vocabularies write each byte as a character: visible Latin-1
# characters stand for themselves, the other bytes follow from code point 256.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
# Below this character, letters are composed and their lower case is one letter.
LETTERS_END = "\u0130"

_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordIds(dict):
    """Token ids of words as little-endian 32-bit bytes, computed on first use.

    The tokenizer splits at white space before anything else, so a text's ids
    are those of its words in turn, and repeated words are encoded once.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def __missing__(self, word: bytes) -> bytes:
        # A piece of letters alone has nothing to normalise but its case, and goes straight to the model.
        if word.isalpha():
            return self._known(word, self.tokenizer.model.tokenize(word.decode().lower()))
        if word[-1:] in b".," and word[-2:-1].isalpha():
            # Punctuation after a letter is a token of its own.
            return self[word[:-1]] + self[word[-1:]]
        text = word.decode()
        if text.isalpha() and max(text) < LETTERS_END:
            return self._known(word, self.tokenizer.model.tokenize(text.lower().encode().decode("latin-1").translate(BYTE_CHARACTERS)))
        return self._known(word, None)

    def _known(self, word: bytes, tokens: list | None) -> bytes:
        found = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids if tokens is None else [t.id for t in tokens]
        ids = array("I", found).tobytes()
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def text_ids(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, text.encode().split())), "<u4")


class Packer:
    """Packs the documents of one worker; every piece is given out once its place is final."""

    def __init__(self, first_sequence: int, capacity: int = CAPACITY) -> None:
        self.capacity = capacity
        self.next_sequence = first_sequence
        self.bins: dict[int, list] = {}  # class -> rests that wait for their bin to fill
        self.gaps: deque[list[int]] = deque()  # [sequence, offset] of full bins that are not filled up
        self.pieces: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        start = 0
        while self.gaps and start < len(ids):
            sequence, offset = self.gaps[0]
            length = min(self.capacity - offset, len(ids) - start)
            self._place(doc_id, ids, start, length, sequence, offset)
            start += length
            if offset + length == self.capacity:
                self.gaps.popleft()
            else:
                self.gaps[0][1] += length
        while len(ids) - start >= self.capacity:
            self._place(doc_id, ids, start, self.capacity, self._new_sequence(), 0)
            start += self.capacity
        if start < len(ids):
            k = min(self.capacity // (len(ids) - start), MOST_IN_BIN)
            waiting = self.bins.setdefault(k, [])
            waiting.append((doc_id, ids, start))
            if len(waiting) == k:
                sequence, offset = self._new_sequence(), 0
                for doc, its, at in self.bins.pop(k):
                    self._place(doc, its, at, len(its) - at, sequence, offset)
                    offset += len(its) - at
                if offset < self.capacity:
                    self.gaps.append([sequence, offset])

    def finish(self) -> None:
        """Chain what waits in open bins: first into gaps, then into new sequences.

        Only if nothing is left for the last gap does a sequence need padding.
        """
        rests = [rest for k in sorted(self.bins) for rest in self.bins[k]]
        self.bins = {}
        left = sum(len(ids) - at for _, ids, at in rests)
        free = deque((sequence, offset, self.capacity) for sequence, offset in self.gaps)
        self.gaps.clear()
        left -= sum(end - offset for _, offset, end in free)
        while left > 0:
            size = min(self.capacity, 1 << left.bit_length() - 1)
            free.append((self._new_sequence(), 0, size))
            left -= size
        for doc_id, ids, start in rests:
            while start < len(ids):
                sequence, offset, end = free.popleft()
                length = min(end - offset, len(ids) - start)
                self._place(doc_id, ids, start, length, sequence, offset)
                start += length
                if offset + length < end:
                    free.appendleft((sequence, offset + length, end))

    def _new_sequence(self) -> int:
        self.next_sequence += 1
        return self.next_sequence - 1

    def _place(self, doc_id: int, ids: np.ndarray, start: int, length: int, sequence: int, offset: int) -> None:
        self.pieces.append((doc_id, start, ids[start : start + length], sequence, offset, len(ids)))

    def taken(self) -> list[tuple]:
        pieces, self.pieces = self.pieces, []
        return pieces


def _frame(pieces: list[tuple], with_ids: bool) -> pd.DataFrame:
    frame = pd.DataFrame(
        {
            "doc_id": [p[0] for p in pieces],
            "start": [p[1] for p in pieces],
            "length": [len(p[2]) for p in pieces],
            "ids_crc32": [zlib.crc32(p[2].tobytes()) for p in pieces],
            "doc_tokens": [p[5] for p in pieces],
            "sequence_id": [p[3] for p in pieces],
            "offset": [p[4] for p in pieces],
        }
    )
    return frame.assign(ids=[p[2].astype(np.int32) for p in pieces]) if with_ids else frame


def packed(docs: DataFrame, tokenizer_file: str, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: where it starts, and its sequence and offset there.

    ``doc_tokens`` counts the document's ids with the end id; ``ids_crc32`` is
    the checksum of the piece's ids as little-endian 32-bit numbers, and
    ``ids`` holds the ids themselves.  A null or empty text is one end id.
    Rows that share an id are packed one by one.
    """
    small_batches(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds(vocabulary.value)
        packer = Packer(TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                packer.add(doc_id, np.append(words.text_ids(text), np.uint32(END_OF_DOCUMENT)))
            if packer.pieces:
                yield _frame(packer.taken(), with_ids)
        packer.finish()
        if packer.pieces:
            yield _frame(packer.taken(), with_ids)

    return docs.select("doc_id", text_or_empty().alias("text")).mapInPandas(pack, _SCHEMA + ", ids array<int>" * with_ids)


def default_tokenizer() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of all documents in sequences of 4096 tokens."""
    return packed(table(spark, folder, "documents"), default_tokenizer(), with_ids=False)
