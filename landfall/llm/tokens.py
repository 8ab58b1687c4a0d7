"""Counting the tokens of texts without encoding the same words again and again.

A text is cut at single spaces.  A byte-level tokenizer never joins anything
across such a space, so every piece has a token count of its own.  Counts are
looked up in two tiers.  The first is a table that goes to every task: the words
that the vocabulary holds as a whole, which are the frequent ones, as it was
built by frequency.  What it lacks is encoded once per worker and kept there.
Texts never leave their task, and nothing is shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm.common import small_batches, table, text_or_empty
from landfall.session import send_with_tasks

send_with_tasks(__name__)

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 512
# Pieces a worker keeps, and the longest of them.
KNOWN_PIECES = 1 << 20
KNOWN_LENGTH = 64

# Marks of one byte, each a token of its own behind a letter.
_MARKS = tuple(".,;:!?)")
# Byte-level vocabularies write each byte as a character: visible Latin-1
# characters stand for themselves, the other bytes follow from code point 256.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
# Below this character, every version of Unicode has the same letters.
LETTERS_END = "\u0220"

# All white space of Unicode and the separators that some libraries add to it.
_SPACE = r"\t-\r\x1c-\x20\x85\xa0  -     　"
# White space in a row is taken together, so a space with more beside it is no place to cut.
_RUN = re.compile(rf"[{_SPACE}] (?:[{_SPACE}]|\Z)|  ")
_CUT = re.compile(rf"(?<![{_SPACE}]) (?![{_SPACE}]|\Z)")


def pieces(text: str) -> list[str]:
    """The text in parts that can be encoded one by one; all but the first begin with a space."""
    first, *rest = _CUT.split(text) if _RUN.search(text) else text.split(" ")
    return [first, *[" " + x for x in rest]]


def frequent_words(tokenizer: Tokenizer) -> dict[str, int]:
    """Token counts of the words, with the space before them, that the vocabulary holds as a whole."""
    words = [w for w in (tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size())) if w[:1] == " " and w[1:].isalpha()]
    return dict(zip(words, (len(e) for e in tokenizer.encode_batch(words, add_special_tokens=False)), strict=True))


class PieceCounts(dict):
    """Token counts of pieces: those given at first, others as they are asked for."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]) -> None:
        super().__init__(frequent)
        self.tokenizer = tokenizer
        self.frequent = frequent

    def __missing__(self, piece: str) -> int:
        word = piece.removeprefix(" ")
        if piece[-1:] in _MARKS and piece[-2:-1].isalpha():
            # Punctuation after a letter is a token of its own.
            count = self[piece[:-1]] + 1
        elif word.isalpha() and max(word) < LETTERS_END:
            # Letters alone are one pre-token, which goes straight to the model.
            count = len(self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)))
        else:
            count = len(self.tokenizer.encode(piece, add_special_tokens=False))
        if len(piece) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_PIECES:
                self.clear()
                self.update(self.frequent)
            self[piece] = count
        return count


class TokenCounter:
    """Counts tokens as the tokenizer gives them: no template, truncation or padding."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int]) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = PieceCounts(self.tokenizer, frequent)
        # A special string ends the text before it, wherever it stands.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def count(self, text: str) -> int:
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        return sum(map(self.known.__getitem__, pieces(text)))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_count(spark: SparkSession, tokenizer_file: str, text: Column) -> Column:
    """The number of tokens of a text (not null) under a byte-level vocabulary file."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    if (json.loads(content).get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError(f"{tokenizer_file} is no byte-level vocabulary")
    shared = spark.sparkContext.broadcast((content, frequent_words(Tokenizer.from_str(content))))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps all cores busy
        counter = TokenCounter(*shared.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row; a null text counts as empty and has no tokens.

    Whole texts are counted, special strings in them as the tokenizer does by
    default.  Rows that share an id are counted one by one.
    """
    small_batches(docs.sparkSession)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    n = token_count(docs.sparkSession, tokenizer_file, F.col("text"))
    counted = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), n.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The token count of every document, and whether it is above 512."""
    return token_counts(table(spark, folder, "documents"), default_tokenizer())
