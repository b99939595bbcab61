"""Encode documents with a public word-level BPE tokenizer and store the ids as binary records.

The tokenizer drops white space and never joins characters across it, so a
text's ids are the ids of its words in turn. Each worker remembers the words it
has encoded; the library only sees new ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_location
from . import records
from .common import documents, empty_if_null

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
# Words a worker remembers; when there are more it starts anew.
REMEMBERED_WORDS = 1_000_000
# New words that make one text for the library.
WORDS_A_TEXT = 256
END_MARKS = ".,;:!?*&$"


def lower(text: str) -> str:
    """Lower-case ASCII as the tokenizer does; it looks for its special tokens, such as <|endoftext|>, before that."""
    return text.lower() if text.isascii() and "<|" not in text else text


class WordEncoder:
    """Ids of texts as little-endian bytes, ``width`` bytes an id."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.library = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        self.known = {"": b""}
        # Lower-case letters are never changed or split, so many such words can make one text without those steps.
        self.of_letters = Tokenizer.from_file(path)
        self.of_letters.normalizer = None
        self.of_letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        size = self.library.get_vocab_size()
        self.ends_word = np.array([self.library.id_to_token(k).endswith(self.library.model.end_of_word_suffix) for k in range(size)])

    def learn(self, words: set[str]) -> None:
        """Encode new words. Marks that end a word after a letter are tokens of their own, and case does not matter."""
        parts = {}
        for word in words:
            stem = word.rstrip(END_MARKS)
            if not (stem[-1:].isascii() and stem[-1:].isalpha()):
                stem = word
            parts[word] = lower(stem), word[len(stem):]
        new = set().union(*parts.values()).difference(self.known)
        letters = [w for w in new if w.isalpha() and w == w.lower() and is_normalized("NFC", w)]
        for start in range(0, len(letters), WORDS_A_TEXT):
            part = letters[start:start + WORDS_A_TEXT]
            (found,) = self.of_letters.encode_batch_fast([" ".join(part)], add_special_tokens=False)
            ids = np.array(found.ids, self.kind)
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize).tolist()
            self.known.update(zip(part, map(ids.tobytes().__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))
        others = list(new.difference(letters))
        for word, found in zip(others, self.library.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, self.kind).tobytes()
        for word, (stem, marks) in parts.items():
            self.known[word] = self.known[stem] + self.known[marks]

    def encode(self, text: str) -> bytes:
        words = lower(text).replace("\n", " ").split(" ")
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        found = list(map(self.known.get, words))
        if None in found:
            self.learn({w for w, ids in zip(words, found, strict=True) if ids is None})
            found = [self.known[w] if ids is None else ids for w, ids in zip(words, found, strict=True)]
        return b"".join(found)


@cache
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                 key: str = "doc_id", text: str = "text") -> int:
    """Write the ids of every text and ``end_id`` to ``folder`` by ascending key; return the bytes an id takes.

    Null texts count as empty. Rows with a null key come first.
    """
    width = encoder(tokenizer).kind.itemsize

    def encode(texts: pa.Array) -> Iterator[bytes]:
        words = encoder(tokenizer)
        end = np.array([end_id], words.kind).tobytes()
        for x in texts:
            yield words.encode(x.as_py()) + end

    records.write(docs.select(F.col(key).alias("key"), empty_if_null(text).alias("text")), folder, encode, width)
    return width


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                    folder: str | None = None) -> DataFrame:
    """Write the token ids of all documents as binary records and report what the files hold.

    ``tokenizer`` defaults to the word-level vocabulary in the folder that
    TOKENIZER_DIR names.
    """
    folder = folder or fresh_location(spark, "token-records")
    width = write_tokens(documents(spark, tables_dir), folder,
                         tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return records.read(spark, folder, width).select(
        F.col("key").alias("doc_id"), "start", F.floor(F.length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
