"""Exact token counts of whole texts, also of documents too large to encode at once.

A huge document is encoded in overlapping chunks with character offsets. The tokenizer reads
a text from left to right and starts afresh at each word boundary, looking back at nothing.
So if two overlapping chunks both begin a word at the same character, their tokens agree
from there on, and the left chunk's tokens up to that point can be spliced to the right
chunk's tokens after it. Where the overlap holds no such boundary it is doubled, back to the
left chunk's own start if need be.

Ordinary documents are a single chunk. By the same rule a blank between two characters that
are not white space always begins a word, so their words are encoded apart and remembered.

Defined cases: null and empty texts have no tokens; names of special tokens inside a text
are treated as the tokenizer does by default.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from placegraph.llm.words import WordCache

DEFAULT_FILE = "byte_bpe_50k.json"
#: The overlap must hold the longest special token, so that no chunk pair cuts the same one.
LEAST_OVERLAP = 64


def tokenizer_path(name: str, path: str | None = None) -> str:
    """``path``, or the named file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer in a file, once per worker, without threads or truncation of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TokenCounter:
    """Counts tokens of texts with a byte-level tokenizer."""

    words = re.compile(r" ?[^ ]+")
    blank_beside_space = re.compile(r"\s | (?:\s|\Z)")

    def __init__(self, path: str, chunk: int = 1 << 16, overlap: int = 256):
        self.tokenizer = load_tokenizer(path)
        self.chunk, self.overlap = chunk, max(overlap, LEAST_OVERLAP)
        self.cache = WordCache(self._encode_apart)

    def _encode_apart(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, text: str) -> int:
        if len(text) > self.chunk:
            return self.count_spliced(text)
        if self.blank_beside_space.search(text):
            return self._encode_apart([text])[0]
        return sum(self.cache.results(self.words.findall(text)))

    def _word_starts(self, text: str, begin: int, end: int) -> tuple[dict[int, int], int]:
        """Tokens before each word start of text[begin:end], by character of the text, and all tokens."""
        encoded = self.tokenizer.encode(text[begin:end], add_special_tokens=False)
        starts, word = {begin: 0}, None
        for i, (of_word, (first, _)) in enumerate(zip(encoded.word_ids, encoded.offsets)):
            if of_word != word or of_word is None:
                starts.setdefault(begin + first, i)
                word = of_word
        return starts, len(encoded)

    def count_spliced(self, text: str) -> int:
        """Tokens of a text of any length, encoded in overlapping chunks."""
        begin, end, total, counted = 0, min(self.chunk, len(text)), 0, 0
        left, tokens = self._word_starts(text, begin, end)
        while end < len(text):
            overlap, next_end = self.overlap, min(end + self.chunk, len(text))
            while True:
                next_begin = max(end - overlap, begin)
                right, next_tokens = self._word_starts(text, next_begin, next_end)
                common = [at for at in right if at in left and left[at] >= counted]
                if common:
                    break
                overlap *= 2
            splice = min(common)
            total += left[splice] - counted
            begin, end, left, tokens, counted = next_begin, next_end, right, next_tokens, right[splice]
        return total + tokens - counted


@lru_cache(maxsize=2)
def _counter(path: str, chunk: int, overlap: int) -> TokenCounter:
    return TokenCounter(path, chunk, overlap)


def count_tokens(docs: DataFrame, limit: int = 1024, path: str | None = None, chunk: int = 1 << 16,
                 overlap: int = 256, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit), one row per document."""
    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        counter = _counter(tokenizer_path(DEFAULT_FILE, path), chunk, overlap)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
