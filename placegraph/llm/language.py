"""Language identification with unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. The
probability of a word is the sum over all ways to cut it into pieces of the product of their
probabilities; a forward pass over the word's characters computes it. A text's score is the
product over its words, and the answer is the language that explains the text best.

Pieces are learned from a bounded sample of labelled documents: the vocabulary's tokenizer
cuts each word once, pieces are counted per language in Spark, and at most one count per
language and piece reaches the driver.

Defined cases: a null text, or one without a letter, is ``und`` with score 0; documents
without a label are never learned from; ties go to the language first in order; without any
labelled document every text is ``und``.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from placegraph.llm.words import in_groups

VOCABULARY_FILE = "piece_bpe_32k.model"
UNDETERMINED = "und"
WORD_START = "▁"
#: Runs of letters; longer ones are scored in blocks, which keeps their probabilities above zero.
LETTERS = re.compile(r"[^\W\d_]{1,24}")
SMOOTHING = 0.05
UNKNOWN = 1e-7
SAMPLE_DOCUMENTS = 20_000


@dataclass
class LanguageModel:
    """``pieces`` gives a piece's row in ``probabilities``, which has a column per language.

    Row 0 is for character runs that are no piece, row 1 for single unknown characters.
    """

    languages: list[str]
    pieces: dict[str, int]
    probabilities: np.ndarray

    @property
    def name(self) -> str:
        """Tells models apart between tasks of one worker."""
        return sha256(repr((self.languages, sorted(self.pieces))).encode() + self.probabilities.tobytes()).hexdigest()

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language, by the forward algorithm.

        Words of equal length advance together, one character at a time.
        """
        scores = np.empty((len(words), len(self.languages)))
        by_length = defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        longest = max(map(len, self.pieces), default=1)
        for length, members in by_length.items():
            marked = [WORD_START + words[i] for i in members]
            ways = np.zeros((length + 2, len(members), len(self.languages)))
            ways[0] = 1
            for end in range(1, length + 2):
                for size in range(1, min(end, longest) + 1):
                    rows = [self.pieces.get(w[end - size:end], int(size == 1)) for w in marked]
                    ways[end] += ways[end - size] * self.probabilities[rows]
            scores[members] = np.log(ways[-1])
        return scores


def train(docs: DataFrame, most_documents: int = SAMPLE_DOCUMENTS, vocabulary: str | None = None,
          text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Learn piece probabilities from labelled documents.

    Of more than ``most_documents`` labelled ones about that many are used, chosen by a hash
    of the id, so the sample is the same in every run.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    share = min(1.0, most_documents / max(labelled.count(), 1))
    picked = labelled.where(F.pmod(F.xxhash64(id_col, F.lit(7)), F.lit(1 << 20)) < int(share * (1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = _cutter(vocabulary)
        for batch in batches:
            words = defaultdict(Counter)
            for lang, text in zip(batch["lang"], batch["text"]):
                words[lang.as_py()].update(LETTERS.findall(text.as_py().lower()))
            for lang, uses in words.items():
                pieces = Counter()
                for cut, n in zip(cutter.encode(list(uses), out_type=str, num_threads=1), uses.values()):
                    for piece in cut:
                        pieces[piece] += n
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(pieces), "piece": list(pieces), "uses": list(pieces.values())},
                                                 pa.schema([("lang", pa.string()), ("piece", pa.string()), ("uses", pa.int64())]))

    counts = (picked.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
              .mapInArrow(count, "lang string, piece string, uses long")
              .groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).collect())
    languages = sorted({r["lang"] for r in counts})
    cutter = _cutter(vocabulary)
    known = {cutter.id_to_piece(i) for i in range(cutter.get_piece_size()) if not cutter.is_control(i) and not cutter.is_byte(i)}
    names = sorted({r["piece"] for r in counts} & known)
    pieces = {name: i + 2 for i, name in enumerate(names)}
    uses = np.full((len(names) + 2, len(languages)), SMOOTHING)
    for r in counts:
        if r["piece"] in pieces:
            uses[pieces[r["piece"]], languages.index(r["lang"])] += r["uses"]
    probabilities = uses / uses.sum(axis=0) if languages else uses
    probabilities[0], probabilities[1] = 0, UNKNOWN
    return LanguageModel(languages, pieces, probabilities)


def _cutter(vocabulary: str | None):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


class TextScorer:
    """Scores texts and keeps the scores of words it has seen, up to ``most`` of them."""

    def __init__(self, model: LanguageModel, most: int = 400_000):
        self.model, self.most = model, most
        self.rows: dict[str, int] = {}
        self.scores = np.empty((0, len(model.languages)))

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        found = [LETTERS.findall(t.lower()) for t in texts]
        missing = list(set().union(*found).difference(self.rows))
        if len(self.rows) + len(missing) > self.most:
            self.rows, self.scores = {}, self.scores[:0]
            missing = list(set().union(*found))
        if missing:
            self.rows.update(zip(missing, range(len(self.rows), len(self.rows) + len(missing))))
            self.scores = np.concatenate([self.scores, self.model.word_scores(missing)])
        return [self._best(words) for words in found]

    def _best(self, words: list[str]) -> tuple[str, float]:
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        total = self.scores[list(map(self.rows.__getitem__, words))].sum(axis=0)
        shares = np.exp(total - total.max())
        best = int(shares.argmax())
        return self.model.languages[best], float(shares[best] / shares.sum())


_scorers: dict[str, TextScorer] = {}


def _scorer(name: str, model: LanguageModel) -> TextScorer:
    """The worker's scorer for a model, so that later tasks find the words of earlier ones."""
    if name not in _scorers:
        _scorers.clear()
        _scorers[name] = TextScorer(model)
    return _scorers[name]


def language_of(model: LanguageModel, text: Column) -> Column:
    """A struct column (lang, score) with the predicted language of a text column."""
    name = model.name

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        scorer = _scorer(name, model)
        found = [p for group in in_groups(t.as_py() or "" for t in texts) for p in scorer.predict(group)]
        return pa.StructArray.from_arrays([pa.array([p[0] for p in found], pa.string()), pa.array([p[1] for p in found], pa.float64())],
                                          names=["lang", "score"])

    return predict(text)
