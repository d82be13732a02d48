"""Secrets in text: fixed rules, and random-looking strings told by character Markov models.

Three rules find assigned secrets, access keys and long hexadecimal runs. Beyond them, every
other long run of key characters is judged by two first-order Markov models over characters,
one of random strings and one of ordinary identifiers: a run counts as a secret if its mean
log-likelihood ratio per character favours randomness clearly.

Both models learn from fixed labelled samples (``key_samples``), never from the corpus: whether a
run is a secret depends on the run alone, in a table of any size. The ordinary sample holds names
with digits, such as versions, dates and counters.

Defined cases: a null text is empty; offsets count code points, ends are exclusive; runs that
overlap a rule's find are never added; repeated rows are scanned each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import cache
from math import log
from string import ascii_letters, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from placegraph.llm.key_samples import ordinary_identifiers, random_keys

#: Kinds of finds in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
LEAST_ASSIGNED = 12
ALPHABET = ascii_letters + digits + "+/_=-"
#: Share of each character's transitions that is spread evenly over the alphabet.
SMOOTHING = 0.03
SPANS = "array<struct<kind:int,start:long,end:long>>"
SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what the fixed rules find, kinds as positions in ``KINDS``."""
    assigned = [(0, *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= LEAST_ASSIGNED]
    return assigned + [(1, *m.span()) for m in ACCESS.finditer(text)] + [(2, *m.span()) for m in HEX.finditer(text)]


def other_runs(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, str]]:
    """(start, characters) of long runs of key characters that no rule touches."""
    return [(m.start(), m.group()) for m in RUN.finditer(text)
            if all(m.end() <= start or end <= m.start() for _, start, end in spans)]


def transition_shares(runs: Iterable[str]) -> dict[str, float]:
    """Probability of each pair of neighbouring characters given the first, smoothed by shares."""
    counts = Counter()
    for run in runs:
        counts.update(map("".join, zip(run, run[1:])))
    even, shares = 1 / len(ALPHABET), {}
    for first in ALPHABET:
        total = sum(counts[first + second] for second in ALPHABET)
        for second in ALPHABET:
            share = counts[first + second] / total if total else even
            shares[first + second] = (1 - SMOOTHING) * share + SMOOTHING * even
    return shares


@cache
def log_ratios() -> dict[str, float]:
    """Log-likelihood ratio of each transition: positive where random strings have it more often."""
    random, ordinary = transition_shares(random_keys()), transition_shares(ordinary_identifiers())
    return {pair: log(random[pair] / ordinary[pair]) for pair in random}


def looks_random(run: str, ratios: dict[str, float], least_ratio: float) -> bool:
    """Whether the mean ratio over the transitions of a run exceeds ``least_ratio``."""
    return sum(ratios[run[i:i + 2]] for i in range(len(run) - 1)) > least_ratio * (len(run) - 1)


def _spans(text: Column, ratios: dict[str, float], least_ratio: float) -> Column:
    """All finds of a text, from one pass over it."""
    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        spans = []
        for value in texts:
            value = value.as_py() or ""
            found = rule_spans(value)
            found += [(3, start, start + len(run)) for start, run in other_runs(value, found) if looks_random(run, ratios, least_ratio)]
            spans.append([dict(zip(("kind", "start", "end"), s)) for s in sorted(found, key=lambda s: (s[1], s[0], s[2]))])
        return pa.array(spans, pa.list_(SPAN))

    return scan(text)


def find_secrets(docs: DataFrame, least_ratio: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans), one row per document: all finds as (kind, start, end), in order.

    ``kind`` is a position in ``KINDS``.
    """
    return docs.select(F.col(id_col).alias("doc_id"), _spans(F.col(text_col), log_ratios(), least_ratio).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
