"""Column expressions over RDF terms: literal unescaping, ids in IRIs, numbers, points."""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

# A lexical form is split left to right into surrogate pairs of \uXXXX escapes (decoded
# together), single \uXXXX and \UXXXXXXXX escapes, single-character escapes and plain
# text. No repeated groups, so long literals cannot exhaust the regex engine's stack.
_ESCAPE_TOKENS = (r"\\u[dD][89abAB][0-9A-Fa-f]{2}\\u[dD][c-fC-F][0-9A-Fa-f]{2}"
                  r"|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\.|[^\\]+")
# single-character escapes of N-Triples string literals and what they stand for
_SIMPLE_ESCAPES = {"\\t": "\t", "\\n": "\n", "\\r": "\r", '\\"': '"', "\\\\": "\\"}


# escapes of single surrogates and of values beyond Unicode stand for no character
_NO_CHARACTER = r"^\\u[dD][89a-fA-F]..$|^\\U(?!000[1-9a-fA-F]|0010|0000(?![dD][89a-fA-F]))"


def _decode_token(t: Column) -> Column:
    """The text an escape stands for; one that stands for no character stays as written."""
    expr = F.when(t.rlike(_NO_CHARACTER), t)
    expr = expr.when(t.startswith("\\u"),
                  F.decode(F.unhex(F.regexp_replace(t, r"\\u", "")), "UTF-16BE"))
    expr = expr.when(t.startswith("\\U") & (F.length(t) == 10),
                     F.decode(F.unhex(F.substring(t, 3, 8)), "UTF-32"))
    for esc, ch in _SIMPLE_ESCAPES.items():
        expr = expr.when(t == esc, F.lit(ch))
    return expr.otherwise(t)


def unescape_literal(lex: Column) -> Column:
    """Decode the escapes of an N-Triples lexical form; text without a backslash is returned as is."""
    tokens = F.regexp_extract_all(lex, F.lit(_ESCAPE_TOKENS), 0)
    decoded = F.array_join(F.transform(tokens, _decode_token), "")
    return F.when(F.instr(lex, "\\") > 0, decoded).otherwise(lex)


def escape_literal(text: Column) -> Column:
    """Escape a string for an N-Triples literal: backslash, quote, newline, CR."""
    out = F.regexp_replace(text, r"\\", r"\\\\")
    out = F.regexp_replace(out, '"', '\\\\"')
    out = F.regexp_replace(out, "\n", "\\\\n")
    return F.regexp_replace(out, "\r", "\\\\r")


def id_after(iri: Column, prefix: str, suffix: str | None = "") -> Column:
    """Integer id following ``prefix`` in an IRI.

    ``suffix=""`` requires nothing after the digits, a string requires exactly that suffix,
    ``None`` accepts any ``/...`` tail (a sub-entity of the POI).
    """
    tail = "(?:/.*)?" if suffix is None else re.escape(suffix)
    pattern = "^" + re.escape(prefix) + "([0-9]+)" + tail + "$"
    digits = F.regexp_extract(iri, pattern, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


# numeric test of literal values: one of 0-9 . + - and no letter of any script
def is_numeric_form(lex: Column) -> Column:
    return lex.rlike("[0-9.+-]") & ~lex.rlike(r"\p{L}")


def to_double(lex: Column) -> Column:
    """Lexical form read as a double after trimming white space; null when unreadable."""
    return F.regexp_replace(lex, r"^\s+|\s+$", "").try_cast("double")


_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
# optional CRS IRI, POINT (any case), optional blanks, '(' lon blanks lat ')'
WKT_POINT = r"^\s*(?:<[^>]*>\s*)?(?i:POINT)\s*\(\s*(" + _NUM + r")\s+(" + _NUM + r")\s*\)\s*$"


def wkt_lon(lex: Column) -> Column:
    v = F.regexp_extract(lex, WKT_POINT, 1)
    return F.when(v != "", v.try_cast("double"))


def wkt_lat(lex: Column) -> Column:
    v = F.regexp_extract(lex, WKT_POINT, 2)
    return F.when(v != "", v.try_cast("double"))


def jaccard(a: Column, b: Column) -> Column:
    """|a ∩ b| / |a ∪ b| of two arrays read as sets; 0.0 when both are empty."""
    inter = F.size(F.array_intersect(a, b)).cast("double")
    union = F.size(F.array_union(a, b)).cast("double")
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))
