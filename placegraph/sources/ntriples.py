"""N-Triples lines parsed as Spark columns.

A line table has ``line_id`` and ``line`` columns (plus anything else, such as
``source_file``). Parsing is a projection over the line column, so it runs where the
lines are read, with no shuffle, and a filter on the predicate can be checked on the raw
text before the full pattern runs.

Triple rows have the columns of :data:`TRIPLE_COLUMNS`: subject and predicate as IRI text
without angle brackets (or ``_:label``), object as IRI text, label or decoded lexical
form, ``object_kind`` one of ``uri``/``bnode``/``literal``, ``datatype`` IRI or null and
``lang`` as written or null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from placegraph.functions.terms import unescape_literal

TRIPLE_COLUMNS = ["line_id", "subject", "predicate", "object", "object_kind", "datatype", "lang"]

_IRI = r"<[^>]*>"
_BNODE = r"_:[^\s]+"
# Escapes are masked before matching, so the first quote after the opening one ends a literal.
_LITERAL = r'"[^"]*"(?:\^\^<[^>]*>|@[A-Za-z0-9-]+)?'
# subject, predicate and object term with the blanks between them, then '.', then an
# optional comment
TRIPLE_PATTERN = (
    r"(?s)^(" + _IRI + "|" + _BNODE + r")([ \t]+)(" + _IRI + r")([ \t]+)("
    + _IRI + "|" + _BNODE + "|" + _LITERAL + r")[ \t]*\.(?:[ \t]*#.*)?\z"
)


def _iri_text(term: Column) -> Column:
    return F.when(term.startswith("<"), F.substring(term, F.lit(2), F.length(term) - 2)) \
        .otherwise(term)


# Separator of the parsed parts: a control character that cannot occur in an IRI, so a
# matched line splits into its parts (the object goes last and may hold anything).
_SEP = "\u0001"
# stands for each of the two characters of an escape while a line is matched
_MASK = "\u0002\u0002"
# characters Java's \s strips at both ends of a line
_BLANKS = " \t\n\u000b\f\r"


def _once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns computed exactly once per row.

    The columns come out of a generator (``inline`` of a one-element array), so later
    projections and filters refer to them as attributes: the optimizer cannot copy the
    expressions into a pushed-down filter or into every place a column is used.
    """
    one = F.struct(*[e.alias(k) for k, e in exprs.items()])
    return df.select("*", F.inline(F.array(one)))


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_status`` ('valid', 'blank', 'comment', 'null', 'syntax') and the parsed terms.

    The line pattern runs once per line, on a copy whose escapes are masked by characters of
    the same number. It yields the lengths of the terms, and these cut the terms out of the
    line as written; everything else is cheap string functions.
    """
    t = F.btrim(F.col(line_col), F.lit(_BLANKS))
    df = _once(lines, _t=t, _k=F.regexp_replace(t, r"(?s)\\.", _MASK))
    df = _once(df, _r=F.regexp_replace("_k", TRIPLE_PATTERN, _SEP + _SEP.join(f"${i}" for i in range(1, 6))))
    matched = F.col("_r").startswith(_SEP) & ~F.col("_t").startswith(_SEP)
    df = _once(df, _m=matched, _parts=F.when(matched, F.split(F.substring("_r", 2, 1 << 30), _SEP, 5)))
    part = [F.get("_parts", F.lit(i)) for i in range(5)]
    length = [F.length(p) for p in part]
    df = _once(df, _s=F.substring("_t", F.lit(1), length[0]),
               _p=F.substring("_t", length[0] + length[1] + 1, length[2]),
               _o=F.substring("_t", length[0] + length[1] + length[2] + length[3] + 1, length[4]),
               _end=F.locate('"', part[4], 2))
    o = F.col("_o")
    kind = (F.when(o.startswith("<"), "uri").when(o.startswith("_:"), "bnode")
            .when(o.startswith('"'), "literal"))
    lit_kind = kind == "literal"
    lex, tail = F.substring(o, F.lit(2), F.col("_end") - 2), F.substring(o, F.col("_end") + 1, F.length(o))
    status = (F.when(F.col(line_col).isNull(), "null")
              .when(F.col("_t") == "", "blank")
              .when(F.col("_t").startswith("#"), "comment")
              .when(F.col("_m"), "valid")
              .otherwise("syntax"))
    return (df.withColumn("_status", status)
            .withColumn("subject", _iri_text(F.col("_s")))
            .withColumn("predicate", _iri_text(F.col("_p")))
            .withColumn("object", F.when(lit_kind, unescape_literal(lex)).otherwise(_iri_text(o)))
            .withColumn("object_kind", kind)
            .withColumn("datatype", F.when(lit_kind & tail.startswith("^^"), F.substring(tail, F.lit(4), F.length(tail) - 4)))
            .withColumn("lang", F.when(lit_kind & tail.startswith("@"), F.substring(tail, F.lit(2), F.length(tail))))
            .drop("_t", "_k", "_r", "_m", "_parts", "_s", "_p", "_o", "_end"))


def read_ntriples(lines: DataFrame, predicates: Iterable[str] | None = None,
                  keep: Iterable[str] = ()) -> DataFrame:
    """One triple row per valid line of a line table.

    ``predicates`` restricts the result to those predicate IRIs; the raw lines are first
    filtered on containing ``<iri>``, which every matching line does, so the pattern only
    runs on candidates. ``keep`` names extra line-table columns to carry along.
    """
    src = lines
    preds = list(predicates or [])
    if preds:
        cond = None
        for p in preds:
            c = F.col("line").contains("<" + p + ">")
            cond = c if cond is None else (cond | c)
        src = src.where(cond)
    parsed = parse_lines(src).where(F.col("_status") == "valid")
    if preds:
        parsed = parsed.where(F.col("predicate").isin(preds))
    return parsed.select(*TRIPLE_COLUMNS, *keep)


def ntriples_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are null, or neither blank, comment-only nor a valid triple.

    Columns: line_id, source_file (when the table has one), line as stored, and reason
    'null' or 'syntax'.
    """
    parsed = parse_lines(lines).where(F.col("_status").isin("null", "syntax"))
    cols = ["line_id"] + (["source_file"] if "source_file" in lines.columns else []) + ["line"]
    return parsed.select(*cols, F.when(F.col("_status") == "null", "null")
                         .otherwise("syntax").alias("reason"))


def read_ntriples_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """A line table from N-Triples text files (every file in a folder, or a glob).

    Spark skips files whose names start with ``_`` or ``.``; ``pattern`` narrows the file
    names further (``pathGlobFilter``). ``line_id`` is the file position of the line:
    stable for the same files, so reruns and retried tasks give the same ids.
    """
    reader = spark.read
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    df = reader.text(path).withColumnRenamed("value", "line")
    return (df.withColumn("source_file", F.input_file_name())
            .withColumn("line_id", F.monotonically_increasing_id())
            .select("line_id", "source_file", "line"))


def load_ntriples_folder(spark: SparkSession, path: str) -> DataFrame:
    """Triples of all N-Triples files below a folder, with the source file each came from.

    Files lie in subfolders ``source_file=<name>``, the layout that a writer partitioned by
    ``source_file`` makes; names are read as text, and the folder of the default partition, which
    stands for a file without name, as an empty one. Marker and checksum files are skipped. Lines end at LF, CR or CRLF. Lines that hold no valid triple are left out
    (:func:`ntriples_rejects` lists them).
    """
    files = spark.read.schema("line string, source_file string").text(path)
    data = files.where(~F.col("_metadata.file_name").rlike(r"SUCCESS|\.crc$"))
    lines = data.select(F.lit(None).cast("bigint").alias("line_id"), "line", F.coalesce("source_file", F.lit("")).alias("source_file"))
    return read_ntriples(lines, keep=["source_file"]).select("source_file", *TRIPLE_COLUMNS[1:])


def to_ntriples_line(subject: Column, predicate: Column, obj: Column, kind: Column,
                     datatype: Column, lang: Column) -> Column:
    """Serialise triple columns as an N-Triples line ``<s> <p> o .``."""
    from placegraph.functions.terms import escape_literal

    def term(v: Column, k: Column) -> Column:
        return (F.when(k == "bnode", v).when(k == "literal", F.concat(F.lit('"'), escape_literal(v), F.lit('"')))
                .otherwise(F.concat(F.lit("<"), v, F.lit(">"))))

    lit_suffix = (F.when(lang.isNotNull(), F.concat(F.lit("@"), lang))
                  .when(datatype.isNotNull(), F.concat(F.lit("^^<"), datatype, F.lit(">")))
                  .otherwise(F.lit("")))
    o = F.when(kind == "literal", F.concat(term(obj, kind), lit_suffix)).otherwise(term(obj, kind))
    s_kind = F.when(subject.startswith("_:"), F.lit("bnode")).otherwise(F.lit("uri"))
    return F.concat_ws(" ", term(subject, s_kind), F.concat(F.lit("<"), predicate, F.lit(">")), o, F.lit("."))
