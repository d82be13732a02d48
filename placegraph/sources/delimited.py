"""Delimited POI exports: ``id;lon;lat;score;keywords`` lines.

Fields are taken by position. A line is kept when it has at least five fields, an
integer id and lon/lat that read as doubles; header lines and anything else go to the
reject output with their ``row_id`` and ``line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

DELIMITED_COLUMNS = ["row_id", "poi_id", "lon", "lat", "score", "keywords"]


def _parse(lines: DataFrame, sep: str, keyword_sep: str) -> DataFrame:
    parts = F.split(F.col("line"), "\\" + sep if sep in ".|^$*+?()[]{}\\" else sep, -1)
    f = [F.get(parts, i) for i in range(5)]
    id_ok = f[0].rlike(r"^\s*[+-]?[0-9]+\s*$")
    poi_id = F.when(id_ok, f[0].try_cast("bigint"))
    lon = f[1].try_cast("double")
    lat = f[2].try_cast("double")
    score = f[3].try_cast("double")
    kw = f[4]
    unquoted = F.when((F.length(kw) >= 2) & kw.startswith('"') & kw.endswith('"'),
                      F.substring(kw, F.lit(2), F.length(kw) - 2)).otherwise(kw)
    items = F.transform(F.split(unquoted, keyword_sep, -1), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    keywords = F.filter(items, lambda x: x != "")
    ok = (F.size(parts) >= 5) & poi_id.isNotNull() & lon.isNotNull() & lat.isNotNull()
    return lines.select("*", poi_id.alias("poi_id"), lon.alias("lon"), lat.alias("lat"),
                        score.alias("score"), keywords.alias("keywords"),
                        F.coalesce(ok, F.lit(False)).alias("_ok"))


def read_delimited_pois(lines: DataFrame, sep: str = ";", keyword_sep: str = ",") -> DataFrame:
    """Typed rows (row_id, poi_id, lon, lat, score, keywords) of the kept lines.

    score is null when empty or not a number (``3,5``); keywords drop one pair of
    surrounding quotes, are split on ``keyword_sep``, trimmed, and empty items removed.
    No range check on coordinates.
    """
    return _parse(lines, sep, keyword_sep).where("_ok").select(*DELIMITED_COLUMNS)


def delimited_rejects(lines: DataFrame, sep: str = ";", keyword_sep: str = ",") -> DataFrame:
    """(row_id, line) of lines that are not kept (headers included)."""
    return _parse(lines, sep, keyword_sep).where(~F.col("_ok")).select("row_id", "line")
