"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

Each constant computes the same rows as the query of the same name in
:mod:`placegraph.plans.queries`, over views named after the tables (``poi_lines``,
``term_lines``, ``review_lines``, ``poi_csv``, ``cluster_results``, ``poi_vectors``).
They are written as plain window-and-join SQL for a single machine and serve as the
tests' independent statement of each result.
"""

from __future__ import annotations

B = "http://example.org/"
WKT = "http://www.opengis.net/ont/geosparql#asWKT"

_TRIPLE = (r"^(<[^>]*>|_:[^\s]+)[ \t]+(<[^>]*>)[ \t]+(<[^>]*>|_:[^\s]+|" r'"(.*?)"'
           r"(?:\^\^<[^>]*>|@[A-Za-z0-9-]+)?)[ \t]*\.(?:[ \t]*#.*)?$")
_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_POINT = r"^\s*(?:<[^>]*>\s*)?(?i:POINT)\s*\(\s*(" + _NUM + r")\s+(" + _NUM + r")\s*\)\s*$"


def parsed_lines_sql(table: str) -> str:
    """Every line of a line table with its status and parsed terms."""
    return f"""
    SELECT line_id, line, status,
      CASE WHEN status = 'valid' THEN (CASE WHEN s LIKE '<%' THEN s[2:-2] ELSE s END) END AS subject,
      CASE WHEN status = 'valid' THEN p[2:-2] END AS predicate,
      CASE WHEN status = 'valid' THEN (CASE WHEN kind = 'literal' THEN
             (CASE WHEN contains(lex, '\\') THEN json_extract_string(json('"' || lex || '"'), '$') ELSE lex END)
           WHEN kind = 'uri' THEN o[2:-2] ELSE o END) END AS object,
      CASE WHEN status = 'valid' THEN kind END AS object_kind,
      CASE WHEN status = 'valid' AND kind = 'literal' AND contains(o, '"^^<')
           THEN regexp_extract(o, '"\\^\\^<([^>]*)>$', 1) END AS datatype,
      CASE WHEN status = 'valid' AND kind = 'literal' AND regexp_extract(o, '"@([A-Za-z0-9-]+)$', 1) <> ''
           THEN regexp_extract(o, '"@([A-Za-z0-9-]+)$', 1) END AS lang
    FROM (
      SELECT *, CASE WHEN line IS NULL THEN 'null' WHEN tl = '' THEN 'blank' WHEN tl LIKE '#%' THEN 'comment'
                     WHEN s <> '' AND (kind <> 'literal'
                          OR NOT regexp_matches(regexp_replace(lex, '\\\\.', '', 'g'), '["\\\\]')) THEN 'valid'
                     ELSE 'syntax' END AS status
      FROM (
        SELECT *, CASE WHEN o LIKE '<%' THEN 'uri' WHEN o LIKE '\\_:%' ESCAPE '\\' THEN 'bnode'
                       WHEN o LIKE '"%' THEN 'literal' END AS kind,
               regexp_extract(o, '^"(.*)"(?:\\^\\^<[^>]*>|@[A-Za-z0-9-]+)?$', 1) AS lex
        FROM (
          SELECT line_id, line, tl, regexp_extract(tl, '{_TRIPLE}', 1) AS s,
                 regexp_extract(tl, '{_TRIPLE}', 2) AS p, regexp_extract(tl, '{_TRIPLE}', 3) AS o
          FROM (SELECT line_id, line, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS tl FROM {table})
        )
      )
    )"""


def triples_sql(table: str) -> str:
    return f"""SELECT line_id, subject, predicate, object, object_kind, datatype, lang
    FROM ({parsed_lines_sql(table)}) WHERE status = 'valid'"""


READ_NTRIPLES_SQL = triples_sql("poi_lines")

NTRIPLES_REJECTS_SQL = f"""
SELECT p.line_id, l.source_file, l.line, CASE WHEN p.status = 'null' THEN 'null' ELSE 'syntax' END AS reason
FROM ({parsed_lines_sql('poi_lines')}) p JOIN poi_lines l USING (line_id)
WHERE p.status IN ('null', 'syntax')"""

NUMERIC_LITERALS_SQL = f"""
SELECT line_id, subject, predicate, value FROM (
  SELECT line_id, subject, predicate,
         TRY_CAST(regexp_replace(object, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS value
  FROM ({READ_NTRIPLES_SQL})
  WHERE object_kind = 'literal' AND lang IS NULL
    AND predicate NOT IN ('{WKT}', '{B}def#number', '{B}def#contactValue')
    AND regexp_matches(object, '[0-9.+-]') AND NOT regexp_matches(object, '\\p{{L}}'))
WHERE value IS NOT NULL"""


def quartiles_sql(values: str) -> str:
    """Type-6 quartiles and 2.5·IQR fences of (property, value) rows."""
    return f"""
    WITH v AS (SELECT property, value FROM ({values}) WHERE NOT isnan(value)),
    r AS (SELECT property, value, row_number() OVER (PARTITION BY property ORDER BY value) AS rk,
                 count(*) OVER (PARTITION BY property) AS n FROM v),
    q AS (
      SELECT property, n,
        0.25 * (n + 1) AS p1, 0.75 * (n + 1) AS p3
      FROM (SELECT DISTINCT property, n FROM r)),
    pick AS (
      SELECT q.property, q.n, q.p1, q.p3,
        max(CASE WHEN r.rk = least(greatest(floor(q.p1), 1), q.n) THEN r.value END) AS a1,
        max(CASE WHEN r.rk = least(greatest(floor(q.p1) + 1, 1), q.n) THEN r.value END) AS b1,
        max(CASE WHEN r.rk = least(greatest(floor(q.p3), 1), q.n) THEN r.value END) AS a3,
        max(CASE WHEN r.rk = least(greatest(floor(q.p3) + 1, 1), q.n) THEN r.value END) AS b3
      FROM q JOIN r USING (property) GROUP BY ALL),
    qq AS (
      SELECT property, n,
        CASE WHEN p1 < 1 THEN a1 WHEN p1 >= n THEN b1 ELSE a1 + (p1 - floor(p1)) * (b1 - a1) END AS q1,
        CASE WHEN p3 < 1 THEN a3 WHEN p3 >= n THEN b3 ELSE a3 + (p3 - floor(p3)) * (b3 - a3) END AS q3
      FROM pick)
    SELECT property, n, q1, q3, q3 - q1 AS iqr, q1 - 2.5 * (q3 - q1) AS lower, q3 + 2.5 * (q3 - q1) AS upper
    FROM qq"""


PROPERTY_QUARTILES_SQL = quartiles_sql(f"SELECT predicate AS property, value FROM ({NUMERIC_LITERALS_SQL})")

NUMERIC_OUTLIERS_SQL = f"""
SELECT v.subject, v.predicate AS property, v.value
FROM ({NUMERIC_LITERALS_SQL}) v JOIN ({PROPERTY_QUARTILES_SQL}) f ON v.predicate = f.property
WHERE v.value < f.lower OR v.value > f.upper"""

_COORD_VALUES = f"""
SELECT subject, '{WKT}/lat' AS property, lat AS value FROM (
  SELECT subject, TRY_CAST(regexp_extract(object, '{_POINT}', 1) AS DOUBLE) AS lon,
         TRY_CAST(regexp_extract(object, '{_POINT}', 2) AS DOUBLE) AS lat
  FROM ({READ_NTRIPLES_SQL}) WHERE predicate = '{WKT}' AND object_kind = 'literal'
    AND regexp_matches(object, '{_POINT}'))
UNION ALL
SELECT subject, '{WKT}/long', lon FROM (
  SELECT subject, TRY_CAST(regexp_extract(object, '{_POINT}', 1) AS DOUBLE) AS lon
  FROM ({READ_NTRIPLES_SQL}) WHERE predicate = '{WKT}' AND object_kind = 'literal'
    AND regexp_matches(object, '{_POINT}'))"""

COORDINATE_OUTLIERS_SQL = f"""
SELECT v.subject, v.property, v.value
FROM ({_COORD_VALUES}) v JOIN ({quartiles_sql(_COORD_VALUES)}) f USING (property)
WHERE v.value < f.lower OR v.value > f.upper"""

WKT_POINTS_SQL = f"""
SELECT line_id, TRY_CAST(regexp_extract(subject, '^{B}id/poi/([0-9]+)/geometry$', 1) AS BIGINT) AS poi_id,
       TRY_CAST(regexp_extract(object, '{_POINT}', 1) AS DOUBLE) AS lon,
       TRY_CAST(regexp_extract(object, '{_POINT}', 2) AS DOUBLE) AS lat
FROM ({READ_NTRIPLES_SQL})
WHERE predicate = '{WKT}' AND object_kind = 'literal' AND regexp_matches(object, '{_POINT}')
  AND regexp_matches(subject, '^{B}id/poi/[0-9]+/geometry$')"""

TERM_VALUES_SQL = f"""
SELECT term_id, list_sort(list(DISTINCT word)) AS words FROM (
  SELECT TRY_CAST(regexp_extract(subject, '^{B}id/term/([0-9]+)$', 1) AS BIGINT) AS term_id,
         CASE WHEN lang IS NOT NULL THEN object || '@' || lang ELSE object END AS word
  FROM ({triples_sql('term_lines')})
  WHERE predicate = '{B}def#termValue' AND object_kind = 'literal'
    AND regexp_matches(subject, '^{B}id/term/[0-9]+$'))
GROUP BY term_id"""

_LINKS = f"""
SELECT DISTINCT TRY_CAST(regexp_extract(subject, '^{B}id/poi/([0-9]+)$', 1) AS BIGINT) AS poi_id,
       TRY_CAST(regexp_extract(object, '^{B}id/term/([0-9]+)$', 1) AS BIGINT) AS term_id
FROM ({READ_NTRIPLES_SQL})
WHERE predicate = '{B}def#category' AND object_kind = 'uri'
  AND regexp_matches(subject, '^{B}id/poi/[0-9]+$') AND regexp_matches(object, '^{B}id/term/[0-9]+$')"""

POI_CATEGORY_IDS_SQL = f"SELECT poi_id, list_sort(list(term_id)) AS term_ids FROM ({_LINKS}) GROUP BY poi_id"

POI_CATEGORIES_SQL = f"""
SELECT l.poi_id, list_sort(list(DISTINCT w.word)) AS categories
FROM ({_LINKS}) l JOIN (SELECT term_id, unnest(words) AS word FROM ({TERM_VALUES_SQL})) w USING (term_id)
WHERE l.poi_id IN (SELECT poi_id FROM ({WKT_POINTS_SQL}))
GROUP BY l.poi_id"""

POIS_BASE_SQL = f"""
SELECT c.poi_id, struct_extract(q.pt, 'lon') AS lon, struct_extract(q.pt, 'lat') AS lat, c.categories,
       0.0::DOUBLE AS review
FROM ({POI_CATEGORIES_SQL}) c JOIN (
  SELECT poi_id, min({{'lon': lon, 'lat': lat}}) AS pt FROM ({WKT_POINTS_SQL}) GROUP BY poi_id
) q USING (poi_id)"""

SECOND_SOURCE_RATINGS_SQL = f"""
SELECT poi_id, categories, rating FROM (
  SELECT TRY_CAST(regexp_extract(subject, '^{B}id/poi/([0-9]+)$', 1) AS BIGINT) AS poi_id,
    list_sort(list(DISTINCT object) FILTER (WHERE predicate = '{B}hasYelpCategory')) AS categories,
    max(TRY_CAST(regexp_replace(object, '^\\s+|\\s+$', '', 'g') AS DOUBLE)) FILTER (
      WHERE predicate = '{B}hasRating'
        AND NOT isnan(TRY_CAST(regexp_replace(object, '^\\s+|\\s+$', '', 'g') AS DOUBLE))) AS rating
  FROM ({triples_sql('review_lines')})
  WHERE object_kind = 'literal' AND regexp_matches(subject, '^{B}id/poi/[0-9]+$')
  GROUP BY 1)
WHERE len(categories) > 0 AND rating IS NOT NULL"""

POIS_SQL = f"""
SELECT b.poi_id, b.lon, b.lat, list_sort(list_distinct(list_concat(b.categories, s.categories))) AS categories,
       s.rating AS review
FROM ({POIS_BASE_SQL}) b JOIN ({SECOND_SOURCE_RATINGS_SQL}) s USING (poi_id)"""

BBOX_FILTER_SQL = f"""SELECT * FROM ({POIS_SQL}) WHERE lon BETWEEN 16.30 AND 16.46 AND lat BETWEEN 48.15 AND 48.27"""

CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*) AS pois, count(*)::DOUBLE / (SELECT count(*) FROM ({POIS_SQL})) AS share
FROM (SELECT poi_id, unnest(list_distinct(categories)) AS category FROM ({POIS_SQL})) GROUP BY category"""

RATING_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS pois, avg(review) AS avg_review, max(review) AS max_review
FROM (SELECT review, unnest(list_distinct(categories)) AS category FROM ({POIS_SQL})) GROUP BY category"""

JACCARD_PAIRS_SQL = f"""
WITH p AS (SELECT poi_id, list_distinct(categories) AS c FROM ({POIS_SQL})),
e AS (SELECT poi_id, unnest(c) AS cat FROM p),
pr AS (SELECT a.poi_id AS src, b.poi_id AS dst, count(*) AS inter
       FROM e a JOIN e b ON a.cat = b.cat AND a.poi_id < b.poi_id GROUP BY ALL)
SELECT src, dst, inter::DOUBLE / (len(pa.c) + len(pb.c) - inter) AS similarity,
       1 - inter::DOUBLE / (len(pa.c) + len(pb.c) - inter) AS distance
FROM pr JOIN p pa ON pa.poi_id = src JOIN p pb ON pb.poi_id = dst"""

EPSILON_NEIGHBOURS_SQL = f"""
WITH p AS (SELECT poi_id, lon, lat FROM ({POIS_SQL}))
SELECT a.poi_id AS src, b.poi_id AS dst FROM p a JOIN p b
  ON a.poi_id <> b.poi_id AND abs(a.lon - b.lon) <= 0.01 AND abs(a.lat - b.lat) <= 0.01"""

NEIGHBOUR_DEGREE_SQL = f"""
SELECT p.poi_id, coalesce(d.n, 0) AS degree FROM ({POIS_SQL}) p
LEFT JOIN (SELECT src, count(*) AS n FROM ({EPSILON_NEIGHBOURS_SQL}) GROUP BY src) d ON d.src = p.poi_id"""

ONE_HOT_LONG_SQL = f"""
SELECT poi_id, category, 1::INTEGER AS value
FROM (SELECT poi_id, unnest(list_distinct(categories)) AS category FROM ({POIS_SQL}))"""

SIMILARITY_VERTICES_SQL = f"""
WITH pr AS ({JACCARD_PAIRS_SQL})
SELECT poi_id, count(*) AS degree
FROM (SELECT src AS poi_id FROM pr UNION ALL SELECT dst AS poi_id FROM pr) GROUP BY poi_id"""

DANGLING_CATEGORY_TERMS_SQL = f"""
SELECT term_id, count(DISTINCT poi_id) AS pois FROM ({_LINKS})
WHERE term_id NOT IN (SELECT term_id FROM ({TERM_VALUES_SQL}) WHERE term_id IS NOT NULL)
GROUP BY term_id"""

READ_DELIMITED_POIS_SQL = """
SELECT row_id, TRY_CAST(f[1] AS BIGINT) AS poi_id, TRY_CAST(f[2] AS DOUBLE) AS lon, TRY_CAST(f[3] AS DOUBLE) AS lat,
       TRY_CAST(f[4] AS DOUBLE) AS score,
       list_filter(list_transform(string_split(CASE WHEN length(f[5]) >= 2 AND f[5] LIKE '"%"' THEN f[5][2:-2]
                                                     ELSE f[5] END, ','),
                                  lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '') AS keywords
FROM (SELECT row_id, string_split(line, ';') AS f FROM poi_csv)
WHERE len(f) >= 5 AND regexp_matches(f[1], '^\\s*[+-]?[0-9]+\\s*$') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND TRY_CAST(f[2] AS DOUBLE) IS NOT NULL AND TRY_CAST(f[3] AS DOUBLE) IS NOT NULL"""

KEYWORD_FILTER_SQL = f"""SELECT * FROM ({READ_DELIMITED_POIS_SQL})
WHERE len(list_intersect(keywords, ['restaurant', 'cafe', 'pharmacy'])) > 0"""

_POI_SUBJECT = f"^{B}id/poi/([0-9]+)(?:/.*)?$"

SOURCE_COVERAGE_SQL = f"""
WITH b AS (SELECT DISTINCT TRY_CAST(regexp_extract(subject, '{_POI_SUBJECT}', 1) AS BIGINT) AS poi_id
           FROM ({READ_NTRIPLES_SQL}) WHERE regexp_matches(subject, '{_POI_SUBJECT}')),
s AS (SELECT DISTINCT TRY_CAST(regexp_extract(subject, '{_POI_SUBJECT}', 1) AS BIGINT) AS poi_id
      FROM ({triples_sql('review_lines')}) WHERE regexp_matches(subject, '{_POI_SUBJECT}')),
c AS (SELECT DISTINCT poi_id FROM ({READ_DELIMITED_POIS_SQL})),
a AS (SELECT poi_id FROM b UNION SELECT poi_id FROM s UNION SELECT poi_id FROM c)
SELECT poi_id IN (SELECT poi_id FROM b WHERE poi_id IS NOT NULL) AS in_base,
       poi_id IN (SELECT poi_id FROM s WHERE poi_id IS NOT NULL) AS in_second,
       poi_id IN (SELECT poi_id FROM c WHERE poi_id IS NOT NULL) AS in_csv,
       count(*) AS pois
FROM a WHERE poi_id IS NOT NULL GROUP BY ALL"""

OUTLIER_POIS_SQL = f"""
WITH o AS (SELECT subject, property FROM ({NUMERIC_OUTLIERS_SQL})
           UNION ALL SELECT subject, property FROM ({COORDINATE_OUTLIERS_SQL}))
SELECT poi_id, count(*) AS n_outliers, list_sort(list(DISTINCT property)) AS properties
FROM (SELECT TRY_CAST(regexp_extract(subject, '{_POI_SUBJECT}', 1) AS BIGINT) AS poi_id, property
      FROM o WHERE regexp_matches(subject, '{_POI_SUBJECT}'))
WHERE poi_id IS NOT NULL GROUP BY poi_id"""

SOURCE_COORDINATE_MISMATCH_SQL = f"""
SELECT DISTINCT poi_id, lon_csv, lat_csv, lon, lat, d FROM (
  SELECT c.poi_id, c.lon AS lon_csv, c.lat AS lat_csv, p.lon, p.lat,
         greatest(abs(c.lon - p.lon), abs(c.lat - p.lat)) AS d
  FROM ({READ_DELIMITED_POIS_SQL}) c JOIN ({WKT_POINTS_SQL}) p USING (poi_id))
WHERE d > 0.001"""

DATASET_PROFILE_SQL = f"""
SELECT (SELECT count(*) FROM poi_lines) AS lines,
       (SELECT count(*) FROM ({READ_NTRIPLES_SQL})) AS triples,
       (SELECT count(*) FROM ({NTRIPLES_REJECTS_SQL})) AS rejects,
       (SELECT count(DISTINCT poi_id) FROM ({WKT_POINTS_SQL})) AS pois_with_point,
       (SELECT count(*) FROM ({POI_CATEGORY_IDS_SQL})) AS pois_with_category,
       (SELECT count(*) FROM ({TERM_VALUES_SQL})) AS terms,
       (SELECT count(DISTINCT TRY_CAST(regexp_extract(subject, '^{B}id/poi/([0-9]+)$', 1) AS BIGINT))
        FROM ({triples_sql('review_lines')})
        WHERE predicate IN ('{B}hasRating', '{B}hasYelpCategory')
          AND regexp_matches(subject, '^{B}id/poi/[0-9]+$')) AS second_source_pois,
       (SELECT count(*) FROM ({POIS_SQL})) AS assembled"""

SCORED_WKT_SQL = f"""
SELECT rank, poi_id, wkt, score, concat_ws(';', poi_id::VARCHAR, wkt, score::VARCHAR) AS record FROM (
  SELECT row_number() OVER (ORDER BY score DESC, row_id)::INTEGER AS rank, poi_id,
         'POINT(' || lon::VARCHAR || ' ' || lat::VARCHAR || ')' AS wkt, score
  FROM ({READ_DELIMITED_POIS_SQL}) WHERE score IS NOT NULL)
WHERE rank <= 50"""

REPEATED_LINES_SQL = """
SELECT line, count(*) AS copies, min(line_id) AS first_line_id, min(loaded_at) AS first_loaded,
       max(loaded_at) AS last_loaded
FROM poi_lines WHERE line IS NOT NULL GROUP BY line HAVING count(*) > 1"""

MULTI_GEOMETRY_POIS_SQL = f"""
SELECT poi_id, count(*) AS points, greatest(max(lon) - min(lon), max(lat) - min(lat)) AS spread
FROM (SELECT DISTINCT poi_id, lon, lat FROM ({WKT_POINTS_SQL})) GROUP BY poi_id HAVING count(*) >= 2"""

_ASSIGN = "SELECT DISTINCT run_id, cluster_id, poi_id FROM cluster_results WHERE cluster_id IS NOT NULL"

_MDS_POINTS = """
SELECT DISTINCT v.poi_id, v.vector[1] AS x, v.vector[2] AS y, a.cluster_id AS cluster
FROM poi_vectors v JOIN (SELECT DISTINCT poi_id, cluster_id FROM cluster_results
                         WHERE run_id = 'km-mds-0426' AND cluster_id IS NOT NULL) a USING (poi_id)
WHERE v.run_id = 'km-mds-0426' AND v.vector IS NOT NULL AND len(v.vector) = 2"""

LABELLED_POINTS_CSV_SQL = f"SELECT poi_id, x, y, cluster FROM ({_MDS_POINTS})"

CLUSTER_EXTENTS_SQL = f"""
WITH p AS (SELECT * FROM ({_MDS_POINTS}) WHERE NOT isnan(x) AND NOT isnan(y))
SELECT 'km-mds-0426' AS run_id, cluster AS cluster_id, count(*) AS n, min(x) AS min_x, max(x) AS max_x,
       min(y) AS min_y, max(y) AS max_y FROM p GROUP BY cluster
UNION ALL
SELECT 'km-mds-0426', NULL::BIGINT, count(*), min(x), max(x), min(y), max(y)
FROM (SELECT DISTINCT poi_id, x, y FROM p)"""

CLUSTER_SIZES_SQL = f"""
SELECT run_id, cluster_id, size, row_number() OVER (PARTITION BY run_id ORDER BY size, cluster_id)::INT AS rank
FROM (SELECT run_id, cluster_id, count(*) AS size FROM ({_ASSIGN}) GROUP BY ALL)"""

ASSERT_UNIQUE_ASSIGNMENT_SQL = f"""
SELECT run_id, poi_id, list_sort(list(cluster_id)) AS clusters FROM ({_ASSIGN}) GROUP BY ALL HAVING count(*) > 1"""

CLUSTER_MEMBERS_SQL = f"""
SELECT a.run_id, a.cluster_id, a.poi_id, p.lon, p.lat, p.categories, p.review
FROM ({_ASSIGN}) a JOIN ({POIS_SQL}) p USING (poi_id)"""

CONTINGENCY_SQL = f"""
WITH u AS (SELECT run_id, poi_id, min(cluster_id) AS cluster_id FROM ({_ASSIGN}) GROUP BY ALL HAVING count(*) = 1)
SELECT u.run_id, u.cluster_id, array_to_string(list_sort(p.categories), ';') AS class, count(*) AS n
FROM u JOIN ({POIS_SQL}) p USING (poi_id) GROUP BY ALL"""

PURITY_SQL = f"""
SELECT run_id, sum(sz) AS n, sum(top)::DOUBLE / sum(sz) AS purity
FROM (SELECT run_id, cluster_id, max(n) AS top, sum(n) AS sz FROM ({CONTINGENCY_SQL}) GROUP BY ALL) GROUP BY run_id"""

NMI_SQL = f"""
WITH c AS ({CONTINGENCY_SQL}),
t AS (SELECT run_id, sum(n)::DOUBLE AS nn FROM c GROUP BY run_id),
k AS (SELECT run_id, cluster_id, sum(n) AS nk FROM c GROUP BY ALL),
j AS (SELECT run_id, class, sum(n) AS nj FROM c GROUP BY ALL),
mi AS (SELECT c.run_id, sum(c.n / t.nn * ln(t.nn * c.n / (k.nk * j.nj))) AS mi
       FROM c JOIN t USING (run_id) JOIN k USING (run_id, cluster_id) JOIN j USING (run_id, class) GROUP BY ALL),
hk AS (SELECT run_id, -sum(nk / nn * ln(nk / nn)) AS h FROM k JOIN t USING (run_id) GROUP BY ALL),
hj AS (SELECT run_id, -sum(nj / nn * ln(nj / nn)) AS h FROM j JOIN t USING (run_id) GROUP BY ALL)
SELECT mi.run_id, mi.mi, hk.h AS h_clusters, hj.h AS h_classes,
       CASE WHEN (hk.h + hj.h) <> 0 THEN mi.mi / ((hk.h + hj.h) / 2) END AS nmi
FROM mi JOIN hk USING (run_id) JOIN hj USING (run_id)"""

RAND_INDEX_SQL = f"""
WITH c AS ({CONTINGENCY_SQL}),
a AS (SELECT run_id, sum(n * (n - 1) // 2) AS tp, sum(n) AS nn FROM c GROUP BY run_id),
k AS (SELECT run_id, sum(m * (m - 1) // 2) AS ck FROM (SELECT run_id, cluster_id, sum(n) AS m FROM c GROUP BY ALL)
      GROUP BY run_id),
j AS (SELECT run_id, sum(m * (m - 1) // 2) AS cj FROM (SELECT run_id, class, sum(n) AS m FROM c GROUP BY ALL)
      GROUP BY run_id)
SELECT run_id, tp::BIGINT AS tp, (ck - tp)::BIGINT AS fp, (cj - tp)::BIGINT AS fn,
       (nn * (nn - 1) // 2 - ck - cj + tp)::BIGINT AS tn,
       CASE WHEN nn * (nn - 1) // 2 > 0 THEN (nn * (nn - 1) // 2 - ck - cj + 2 * tp)::DOUBLE / (nn * (nn - 1) // 2) END
         AS rand_index
FROM a JOIN k USING (run_id) JOIN j USING (run_id)"""

F_MEASURE_SQL = f"""
SELECT run_id, p AS precision, r AS recall,
       CASE WHEN 2.25 * p + r <> 0 THEN 3.25 * p * r / (2.25 * p + r) END AS f_measure
FROM (SELECT run_id, CASE WHEN tp + fp <> 0 THEN tp::DOUBLE / (tp + fp) END AS p,
             CASE WHEN tp + fn <> 0 THEN tp::DOUBLE / (tp + fn) END AS r FROM ({RAND_INDEX_SQL}))"""

LABEL_CLUSTERS_SQL = f"""
WITH m AS ({CLUSTER_MEMBERS_SQL}),
cw AS (SELECT run_id, cluster_id, poi_id, cat FROM (SELECT run_id, cluster_id, poi_id,
         unnest(list_distinct(categories)) AS cat FROM m)),
w AS (SELECT run_id, cluster_id, poi_id, cat, unnest(list_distinct(regexp_split_to_array(lower(cat), '\\s+'))) AS w0
      FROM cw),
w2 AS (SELECT run_id, cluster_id, CASE WHEN contains(w0, '@de') OR contains(w0, '@en') THEN split_part(w0, '@', 1)
                                       ELSE w0 END AS word FROM w),
cnt AS (SELECT run_id, cluster_id, word, count(*) AS n FROM w2
        WHERE word <> '' AND NOT contains(word, '&') AND NOT contains(word, 'und') GROUP BY ALL),
top AS (SELECT *, row_number() OVER (PARTITION BY run_id, cluster_id ORDER BY n DESC, word) AS r FROM cnt)
SELECT c.run_id, c.cluster_id, coalesce(list(t.word ORDER BY t.r) FILTER (WHERE t.word IS NOT NULL), []) AS label
FROM (SELECT DISTINCT run_id, cluster_id FROM m) c
LEFT JOIN (SELECT * FROM top WHERE r <= 3) t USING (run_id, cluster_id) GROUP BY ALL"""

ORACLE_SQL = {
    "read_ntriples": READ_NTRIPLES_SQL,
    "ntriples_rejects": NTRIPLES_REJECTS_SQL,
    "numeric_literals": NUMERIC_LITERALS_SQL,
    "property_quartiles": PROPERTY_QUARTILES_SQL,
    "numeric_outliers": NUMERIC_OUTLIERS_SQL,
    "coordinate_outliers": COORDINATE_OUTLIERS_SQL,
    "wkt_points": WKT_POINTS_SQL,
    "term_values": TERM_VALUES_SQL,
    "poi_category_ids": POI_CATEGORY_IDS_SQL,
    "poi_categories": POI_CATEGORIES_SQL,
    "pois_base": POIS_BASE_SQL,
    "second_source_ratings": SECOND_SOURCE_RATINGS_SQL,
    "bbox_filter": BBOX_FILTER_SQL,
    "category_counts": CATEGORY_COUNTS_SQL,
    "rating_by_category": RATING_BY_CATEGORY_SQL,
    "one_hot_long": ONE_HOT_LONG_SQL,
    "dangling_category_terms": DANGLING_CATEGORY_TERMS_SQL,
    "source_coverage": SOURCE_COVERAGE_SQL,
    "outlier_pois": OUTLIER_POIS_SQL,
    "source_coordinate_mismatch": SOURCE_COORDINATE_MISMATCH_SQL,
    "cluster_extents": CLUSTER_EXTENTS_SQL,
    "dataset_profile": DATASET_PROFILE_SQL,
    "labelled_points_csv": LABELLED_POINTS_CSV_SQL,
    "read_delimited_pois": READ_DELIMITED_POIS_SQL,
    "keyword_filter": KEYWORD_FILTER_SQL,
    "repeated_lines": REPEATED_LINES_SQL,
    "multi_geometry_pois": MULTI_GEOMETRY_POIS_SQL,
    "cluster_sizes": CLUSTER_SIZES_SQL,
    "assert_unique_assignment": ASSERT_UNIQUE_ASSIGNMENT_SQL,
    "cluster_members": CLUSTER_MEMBERS_SQL,
    "contingency": CONTINGENCY_SQL,
    "purity": PURITY_SQL,
    "nmi": NMI_SQL,
    "rand_index": RAND_INDEX_SQL,
    "f_measure": F_MEASURE_SQL,
}
