"""Streaming ingestion: parsed triples with quarantine, and a per-POI rating state.

Both read a folder of line-table Parquet files as a file stream (files are taken in
arrival order). The checkpoint folders make restarts exactly-once:

* triples and rejects are two stateless queries writing to Parquet file sinks, whose
  commit logs expose only completed micro-batches;
* ratings are a streaming aggregation (max rating, max review count, last load time per
  POI) in update mode; each micro-batch appends its changed keys, and a merge upserts them
  into a table with one row per POI. All values are maxima, so a replayed batch changes
  nothing. No watermark: late lines are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from placegraph.functions.terms import id_after, to_double
from placegraph.sinks.writers import latest_version, read_latest, write_version
from placegraph.sources.ntriples import TRIPLE_COLUMNS, parse_lines
from placegraph.vocab import DEFAULT_VOCAB, Vocabulary

UPDATE_SCHEMA = "poi_id bigint, rating double, reviews bigint, last_loaded timestamp, batch_id bigint"


def line_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of a Parquet table stored as one file or as a folder of part files.

    A file source takes a single file only through a glob, so the path is written as one.
    """
    r = spark.readStream.schema(schema)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    path = path.rstrip("/")
    return r.parquet(f"{path[:-1]}[{path[-1]}]")


def start_ntriples_ingest(lines: DataFrame, triples_path: str, quarantine_path: str,
                          checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the two sink queries (triples, rejects) over a stream of lines."""
    parsed = parse_lines(lines)
    triples = parsed.where(F.col("_status") == "valid").select(*TRIPLE_COLUMNS)
    cols = ["line_id"] + (["source_file"] if "source_file" in lines.columns else []) + ["line"]
    rejects = parsed.where(F.col("_status").isin("null", "syntax")).select(
        *cols, F.when(F.col("_status") == "null", "null").otherwise("syntax").alias("reason"))
    out = []
    for df, path, name in ((triples, triples_path, "triples"), (rejects, quarantine_path, "rejects")):
        w = (df.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}").outputMode("append"))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        out.append(w.start())
    return out


def rating_updates(lines: DataFrame, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """Per-POI maxima of usable ratings and review counts of a (streaming) line frame."""
    parsed = parse_lines(lines).where(F.col("_status") == "valid")
    lit = F.col("object_kind") == "literal"
    v = to_double(F.col("object"))
    rating = F.when(lit & (F.col("predicate") == vocab.rating) & ~F.isnan(v), v)
    count_form = F.regexp_replace(F.col("object"), r"^\s+|\s+$", "")
    reviews = F.when(lit & (F.col("predicate") == vocab.review_count) & count_form.rlike(r"^[+-]?[0-9]+$"),
                     count_form.try_cast("bigint"))
    rows = (parsed.select(id_after(F.col("subject"), vocab.poi_prefix, "").alias("poi_id"),
                          rating.alias("rating"), reviews.alias("reviews"), "loaded_at")
            .where(F.col("poi_id").isNotNull() & (F.col("rating").isNotNull() | F.col("reviews").isNotNull())))
    return rows.groupBy("poi_id").agg(F.max("rating").alias("rating"), F.max("reviews").alias("reviews"),
                                      F.max("loaded_at").alias("last_loaded"))


def start_rating_updates(lines: DataFrame, updates_path: str, checkpoint: str,
                         vocab: Vocabulary = DEFAULT_VOCAB, available_now: bool = True) -> StreamingQuery:
    """Start the streaming aggregation; each micro-batch adds its changed POIs to ``updates_path``."""
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy("batch_id").parquet(updates_path)

    w = (rating_updates(lines, vocab).writeStream.outputMode("update").foreachBatch(append_batch)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def merge_rating_updates(spark: SparkSession, updates_path: str, table_root: str) -> None:
    """Upsert the updates of finished micro-batches into the rating table, one row per POI.

    Only batches since the last merge are read. The merged table becomes a new version, so
    readers never see half of it. ``batch_id`` is the last batch that changed a POI.
    """
    updates = spark.read.schema(UPDATE_SCHEMA).parquet(updates_path)
    if latest_version(spark, table_root):
        table = read_latest(spark, table_root)
        merged = table.agg(F.max("batch_id")).first()[0]
        updates = table.unionByName(updates if merged is None else updates.where(F.col("batch_id") > merged))
    write_version(updates.groupBy("poi_id").agg(*[F.max(c).alias(c) for c in ("rating", "reviews", "last_loaded", "batch_id")]), table_root)
