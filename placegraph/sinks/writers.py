"""Parallel writers. No output is funnelled through one task or the driver.

Tables that a rerun must replace are written as versions: each run writes a new
``v=<timestamp>-<id>`` folder under the table root and readers take the newest complete
one (``_SUCCESS`` present). Earlier versions are never deleted by the writer, a failed run
never damages the current version, and readers never see a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from placegraph.session import new_output_dir, run_stamp
from placegraph.sources.ntriples import to_ntriples_line


def write_ntriples(triples: DataFrame, path: str) -> str:
    """Write triple rows as N-Triples text files (one line per row) into a new folder."""
    line = to_ntriples_line(F.col("subject"), F.col("predicate"), F.col("object"), F.col("object_kind"),
                            F.col("datatype"), F.col("lang"))
    triples.select(line.alias("value")).write.mode("errorifexists").text(path)
    return path


def write_outlier_triples(outliers: DataFrame, path: str) -> str:
    """Outliers as '<subject> <property> "value" .' lines."""
    subject = F.when(F.col("subject").startswith("_:"), F.col("subject")).otherwise(F.concat(F.lit("<"), F.col("subject"), F.lit(">")))
    line = F.concat(subject, F.lit(" <"), F.col("property"), F.lit('> "'),
                    F.col("value").cast("string"), F.lit('" .'))
    outliers.select(line.alias("value")).write.mode("errorifexists").text(path)
    return path


def require_same_rows(written: DataFrame, read: DataFrame, what: str) -> None:
    """Raise ``ValueError`` unless both frames hold the same rows, each as often; each frame is read once."""
    both = written.withColumn("_copies", F.lit(1)).union(read.withColumn("_copies", F.lit(-1)))
    left = both.groupBy(*written.columns).agg(F.sum("_copies").alias("_left"))
    lost, added = (n or 0 for n in left.agg(F.sum(F.greatest("_left", F.lit(0))), F.sum(F.greatest(-F.col("_left"), F.lit(0)))).first())
    if lost or added:
        raise ValueError(f"{what}: {lost} rows lost and {added} rows added between writing and reading")


def write_version(df: DataFrame, table_root: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version of the table at ``table_root``; returns the version path."""
    path = f"{table_root.rstrip('/')}/{run_stamp()}"
    w = df.write.mode("errorifexists").format(fmt)
    for k, v in options.items():
        w = w.option(k, v)
    w.save(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    """Newest complete version folder of a versioned table, or None."""
    fs, root, jvm = _fs(spark, table_root)
    if not fs.exists(root):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(root)
                    if s.isDirectory() and s.getPath().getName().startswith("v=")), reverse=True)
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_root.rstrip('/')}/{name}/_SUCCESS")):
            return f"{table_root.rstrip('/')}/{name}"
    return None


def read_latest(spark: SparkSession, table_root: str, fmt: str = "parquet") -> DataFrame:
    path = latest_version(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table_root}")
    return spark.read.format(fmt).load(path)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder below the shared output root and read it back.

    Used where several steps read one derived table: it is computed once, survives the
    loss of executors, and its size is known to the planner of later joins. Unlike a checkpoint
    it also leaves behind what the optimizer has inferred about the columns, which piles up in loops.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
