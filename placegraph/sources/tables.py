"""Access to the Parquet tables of a dataset folder.

A dataset folder holds one ``<name>.parquet`` per table: the raw line tables
(``poi_lines``, ``term_lines``, ``review_lines``, ``poi_csv``) and the exports of earlier
runs (``cluster_results``, ``poi_vectors``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READ_PARTITIONS_CONF = "spark.placegraph.readPartitions"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table as a DataFrame, in the partitions of its scan.

    Parquet splits only at row-group boundaries, so a table written as one file may scan in
    one or two tasks. For such tables, set ``spark.placegraph.readPartitions`` to a number of
    partitions: rows are then spread over that many tasks before they are parsed.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    spread = spark.conf.get(READ_PARTITIONS_CONF, None)
    return df.repartition(int(spread)) if spread else df
