"""The operators of this package applied to the tables of a dataset folder.

Each function takes the session and the folder and returns one row per document (or per query
vector and neighbour). Digest columns make whole results easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from placegraph.llm import (decontaminate, exact_duplicates, filter_audit, language, mixing, neighbours, quality, secret_scan,
                            sharding, simhash, token_counts, token_files)
from placegraph.llm.storage import materialise
from placegraph.sources.tables import table_path
from placegraph.session import new_output_dir

QUALITY_THRESHOLD = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _id_part(parts: int) -> Column:
    """A document's part of a fixed split into ``parts``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: counts per rule, a digest of the rules' finds, and all finds."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    by_rule = F.filter("spans", lambda s: s["kind"] < 3)

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
                        F.sha2(secret_scan.span_list(by_rule), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("spans")).alias("spans"), number(3).alias("n_random"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in each document, and whether they make up a twentieth of its words."""
    found = decontaminate.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each document in bytes and in tokens."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learned from labelled ones; a quarter is held out."""
    held_out = F.coalesce(_id_part(4) == 2, F.lit(False))
    measured = materialise(_table(spark, tables_dir, "documents")
                           .select("doc_id", held_out.alias("held_out"), quality.statistics_of(F.col("text")).alias("statistics")), "text-statistics")
    labels = _table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = materialise(measured.where(~F.col("held_out")).join(labels, "doc_id").select("statistics", "quality"), "quality-labels")
    model = quality.train(labelled)
    return (measured.select("doc_id", "held_out", quality.quality_score(model, F.col("statistics")).alias("score"))
            .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Shard and position of each document; shards hold nearly the same number of bytes."""
    return shard_rows(_table(spark, tables_dir, "documents"), shards)


def shard_rows(docs: DataFrame, shards: int) -> DataFrame:
    """Balance slots over shards, store the map's first version and place every row by it."""
    spark = docs.sparkSession
    records, folder = sharding.sized_records(docs), new_output_dir(spark, "slot-map")
    sharding.save_map(sharding.balanced_map(sharding.slot_totals(records), shards), folder)
    placed = sharding.place_records(records, sharding.load_map(spark, folder))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from labelled ones; a third is held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _id_part(3) == 1
    found = language.language_of(language.train(docs.where(~held_out)), F.col("text"))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents as binary records and describe what was read back."""
    return (token_files.token_files(_table(spark, tables_dir, "documents"))
            .select("doc_id", "start", "n_tokens", "ids_crc32", "part", "offset", "length"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mix_documents(spark, _table(spark, tables_dir, "documents"), tables_dir).drop("copies", "source")


def mix_documents(spark: SparkSession, docs: DataFrame, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The mix of ``docs`` with labelled quality as sampling weight: good texts come first.

    The columns in ``keep`` are carried along.
    """
    labels = (_table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("label"))
              .withColumnRenamed("doc_id", "labelled_id"))
    weighed = (docs.select("doc_id", "text", "source", *keep).withColumn("size", mixing.word_count(F.col("text"))).drop("text")
               .join(labels, F.col("doc_id") == F.col("labelled_id"), "left")
               .withColumn("quality", F.when(F.col("label") == 0, 0.25).when(F.col("label") == 1, 1.0).otherwise(0.75)))
    return mixing.mix_to_targets(weighed, F.col("quality"), keep=keep)


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents whose text is the same but for white space, and which of them stays."""
    return exact_duplicates.exact_duplicates(_table(spark, tables_dir, "documents"))


def filter_order_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes from each language, in every order of applying them."""
    return filter_audit.filter_steps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
