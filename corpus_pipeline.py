"""Prepare a corpus for training: five stages from raw documents to shards.

Each stage takes the session, the documents that the stage before it kept, and the dataset
folder. All but the last return documents with their columns unchanged: a stage that adds columns
on its way packs the document's own ones together first, so their names never clash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from placegraph.llm import decontaminate, language, simhash
from placegraph.llm.queries import mix_documents, shard_rows
from placegraph.llm.storage import materialise
from placegraph.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language can be told; texts that are null or hold no letter go.

    Without any labelled text no language can be learned; then every text with a letter stays.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (docs.select(F.struct("*").alias("doc"), language.language_of(model, F.col("text")).alias("found"))
            .where(F.col("found.lang") != language.UNDETERMINED).select("doc.*"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Documents without id come last. Rows that share an id but not the text are judged apart;
    of rows that share both, one stays.
    """
    key = ["id", "text_hash"]
    keyed = docs.select(F.struct("*").alias("doc"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), F.xxhash64("text").alias("text_hash"))
    groups = simhash.near_duplicates(keyed.select("doc.text", F.struct(*key).alias("key")), id_col="key")
    kept = materialise(groups.where(F.col("doc_id") == F.col("component_id")).groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
                       .select("doc_id.*", "rows"), "duplicate-groups")
    # merge joins at every size: the kept ids grow with the documents. Both read one shuffle of the texts
    single = keyed.join(kept.where("rows = 1").hint("merge"), key)
    repeated = keyed.join(kept.where("rows > 1").hint("merge"), key).dropDuplicates(key)
    return single.unionByName(repeated).select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more.

    Null and empty texts hold no passage and stay; rows that repeat an id are judged by their own texts.
    """
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    bad = materialise(decontaminate.contamination(docs, benchmark).where("contaminated")
                      .select(F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash")), "contaminated")
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs["text"]) == bad["bad_hash"]), "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target shares of words.

    Rows that share an id, or have none, are told apart by source and text; the stages before
    leave no two rows that are alike in id and text.
    """
    hashed = docs.select(F.struct("*").alias("doc"), "doc_id", "source", F.xxhash64("text").alias("text_hash"))
    copies = materialise(mix_documents(spark, hashed.select("doc_id", "source", "text_hash", "doc.text"), tables_dir, keep=("text_hash",))
                         .groupBy(F.col("doc_id").alias("mixed_id"), F.col("source").alias("mixed_source"), F.col("text_hash").alias("mixed_hash"))
                         .agg(F.max("copies").alias("copies")).where("copies > 0"), "mix")
    same = (hashed["doc_id"].eqNullSafe(copies["mixed_id"]) & hashed["source"].eqNullSafe(copies["mixed_source"])
            & (hashed["text_hash"] == copies["mixed_hash"]))
    # a merge join at every size: the table of copies grows with the documents, so it is never broadcast
    return hashed.join(copies.hint("merge"), same).select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shard and position of every row of the finished corpus, also of rows without id or text and of repeated ones."""
    return shard_rows(docs, shards=8)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over the documents of a dataset folder, each written before the next."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, tables_dir)
        if number < len(STAGES) - 1:
            docs = materialise(docs, f"corpus-{name.replace(' ', '-')}")
    return docs
