"""Shard assignment through fixed virtual slots and a versioned slot-to-shard map.

Every record hashes into one of a few thousand slots that never change. Bytes and rows are
summed per slot, and a small map places slots on shards: the heaviest slot goes to the
lightest shard, and so on, so shard sizes come out nearly equal. Adding shards makes a new
version of the map in which slots move to the new shards only; records are never rehashed.

Defined cases: a record without id hashes by its text; records equal in id share a slot; a
null text counts as one byte; an empty table gives a map of empty slots and no rows.
Everything runs as DataFrame expressions; the map has one row per slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

SLOTS = 4096


def slot_of(record_id: Column, text_crc32: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record, from its id or, without one, from its text."""
    key = F.coalesce(record_id.cast("string"), F.concat(F.lit("text "), F.coalesce(text_crc32, F.lit(0)).cast("string")))
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def sized_records(docs: DataFrame, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot): size is the text's UTF-8 bytes plus one."""
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.encode(F.col(text_col), "UTF-8").alias("raw"))
    return (narrow.select("doc_id",
                          (F.coalesce(F.octet_length("raw"), F.lit(0)) + 1).cast("long").alias("size"),
                          F.crc32(F.coalesce("raw", F.lit("").cast("binary"))).alias("text_crc32"))
            .withColumn("virtual_slot", slot_of(F.col("doc_id"), F.col("text_crc32"), slots)))


def slot_totals(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(virtual_slot, bytes, n_rows) for every slot, also those without records."""
    used = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n_rows"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return (every.join(used, "virtual_slot", "left")
            .select("virtual_slot", F.coalesce("bytes", F.lit(0)).alias("bytes"), F.coalesce("n_rows", F.lit(0)).alias("n_rows")))


def balanced_map(totals: DataFrame, shards: int) -> DataFrame:
    """Version 1 of the map: (version, virtual_slot, shard, bytes, n_rows).

    All slots fit in one row, so the greedy placement is a fold over an array: the next
    heaviest slot goes to the shard with the fewest bytes so far.
    """
    slot = F.struct((-F.col("bytes")).alias("less"), F.col("virtual_slot"), F.col("n_rows"))
    heaviest_first = totals.agg(F.array_sort(F.collect_list(slot)).alias("slots"))
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
                     F.array().cast("array<int>").alias("shards"))

    def place(done: Column, item: Column) -> Column:
        lightest = F.array_position(done["loads"], F.array_min(done["loads"])).cast("int") - 1
        loads = F.transform(done["loads"], lambda load, i: F.when(i == lightest, load - item["less"]).otherwise(load))
        return F.struct(loads.alias("loads"), F.array_append(done["shards"], lightest).alias("shards"))

    placed = heaviest_first.select("slots", F.aggregate("slots", start, place)["shards"].alias("shards"))
    return (placed.select(F.explode(F.arrays_zip("slots", "shards")).alias("at"))
            .select(F.lit(1).alias("version"), F.col("at.slots.virtual_slot").alias("virtual_slot"),
                    F.col("at.shards").alias("shard"), (-F.col("at.slots.less")).alias("bytes"),
                    F.col("at.slots.n_rows").alias("n_rows")))


def add_shard(slot_map: DataFrame) -> DataFrame:
    """The next version of one map version, with one more shard.

    Each old shard hands over its lightest slots until it is down to the new mean, so slots
    move to the new shard only and every shard stays near the mean.
    """
    one = Window.partitionBy(F.lit(1))
    by_weight = Window.partitionBy("shard").orderBy("bytes", "virtual_slot").rowsBetween(Window.unboundedPreceding, 0)
    n_new = F.max("shard").over(one) + 1
    surplus = F.sum("bytes").over(Window.partitionBy("shard")) - F.sum("bytes").over(one) / (n_new + 1)
    moves = F.sum("bytes").over(by_weight) - F.col("bytes") / 2 <= surplus
    return slot_map.select((F.col("version") + 1).alias("version"), "virtual_slot",
                           F.when(moves & (F.col("bytes") > 0), n_new).otherwise(F.col("shard")).alias("shard"), "bytes", "n_rows")


def save_map(slot_map: DataFrame, folder: str) -> None:
    """Append the map's version to the folder that holds all versions."""
    slot_map.coalesce(1).write.mode("append").partitionBy("version").parquet(folder)


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """One stored version of the map, by default the newest."""
    versions = spark.read.parquet(folder)
    wanted = version if version is not None else versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == wanted)


def place_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Each record with its shard and its position in the shard, counted from 0 without gaps.

    A record's position is the number of rows in earlier slots of its shard plus its rank in
    its own slot, so no task ever orders a whole shard.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    places = slot_map.select("virtual_slot", "shard", F.col("version").alias("map_version"),
                             F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)).alias("first"))
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (records.join(F.broadcast(places), "virtual_slot")  # one row per slot
            .withColumn("position", F.col("first") + F.row_number().over(in_slot) - 1).drop("first"))
