"""Sums of Jaccard similarities over many POIs, estimated without building pairs.

A random hash function orders all categories; the category of a POI that comes first is its
leader. Two POIs have the same leader with a probability equal to their Jaccard similarity
(Broder, 1997). So for a POI, the number of members of a group that share its leader, averaged
over many functions, estimates the sum of its similarities to the group. Those numbers come from
one table per group, with a place for each category and function, however many POIs there are.

Sums for many groups at once are looked up in blocks of POIs (:func:`with_estimates`). Each block is counted into a table of its own, the tables are added
up, and every block then looks its POIs up in the sums. Only POIs with their categories and
these tables are shuffled, never a row for a POI and a function. Sums over all POIs, which are one
group, take a plain join on the leader (:func:`leaders`, :func:`sums_per_leader`, :func:`shared`).

The error of a mean similarity falls with the square root of the number of functions.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F

from placegraph.sinks.writers import materialise

HASHES = 256
#: POIs in a block, about.
BLOCK = 200_000
#: Numbers per function in a table of sums: categories times groups that share the table, about.
PLACES = 1 << 15
#: Tasks for the blocks, at most.
TASKS = 4000
_ROWS_AT_ONCE = 4096
#: Groups in which the tables of the blocks are added up, for each part.
_SHARES = 16

# the functions below travel to the Python workers by value, so executors need no installed copy
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def category_keys(pois: DataFrame, seed: int = 17) -> DataFrame:
    """(poi_id, keys): 64-bit hashes of the names of a POI's categories. POIs without categories give no row."""
    keys = F.array_distinct(F.transform(F.array_distinct("categories"), lambda c: F.xxhash64(c, F.lit(seed))))
    return pois.select("poi_id", keys.alias("keys")).where(F.size("keys") > 0)


def category_orders(keyed: DataFrame, hashes: int = HASHES) -> DataFrame:
    """(category, places): where each function puts a category; the smallest place comes first."""
    numbers = F.sequence(F.lit(0), F.lit(hashes - 1))
    return (keyed.select(F.explode("keys").alias("category")).distinct()
            .select("category", F.transform(numbers, lambda h: F.xxhash64("category", h)).alias("places")))


def _column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table[name].chunks)


def _ranked(orders: pa.Table) -> np.ndarray:
    """For each function (rows), the categories' row numbers in its order."""
    places = _column(orders, "places").flatten().to_numpy().reshape(orders.num_rows, -1)
    return np.argsort(places.T, axis=1, kind="stable")


def _leaders(keys: pa.ListArray, categories: np.ndarray, ranked: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Slices of the POIs, with the rank of each POI's leader (columns) in the order of each function (rows)."""
    rank = np.empty(ranked.shape[::-1], dtype=np.min_scalar_type(len(categories)))
    np.put_along_axis(rank, ranked.T, np.arange(len(categories), dtype=rank.dtype)[:, None], axis=0)
    by_name = np.argsort(categories)
    held = by_name[np.searchsorted(categories, keys.flatten().to_numpy(), sorter=by_name)]
    lengths = keys.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    for start in range(0, len(keys), _ROWS_AT_ONCE):
        part = slice(start, min(start + _ROWS_AT_ONCE, len(keys)))
        longest = np.argsort(-lengths[part], kind="stable")
        at, left = starts[part][longest], lengths[part][longest]
        first = rank[held[at]]
        for k in range(1, left[0]):
            more = np.searchsorted(-left, -k)  # POIs with more than k categories
            np.minimum(first[:more], rank[held[at[:more] + k]], out=first[:more])
        led = np.empty((len(ranked), len(at)), dtype=np.int64)
        led[:, longest] = first.T
        yield part, led


def _counted(rows: pa.Table, orders: pa.Table) -> pa.Table:
    """For each category, the sums of ``value`` over the POIs that it leads, by function and slot."""
    if not rows.num_rows:
        return _TABLES.empty_table()
    width, categories, ranked = rows["slots"][0].as_py(), orders["category"].to_numpy(), _ranked(orders)
    slot, value = rows["slot"].to_numpy(), rows["value"].to_numpy()
    by_rank = np.zeros((len(ranked), len(categories) * width))
    for part, led in _leaders(_column(rows, "keys"), categories, ranked):
        for h, at in enumerate(led * width + slot[part]):
            np.add.at(by_rank[h], at, value[part])
    sums = np.empty((len(ranked), len(categories), width))
    np.put_along_axis(sums, ranked[:, :, None], by_rank.reshape(sums.shape), axis=1)
    return _packed(rows["part"][0].as_py(), categories, sums)


def _packed(part: int, categories: np.ndarray, sums: np.ndarray) -> pa.Table:
    """One row per category with the sums other than zero, and their numbers when functions and slots are counted on."""
    found = np.ascontiguousarray(sums.transpose(1, 0, 2)).reshape(len(categories), -1)
    row, at = np.nonzero(found)
    starts = pa.array(np.searchsorted(row, np.arange(len(categories) + 1)), pa.int32())
    lists = [pa.ListArray.from_arrays(starts, pa.array(values)) for values in (at.astype(np.int32), found[row, at])]
    same = [pa.array(np.full(len(categories), number)) for number in (part, len(sums), sums.shape[2])]
    return pa.table([same[0], pa.array(categories), *same[1:], *lists], schema=_TABLES)


def _unpacked(tables: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The categories of packed rows, and their sums by function, category and slot; rows of one category are added up."""
    categories, row = np.unique(tables["category"].to_numpy(), return_inverse=True)
    width, hashes = tables["slots"][0].as_py(), tables["hashes"][0].as_py()
    at = _column(tables, "at")
    function, slot = np.divmod(at.flatten().to_numpy(), width)
    place = (function * len(categories) + np.repeat(row, at.value_lengths().to_numpy())) * width + slot
    sums = np.bincount(place, _column(tables, "sums").flatten().to_numpy(), hashes * len(categories) * width)
    return categories, sums.reshape(hashes, len(categories), width)


_TABLES = pa.schema([("part", pa.int64()), ("category", pa.int64()), ("hashes", pa.int64()), ("slots", pa.int64()), ("at", pa.list_(pa.int32())), ("sums", pa.list_(pa.float64()))])
_TABLE_COLUMNS = "part long, category long, hashes long, slots long, at array<int>, sums array<double>"


def _per_block(rows: DataFrame, tables: DataFrame, work: Callable, schema: str) -> DataFrame:
    """What ``work`` makes of each block of the ``rows`` of a part, together with all ``tables`` of that part."""
    parts = rows.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / F.lit(float(BLOCK))).alias("_blocks"))
    # a stated number of partitions: the blocks are small in bytes but not in work
    tasks = min(TASKS, 4 * int(parts.agg(F.sum("_blocks")).first()[0] or 1))
    dealt = rows.join(parts, "part").withColumn("_block", F.pmod(F.xxhash64("poi_id"), F.col("_blocks")))
    # columns get new identities, so that both sides of the grouped join may stem from the same rows
    every = parts.select(F.col("part").alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_block"))
    fresh = tables.select(*[F.col(c).alias(c) for c in tables.columns])
    copied = fresh.join(every, "part") if "part" in tables.columns else every.crossJoin(fresh)
    left, right = (side.repartition(tasks, "part", "_block").groupBy("part", "_block") for side in (dealt, copied))
    return left.cogroup(right).applyInArrow(work, schema)


def leader_sums(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """(part, category, hashes, slots, at, sums, places): the tables of sums, with a row for every category of ``orders``.

    ``rows`` has (poi_id, keys, part, slot, slots, value): the value counts in that slot, out of
    ``slots`` from 0 on, of the table ``part``. ``sums`` leaves out zeros; ``at`` has their places.
    """
    def added(tables: pa.Table) -> pa.Table:
        return _packed(tables["part"][0].as_py(), *_unpacked(tables))

    counted = _per_block(rows, orders, lambda left, right: _counted(left, right), _TABLE_COLUMNS)
    total = counted.groupBy("part", F.pmod("category", F.lit(_SHARES))).applyInArrow(added, _TABLE_COLUMNS)
    return materialise(total, "leader_sums").join(orders, "category")


def _estimates(rows: pa.Table, tables: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Slices of the POIs, with the estimated sum for each POI (rows) and slot (columns), its own value included."""
    tables = tables.sort_by("category")
    categories, sums = _unpacked(tables)
    ranked = _ranked(tables)
    by_rank = np.take_along_axis(sums, ranked[:, :, None], axis=1)
    for part, led in _leaders(_column(rows, "keys"), categories, ranked):
        total = np.zeros((led.shape[1], sums.shape[2]))
        for h, at in enumerate(led):
            total += by_rank[h].take(at, axis=0)
        yield part, total / len(sums)


def with_estimates(rows: DataFrame, tables: DataFrame, use: Callable, schema: str) -> DataFrame:
    """What ``use(rows, tables, estimates)`` makes of blocks of ``rows``, which have (poi_id, keys, part) and more columns.

    ``tables`` are those of :func:`leader_sums`, with further columns if ``use`` needs any.
    ``estimates`` has a line per row and a column per slot of the row's part: the sum of the slot's
    values, each times the similarity of its POI. The POI's own value is included.
    """
    def look_up(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [use(left.slice(part.start, part.stop - part.start), right, sums) for part, sums in _estimates(left, right)] if left.num_rows else []
        return pa.concat_tables(found) if found else empty

    empty = rows.sparkSession.createDataFrame([], schema).toArrow()
    return _per_block(rows, tables, look_up, schema)


def leaders(pois: DataFrame, hashes: int = HASHES, seed: int = 17) -> DataFrame:
    """(poi_id, category, functions): a POI's leaders, each with the numbers of the functions that it leads.

    ``category`` is a 64-bit hash of the name. POIs without categories give no rows.
    """
    keys = F.transform(F.array_distinct("categories"), lambda c: F.xxhash64(c, F.lit(seed)))
    numbers = F.sequence(F.lit(0), F.lit(hashes - 1))

    def first(h: Column) -> Column:
        return F.array_min(F.transform("_keys", lambda k: F.struct(F.xxhash64(k, h).alias("at"), k.alias("key"))))["key"]

    led = (pois.select("poi_id", keys.alias("_keys")).where(F.size("_keys") > 0)
           .select("poi_id", F.transform(numbers, first).alias("_led"))
           .select("poi_id", "_led", F.explode(F.array_distinct("_led")).alias("category")))
    return led.select("poi_id", "category", F.filter(numbers, lambda h: F.get("_led", h) == F.col("category")).alias("functions"))


def sums_per_leader(rows: DataFrame, group: list[str], value: Column, hashes: int = HASHES) -> DataFrame:
    """(*group, category, sums): for each function, the sum of ``value`` over the rows that the category leads."""
    each = (rows.select(*group, "category", value.cast("double").alias("_value"), F.explode("functions").alias("_h"))
            .groupBy(*group, "category", "_h").agg(F.sum("_value").alias("_sum")))
    # at most one entry for each function
    found = each.groupBy(*group, "category").agg(F.map_from_entries(F.collect_list(F.struct("_h", "_sum"))).alias("_sums"))
    filled = F.transform(F.sequence(F.lit(0), F.lit(hashes - 1)), lambda h: F.coalesce(F.try_element_at("_sums", h), F.lit(0.0)))
    return found.select(*group, "category", filled.alias("sums"))


def shared(functions: Column, sums: Column, hashes: int = HASHES) -> Column:
    """What one leader of a POI adds to the estimated sum, its own value included."""
    return F.aggregate(functions, F.lit(0.0), lambda total, h: total + F.get(sums, h)) / F.lit(float(hashes))
