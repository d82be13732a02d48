"""Operators with one right answer, against plain Python on small made-up documents."""

import hashlib
import os
import random
import re
import string
import zlib

import numpy as np
import pytest
import xxhash

from placegraph.llm import decontaminate, mixing, secret_scan, sharding, simhash, token_counts, token_files
from pyspark.sql import functions as F

EMPTY = "doc_id long, text string, lang string, source string"


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_contamination_matches_a_scan_of_all_windows(spark, texts):
    passage = " ".join(f"rare{i} word" for i in range(10))
    texts = texts | {60: f"Start. {passage.upper()} end", 61: passage, 62: "a short item here", 63: "short item"}
    items = {"a": passage, "b": "Short, ITEM", "c": None, "d": "...", "e": passage + " more words after it"}
    docs = spark.createDataFrame(list(texts.items()) + [(61, passage)], "doc_id long, text string")
    found = decontaminate.contamination(docs, spark.createDataFrame(list(items.items()), "item_id string, text string"))
    assert found.count() == len(texts) + 1
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    split = {k: word.findall((t or "").encode().lower().decode()) for k, t in {**texts, **items}.items()}
    for doc_id, row in by_id(found).items():
        words, hit, held = split[doc_id], set(), set()
        for item in items:
            n = min(13, len(split[item]))
            windows = {tuple(split[item][i:i + n]) for i in range(len(split[item]) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    held.add(item)
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(held))
        assert row["contaminated"] == (bool(hit) and len(hit) * 20 >= len(words))


def test_fingerprint_groups_match_all_pairs(spark, docs, texts):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            group[i] = min(group[j] for j in texts if bin(prints[i] ^ prints[j]).count("1") <= 2)
    for doc_id, row in by_id(simhash.near_duplicates(docs)).items():
        assert (row["fingerprint"] % (1 << 64), row["component_id"]) == (prints[doc_id], group[doc_id])


@pytest.mark.parametrize("distance", [1, 2, 3, 4, 5])
def test_links_find_every_close_pair(spark, distance):
    draw = np.random.default_rng(distance)
    values = {int(x) for x in draw.integers(-1 << 63, (1 << 63) - 1, 30)}
    for value in list(values):
        for _ in range(8):
            flips = draw.choice(64, draw.integers(1, 7), replace=False)
            near = (value % (1 << 64)) ^ sum(1 << int(b) for b in flips)
            values.add(near - (1 << 64) if near >> 63 else near)
    found = {frozenset(r) for r in simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance).collect()}
    assert found == {frozenset((a, b)) for a in values for b in values if a < b and bin((a ^ b) % (1 << 64)).count("1") <= distance}


def test_token_counts_equal_the_library(docs, texts):
    tokenizer = token_counts.load_tokenizer(token_counts.tokenizer_path(token_counts.DEFAULT_FILE))
    for doc_id, row in by_id(token_counts.count_tokens(docs)).items():
        assert row["n_tokens"] == len(tokenizer.encode(texts[doc_id] or "", add_special_tokens=False))


def test_spliced_chunks_equal_one_encoding():
    counter = token_counts.TokenCounter(token_counts.tokenizer_path(token_counts.DEFAULT_FILE), chunk=150, overlap=64)
    for text in ["don't  stop\n\n\nnow <|endoftext|> 12,000 " * 40, "x" * 2000, " " * 900, "日本語😀" * 200, "a<|endoftext|>" * 90]:
        assert counter.count_spliced(text) == len(counter.tokenizer.encode(text, add_special_tokens=False))


def test_token_files_read_back_in_order(spark, docs, texts, scratch):
    folder = os.path.join(scratch, "records")
    index = token_files.token_files(docs, folder)
    tokenizer = token_counts.load_tokenizer(token_counts.tokenizer_path(token_files.DEFAULT_FILE))
    want = {i: tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [1] for i in sorted(texts)}
    rows, start = by_id(index), 0
    for doc_id, ids in want.items():
        row = rows[doc_id]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    picked = token_files.read_sequences(spark, folder, index.where("doc_id in (48, 3, 40)")).collect()
    assert {r["doc_id"]: r["ids"] for r in picked} == {i: want[i] for i in (48, 3, 40)}


def test_part_files_stay_small_also_without_ids(spark, scratch):
    """Four shuffle partitions are set here; the files' number follows the texts instead."""
    docs = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.col("id")).alias("doc_id"), F.concat(F.lit("text "), F.repeat(F.col("id").cast("string"), 20)).alias("text"))
    folder = os.path.join(scratch, "records")
    index = token_files.token_files(docs, folder, part_bytes=20_000).cache()
    sizes = [os.path.getsize(os.path.join(folder, name)) for name in os.listdir(folder) if name.startswith("part-")]
    assert len(sizes) > 8 and max(sizes) < 3 * sum(sizes) / len(sizes)
    assert index.where("doc_id is null").select("part").distinct().count() > 4
    assert index.count() == 3000 and index.where("doc_id is not null").select("doc_id").distinct().count() == 1000
    rows = index.orderBy("part", "offset").collect()
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:i]) for i in range(len(rows))]


def test_damaged_records_are_told():
    data = token_files.frame(b"payload") + b"\n"
    assert [p for _, p in token_files.unframe(data * 2)] == [b"payload"] * 2
    for at in (0, 9, 14, len(data) - 2):
        broken = bytearray(data)
        broken[at] ^= 1
        with pytest.raises(ValueError):
            list(token_files.unframe(bytes(broken)))


def test_secrets_keep_rule_finds_and_add_random_runs(spark):
    """The credentials here are made up for the test."""
    key = hashlib.sha256(b"made up").hexdigest()
    texts = {1: f'x Password: "{key[:20]}" y', 2: "é AKIA" + "ABCDEFGH23456789 token=short", 3: None, 4: "api_key = qK7zP0vX9LmR2tYw8BnC4d here",
             5: "see Zx81QpLm09VbTr55KwYd72Hs now", 6: "an internationalisationframework here"}
    draw = random.Random(5)
    syllable = [c + v for c in "bcdfghjklmnpqrstvwxyz" for v in "aeiou"]
    texts[7] = " ".join("".join("".join(draw.choices(syllable, k=3)).title() for _ in range(4)) for _ in range(2000))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    spans = {r["doc_id"]: r["s"] for r in secret_scan.find_secrets(docs).select("doc_id", secret_scan.span_list(F.col("spans")).alias("s")).collect()}
    assert spans == {1: "assign:2:33,hex:13:33", 2: "access:2:22", 3: "", 4: "assign:0:32", 5: "random:4:28", 6: "", 7: ""}


def test_random_keys_and_names_with_digits_are_told_apart_in_tables_of_any_size(spark):
    """The keys here are made up for the test."""
    draw = random.Random(8)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=32)) for _ in range(100)]
    names = ["customerAddress2Line", "report_2024_final_v2", "backup-20240115-daily", "parseIso8601Timestamp", "thumbnail_1024x768_small",
             "invoiceNumber000123", "Http2ConnectionPool", "quarter3RevenueSummary", "convertUtf8ToUtf16String", "release-candidate-12"]
    small = spark.createDataFrame([(0, " ".join(keys)), (1, " ".join(names))], "doc_id long, text string")
    plain = "internationalOrganisation theCustomerAddressBook someOtherLongerIdentifier "
    large = small.union(spark.range(2, 102).select("id", F.repeat(F.lit(plain), 2000)))
    for docs in (small, large):
        found = {r["doc_id"]: r["n"] for r in secret_scan.find_secrets(docs).where("doc_id < 2").select("doc_id", F.size("spans").alias("n")).collect()}
        assert found[0] >= 97 and found[1] == 0


def test_placeholders_and_patterns_are_no_secrets():
    """Made-up fillers of the kinds found in examples and data files."""
    ratios, draw = secret_scan.log_ratios(), random.Random(2)
    fillers = ["X" * 24, "x" * 20, "0" * 16, "QWERTYUIOPASDFGHJKL", "qwertyuiopasdfgh", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz0123456789",
               *("".join(draw.choices("ACGT", k=60)) for _ in range(20))]
    assert [f for f in fillers if secret_scan.looks_random(f, ratios, 0.5)] == []


def test_fingerprints_of_long_texts_are_summed_over_pieces():
    draw = random.Random(6)
    words = [str(draw.randrange(10 ** 6)) for _ in range(400_000)]
    hashes = np.array([xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)], np.uint64)
    want = sum(1 << b for b in range(64) if int((hashes >> np.uint64(b) & np.uint64(1)).sum()) * 2 > len(hashes))
    assert simhash.text_fingerprint("\n".join(words)) == want


def test_shards_are_even_and_growth_moves_slots_only_to_the_new_shard(spark, docs, texts, scratch):
    records = sharding.sized_records(docs.where("doc_id != 48"), slots=64)
    first = sharding.balanced_map(sharding.slot_totals(records, 64), 4)
    folder = os.path.join(scratch, "map")
    sharding.save_map(first, folder)
    sharding.save_map(sharding.add_shard(sharding.load_map(spark, folder)), folder)
    old = {r["virtual_slot"]: r["shard"] for r in sharding.load_map(spark, folder, 1).collect()}
    new = {r["virtual_slot"]: r["shard"] for r in sharding.load_map(spark, folder).collect()}
    assert len(old) == len(new) == 64 and all(new[s] in (old[s], 4) for s in old) and 4 in new.values()
    placed = sharding.place_records(records, sharding.load_map(spark, folder, 1)).collect()
    assert len(placed) == len(texts) - 1
    for shard in {r["shard"] for r in placed}:
        assert sorted(r["position"] for r in placed if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in placed)))


def test_mix_meets_targets_and_repeats_exactly(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 50 == 1, "small").when(F.col("id") % 7 == 2, None)
                                    .otherwise("mid").alias("source"), (F.col("id") % 40).alias("size"))
    rows = mixing.mix_to_targets(docs, weights=(1, 9, 2)).collect()
    assert sorted(rows) == sorted(mixing.mix_to_targets(docs.repartition(7), weights=(1, 9, 2)).collect())
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in rows}
    assert abs(sum(t for t, _ in targets.values()) - total) < 1e-6 and all(t <= 3 * s + 1e-6 for t, s in targets.values())
    for source, (target, _) in targets.items():
        assert abs(sum(r["taken"] for r in rows if r["source"] == source) - target) <= 40
    assert all(r["taken"] <= 3 * r["size"] for r in rows)


@pytest.mark.parametrize("text", ["", " ", "a", " a", "a ", "\n a\tb  c \r", "é b c", None])
def test_word_count_splits_at_ascii_white_space(spark, text):
    counted = spark.createDataFrame([(text,)], "text string").select(mixing.word_count(F.col("text"))).first()[0]
    assert counted == len((text or "").encode().split())


def test_empty_tables_give_no_rows(spark, scratch):
    none = spark.createDataFrame([], EMPTY)
    items = spark.createDataFrame([], "item_id string, text string")
    records = sharding.sized_records(none)
    for found in (decontaminate.contamination(none, items), simhash.near_duplicates(none), token_counts.count_tokens(none), secret_scan.find_secrets(none),
                  token_files.token_files(none), mixing.mix_to_targets(none.withColumn("size", F.lit(1))),
                  sharding.place_records(records, sharding.balanced_map(sharding.slot_totals(records), 8))):
        assert found.count() == 0
