"""Anonymised, merged and extracted triples of a few hand-made lines (names and phones are made up for the test)."""

import pytest
from pyspark.sql import functions as F

from placegraph.functions.masking import MASK_DELETE, shift_text
from placegraph.operators.anonymise import anonymise_dataset, anonymise_keywords, merge_sources
from placegraph.sources.ntriples import load_ntriples_folder, read_ntriples

B = "http://example.org/"
BASE = [
    f'<{B}id/poi/1/name> <{B}def#nameValue> "Ab/z é"@de .',
    f'<{B}id/poi/1/phone> <{B}def#contactValue> "+43-(1)-789" .',
    f'<{B}id/poi/1/address> <{B}def#postCode> "A-1010" .',
    f'<{B}id/poi/1/accuracy_info> <{B}def#accuracyValue> "4" .',
    f"<{B}id/poi/1> <{B}def#category> <{B}id/term/5> .",
    f'<{B}id/poi/1/photo> <{B}def#nameValue> "other entity" .',
    f'<{B}id/poi/12> <{B}def#number> "3"^^<http://www.w3.org/2001/XMLSchema#integer> .',
]
SECOND = [f'<{B}id/poi/1> <{B}hasRating> "4.5" .', f'<{B}id/poi/1> <{B}hasYelpCategory> "bar" .', f'<{B}id/poi/1> <{B}hasSentiment> "0.5" .']
TERMS = [f'<{B}id/term/5> <{B}def#termValue> "cafe"@en .', f'<{B}id/term/6> <{B}def#termValue> "bar"@en .']


@pytest.fixture()
def triples(spark):
    return lambda lines: read_ntriples(spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string"))


def test_base_dataset_is_masked(triples):
    found = {r.line_id: r for r in anonymise_dataset(triples(BASE)).collect()}
    assert set(found) == {0, 1, 2, 4, 5, 6}
    assert (found[0].object, found[0].lang, found[0].subject) == ("De2u00EC", "de", "http://anon.example.org/id/poi/1/name")
    assert found[1].object == "+764"
    assert found[2].object == "A-1010"
    assert found[4].object == "http://anon.example.org/id/term/5"


def test_keywords_are_masked_but_ratings_pass(triples):
    found = anonymise_keywords(triples(SECOND)).orderBy("line_id").collect()
    assert [r.object for r in found] == ["4.5", "edu", "0.5"]


def test_merge_keeps_every_base_row_and_two_predicates(triples):
    found = merge_sources(triples(BASE + BASE[:1]), triples(SECOND)).collect()
    assert sorted((r.source, r.line_id) for r in found) == [("base", i) for i in range(8)] + [("second", 0), ("second", 1)]
    assert {r.datatype for r in found} == {None}


def test_folder_names_each_source_and_skips_markers(spark, scratch):
    lines = [*BASE[:2], "# comment", "broken", f'<{B}a> <{B}b> "x y" .']
    rows = [(name, line) for name in ("007", "pois/a b=%.nt") for line in lines] + [("007", f"{BASE[4]}\r{BASE[4]}\r")]
    spark.createDataFrame(rows, "source_file string, line string").write.partitionBy("source_file").text(f"{scratch}/nt")
    for marker in ("load_SUCCESS", "part.crc"):
        with open(f"{scratch}/nt/source_file=007/{marker}", "w") as f:
            f.write(BASE[0])
    found = load_ntriples_folder(spark, f"{scratch}/nt").collect()
    assert sorted(r.source_file for r in found) == ["007"] * 5 + ["pois/a b=%.nt"] * 3
    assert sum(r.object == "x y" for r in found) == 2


def test_shifted_text_has_four_hex_digits_for_each_utf16_unit(spark):
    texts = ["abc 12", "é日", "a😀b", "x/y.z", "\n", ""]

    def shifted(text):
        raw = text.encode("utf-16-be")
        codes = [int.from_bytes(raw[i:i + 2]) + 3 for i in range(0, len(raw), 2)]
        return "".join(c for c in "".join(chr(c) if c <= 127 else f"u{c:04X}" for c in codes) if c not in MASK_DELETE)

    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", shift_text(F.col("text")).alias("masked")).collect()
    assert {r["text"]: r["masked"] for r in rows} == {t: shifted(t) for t in texts}


def test_files_without_name_keep_an_empty_one(spark, scratch):
    line = "<http://a.example/s> <http://a.example/p> <http://a.example/o> ."
    spark.createDataFrame([("", line), ("x/y.nt", line)], "source_file string, line string").write.partitionBy("source_file").text(f"{scratch}/unnamed")
    assert sorted(r["source_file"] for r in load_ntriples_folder(spark, f"{scratch}/unnamed").collect()) == ["", "x/y.nt"]
