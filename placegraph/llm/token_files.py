"""Token ids of documents as length-delimited binary records, with an offset index.

A record is framed so that a reader can check it and jump from one to the next:

    8 bytes  length of the payload, little-endian
    4 bytes  masked checksum of those 8 bytes
    payload  1 byte: 1 if the document has an id; 8 bytes: the id; 1 byte: bytes per token id;
             then the token ids, little-endian
    4 bytes  masked checksum of the payload
    1 byte   line feed

Records lie in ascending order of document id: part files hold consecutive ranges of ids, and
as many as the texts need at about ``PART_BYTES`` each, since a file is read back as a whole.
Spark's own file committer writes them, so a lost executor leaves no partial file and any
file system that Spark reaches will do. The index has one row per record (part, offset,
length) for reads in shuffled order.

Defined cases: a null text is encoded as an empty one; documents without id come first; rows
that repeat an id get a record each, in the order of a checksum of their texts, and may spread
over files; an empty table gives no records.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from placegraph.llm.storage import materialise
from placegraph.llm.token_counts import load_tokenizer, tokenizer_path
from placegraph.llm.words import WordCache
from placegraph.session import new_output_dir

DEFAULT_FILE = "word_bpe_49k.json"
PART_BYTES = 32 << 20
HEAD = struct.Struct("<QI")
DOCUMENT = struct.Struct("<?qB")
CHECKSUM = struct.Struct("<I")
INDEX = "part int, offset long, length long, doc_id long, in_part long, n_tokens long, ids_crc32 long"


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated and shifted: checksums of data that holds checksums would be weak."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record without its line feed, which the file writer adds."""
    length = struct.pack("<Q", len(payload))
    return length + CHECKSUM.pack(masked_checksum(length)) + payload + CHECKSUM.pack(masked_checksum(payload))


def unframe(data: bytes) -> Iterator[tuple[int, bytes]]:
    """(offset, payload) of each record; raises ValueError on damage."""
    at = 0
    while at < len(data):
        length, check = HEAD.unpack_from(data, at)
        if masked_checksum(data[at:at + 8]) != check:
            raise ValueError(f"damaged length at byte {at}")
        payload = data[at + HEAD.size:at + HEAD.size + length]
        if len(payload) != length or CHECKSUM.unpack_from(data, at + HEAD.size + length)[0] != masked_checksum(payload):
            raise ValueError(f"damaged record at byte {at}")
        yield at, payload
        at += HEAD.size + length + CHECKSUM.size + 1


class WordEncoder:
    """Token ids as bytes, for tokenizers that drop white space and fold case.

    No token spans white space there, so words are encoded apart and remembered. Folding A to
    Z first, and setting commas and full stops apart, makes more of them equal. The latter
    holds only where none of them follows another mark, since neighbouring marks form one word.
    """

    after_mark = re.compile(r"[,.](?<![^\W_\u0130][,.])(?<![ \n][,.])")  # U+0130 folds to a letter and a mark

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.id_type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache = WordCache(self._encode_apart)

    def _encode_apart(self, words: list[str]) -> list[bytes]:
        """Ids of each word; all are encoded as one text, which is cut where the words begin."""
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(encoded.ids, self.id_type).tobytes()
        token_starts = np.fromiter((start for start, _ in encoded.offsets), np.int64, len(encoded))
        word_starts = np.cumsum([0, *(len(w) + 1 for w in words)])
        cuts = (np.searchsorted(token_starts, word_starts) * self.id_type.itemsize).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, text: str) -> bytes:
        folded = text.encode().lower().decode()
        if any(name.lower() in folded for name in self.special):  # these are told by their exact case
            return self._encode_apart([text])[0]
        if not self.after_mark.search(folded):
            folded = folded.replace(",", " ,").replace(".", " .")
        return b"".join(self.cache.results(folded.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def document_record(doc_id: int | None, text: str | None, end_id: int, path: str) -> bytes:
    """The framed record of one document."""
    encoder = _encoder(path)
    end = np.array([end_id], encoder.id_type).tobytes()
    return frame(DOCUMENT.pack(doc_id is not None, doc_id or 0, encoder.id_type.itemsize) + encoder.encode(text or "") + end)


def record_ids(payload: bytes) -> tuple[int | None, np.ndarray]:
    """Document id and token ids of a record's payload."""
    has_id, doc_id, width = DOCUMENT.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(payload, f"<u{width}", offset=DOCUMENT.size)


def index_rows(part: int, content: bytes) -> list[tuple]:
    """Index rows of one part file, in the order of its records."""
    rows, before = [], 0
    for offset, payload in unframe(content):
        doc_id, ids = record_ids(payload)
        rows.append((part, offset, HEAD.size + len(payload) + CHECKSUM.size, doc_id, before, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
        before += len(ids)
    return rows


def picked_ids(content: bytes, places: list[dict]) -> list[tuple[int | None, np.ndarray]]:
    """Document id and token ids at each (offset, length) of a part file."""
    records = (next(unframe(content[p["offset"]:p["offset"] + p["length"]]))[1] for p in places)
    return [(doc_id, ids.astype(np.int64)) for doc_id, ids in map(record_ids, records)]


def write_sequences(docs: DataFrame, folder: str, end_id: int = 1, path: str | None = None, part_bytes: int = PART_BYTES,
                    id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the records to a new folder.

    Each part file takes about ``part_bytes`` of text, or a single longer one.
    """
    @F.arrow_udf("binary")
    def record(ids: pa.Array, texts: pa.Array) -> pa.Array:
        file = tokenizer_path(DEFAULT_FILE, path)
        return pa.array([document_record(i.as_py(), t.as_py(), end_id, file) for i, t in zip(ids, texts)], pa.binary())

    order = ["doc_id", F.crc32(F.encode("text", "UTF-8"))]
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange(total // part_bytes + 1, *order).sortWithinPartitions(*order)
     .select(record("doc_id", "text").cast("string").alias("value"))  # the bytes stay as they are
     .write.option("lineSep", "\n").text(folder))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read and check every record; one index row each, with a digest of its token ids.

    ``in_part`` counts the token ids before the record in its part file.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content in zip(batch["part"], batch["content"]):
                rows = index_rows(part.as_py(), content.as_py())
                if rows:
                    kinds = [pa.int32()] + [pa.int64()] * 6
                    names = [c.split()[0] for c in INDEX.split(", ")]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    part = F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("part")
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
            .select(part, "content").mapInArrow(scan, INDEX))


def read_sequences(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """(doc_id, ids) of the records that the given index rows point at, in any order."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, places in zip(batch["content"], batch["places"]):
                rows = picked_ids(content.as_py(), places.as_py())
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                                  pa.array([r[1] for r in rows], pa.list_(pa.int64()))], names=["doc_id", "ids"])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
             .select(F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("part"), "content"))
    places = index.groupBy("part").agg(F.collect_list(F.struct("offset", "length")).alias("places"))
    return files.join(places, "part").select("content", "places").mapInArrow(pick, "doc_id long, ids array<long>")


def token_files(docs: DataFrame, folder: str | None = None, end_id: int = 1, path: str | None = None,
                part_bytes: int = PART_BYTES) -> DataFrame:
    """Write the documents' records, store their index, and return it with global positions.

    Columns: those of the index, and ``start``, the token ids of all documents before.
    """
    spark = docs.sparkSession
    folder = folder or new_output_dir(spark, "token-files")
    write_sequences(docs, folder, end_id, path, part_bytes)
    index = materialise(read_index(spark, folder), "token-index")
    earlier = Window.partitionBy(F.lit(1)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
             .select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before")))
    return index.join(parts, "part").withColumn("start", F.col("before") + F.col("in_part")).drop("before")
