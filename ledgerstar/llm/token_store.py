"""Token ids as compressed documents with random access.

Layout of a store, all written by Spark as Parquet so that a lost task leaves nothing behind:

* ``dictionary``: one row, a zstandard dictionary trained on serialized id arrays. Short
  documents compress badly alone; a shared dictionary gives them a common history.
* ``chunks``: documents in ascending id order. A row holds some thousand documents, each
  compressed on its own into ``payload``, with the index to cut one out: ``doc_ids``,
  ``ends`` (byte offsets) and ``sizes`` (ids), and the dictionary's hash.
* ``parts``: the number of ids before each range of documents.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.llm.text_encoder import encoder, read_tokenizer, to_bytes

# The dictionary is fitted on at most this many documents, chosen by a hash of their ids; it
# only affects compression, never the ids, which cover every document.
DICTIONARY_DOCUMENTS = 1_000
DICTIONARY_BYTES = 64 * 1024
CHUNK_BYTES = 4 * 1024 * 1024
CHUNK_DOCUMENTS = 4_096
SLICE_ROWS = 256
CHUNKS = (
    "part int, chunk int, start long, first_doc long, last_doc long, doc_ids array<long>, "
    "sizes array<long>, ends array<long>, payload binary, dictionary_sha256 string"
)


def _encoded(batch: pa.RecordBatch, tokenizer_json: str, end_id: int | None) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc id, part, ids as bytes) of each row; the end id closes each document."""
    enc, tail = encoder(tokenizer_json, to_bytes), b"" if end_id is None else to_bytes([end_id])
    for at in range(0, batch.num_rows, SLICE_ROWS):
        rows = batch.slice(at, SLICE_ROWS)
        ids = enc.encode(rows["text"].to_pylist(), b"".join)
        yield from zip(rows["doc_id"].to_pylist(), rows["part"].to_pylist(), (x + tail for x in ids), strict=True)


def _dictionary_sample(docs: DataFrame) -> DataFrame:
    """The documents whose ids have the smallest hashes. The hashes are ranked without the texts,
    so that only the chosen texts leave their partitions."""
    place = F.xxhash64("doc_id")
    last = docs.select(place.alias("place")).orderBy("place").limit(DICTIONARY_DOCUMENTS).agg(F.max("place")).first()[0]
    return docs.where(place <= F.lit(last).cast("long")).limit(DICTIONARY_DOCUMENTS)


def _train_dictionary(docs: DataFrame, tokenizer, end_id: int | None) -> bytes:
    """A dictionary from a bounded sample; empty when there is too little to learn from."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = sorted(ids for b in batches for _, _, ids in _encoded(b, tokenizer.value, end_id))
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except (zstandard.ZstdError, ValueError):
            trained = b""
        yield pa.RecordBatch.from_arrays([pa.array([trained], pa.binary())], names=["dictionary"])

    rows = _dictionary_sample(docs).withColumn("part", F.lit(0)).coalesce(1).mapInArrow(train, "dictionary binary").collect()
    return bytes(rows[0]["dictionary"]) if rows else b""


def write_token_store(docs: DataFrame, tokenizer_path: str, target: str, end_id: int | None = None) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) into a new store at ``target``.

    Null texts are empty: only the end id. Null ids come first; rows that repeat an id are
    all kept, in the order of their texts. An empty table gives an empty store."""
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    trained = _train_dictionary(docs, tokenizer, end_id)
    digest = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(digest, trained)], "dictionary_sha256 string, dictionary binary").coalesce(1).write.parquet(
        f"{target}/dictionary"
    )
    shared = spark.sparkContext.broadcast(trained)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = zstandard.ZstdCompressionDict(shared.value) if shared.value else None
        compressor = zstandard.ZstdCompressor(level=1, dict_data=data)
        start = number = part = 0
        ids, sizes, frames = [], [], []

        def chunk() -> pa.RecordBatch:
            row = {
                "part": part, "chunk": number, "start": start, "first_doc": ids[0], "last_doc": ids[-1], "doc_ids": ids,
                "sizes": sizes, "ends": np.cumsum([len(f) for f in frames]).tolist(), "payload": b"".join(frames),
                "dictionary_sha256": digest,
            }
            return pa.RecordBatch.from_pylist([row], schema=CHUNKS_ARROW)

        held = 0
        for batch in batches:
            for doc_id, part, raw in _encoded(batch, tokenizer.value, end_id):
                frame = compressor.compress(raw)
                ids.append(doc_id)
                sizes.append(len(raw) // 4)
                frames.append(frame)
                held += len(frame)
                if held >= CHUNK_BYTES or len(ids) >= CHUNK_DOCUMENTS:
                    yield chunk()
                    start, number, held = start + sum(sizes), number + 1, 0
                    ids, sizes, frames = [], [], []
        if ids:
            yield chunk()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(pack, CHUNKS).write.option(
        "compression", "none"
    ).parquet(f"{target}/chunks")
    # One row per range of documents, so the running sum is over a bounded table.
    totals = _chunks(spark, target).groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long").alias("base")).write.parquet(f"{target}/parts")


CHUNKS_ARROW = pa.schema(
    [
        ("part", pa.int32()), ("chunk", pa.int32()), ("start", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
        ("payload", pa.binary()), ("dictionary_sha256", pa.string()),
    ]
)


def _chunks(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(CHUNKS).parquet(f"{store}/chunks")


def _dictionary(spark: SparkSession, store: str):
    return spark.sparkContext.broadcast(spark.read.parquet(f"{store}/dictionary").first().asDict())


def _frames(row: dict, shared: dict) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc id, number of ids, ids as bytes) of the documents of one chunk."""
    if row["dictionary_sha256"] != shared["dictionary_sha256"]:
        raise ValueError("the chunk was written with another dictionary")
    data = zstandard.ZstdCompressionDict(bytes(shared["dictionary"])) if shared["dictionary"] else None
    reader, at = zstandard.ZstdDecompressor(dict_data=data), 0
    for doc_id, n, end in zip(row["doc_ids"], row["sizes"], row["ends"], strict=True):
        yield doc_id, n, reader.decompress(row["payload"][at:end])
        at = end


def read_documents(spark: SparkSession, store: str, doc_ids: list[int]) -> dict[int, np.ndarray]:
    """The ids of a few documents: only chunks whose range holds one of them are read, and
    only the wanted documents are decompressed."""
    shared = _dictionary(spark, store).value
    data = zstandard.ZstdCompressionDict(bytes(shared["dictionary"])) if shared["dictionary"] else None
    reader, out = zstandard.ZstdDecompressor(dict_data=data), {}
    for wanted in doc_ids:
        inside = F.lit(wanted).between(F.col("first_doc"), F.col("last_doc")) & F.array_contains("doc_ids", wanted)
        at = F.array_position("doc_ids", wanted).cast("int")
        begin = F.when(at > 1, F.get("ends", at - 2)).otherwise(0)
        frame = F.substring("payload", begin + 1, F.get("ends", at - 1) - begin)
        for row in _chunks(spark, store).where(inside).select(frame.alias("frame")).take(1):
            out[wanted] = np.frombuffer(reader.decompress(bytes(row["frame"])), "<u4")
    return out


def token_digests(spark: SparkSession, store: str) -> DataFrame:
    """One row per stored document, read back from the files: ``doc_id``, ``start`` (ids of
    all documents before it), ``n_tokens`` and ``ids_crc32`` over its ids' bytes."""
    shared = _dictionary(spark, store)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                found = [(d, n, zlib.crc32(raw)) for d, n, raw in _frames(row, shared.value)]
                ids, sizes, sums = zip(*found, strict=True)
                starts = row["start"] + np.cumsum([0, *sizes[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(ids), pa.int32()), pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                    names=["part", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    found = _chunks(spark, store).mapInArrow(unpack, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    parts = spark.read.parquet(f"{store}/parts")
    return found.join(parts, "part").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
