"""Token counts with a digest cache.

A count depends only on a text and on the tokenizer's version, so counts are stored under
the digests of both. A run asks the cache with the documents' digests alone, encodes each
distinct text that is missing once, appends its count and reads all counts from the cache.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.storage import Workspace
from ledgerstar.llm.text_encoder import encoder, read_tokenizer, tokenizer_digest

CACHE_SCHEMA = "_content binary, n_tokens long"
SLICE_ROWS = 256
# Up to this many missing digests, 32 bytes each, are sent to every task.
BROADCAST_DIGESTS = 1_000_000


def _read_cache(docs: DataFrame, folder: str) -> DataFrame:
    spark = docs.sparkSession
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def _missing_texts(texts: DataFrame, folder: str) -> DataFrame | None:
    """Each distinct text (``_content``, ``_text``) that the cache lacks; None if it has them all.

    A few missing texts are picked out where they lie. Where most are missing, as in a first
    run, copies are merged within each partition before the texts move."""
    digests = texts.select("_content").distinct().join(_read_cache(texts, folder).select("_content"), "_content", "left_anti")
    digests = Workspace(texts.sparkSession, "token-counts").pin(digests, "missing")
    count = digests.count()
    if not count:
        return None
    once = F.first("_text").alias("_text")
    if count <= BROADCAST_DIGESTS:
        return texts.join(F.broadcast(digests), "_content", "left_semi").groupBy("_content").agg(once)
    return texts.groupBy("_content").agg(once).join(digests, "_content", "left_semi")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``n_bytes`` (UTF-8) and ``n_tokens``.

    Null texts count as empty and have no tokens. Repeated rows are all returned. Texts are
    encoded whole, without begin, end or added special tokens. ``cache_dir`` is a shared
    folder that keeps counts between runs, one subfolder per tokenizer version; it may start
    out missing. Columns of ``docs`` named like a result column are replaced."""
    tokenizer_json = read_tokenizer(tokenizer_path)
    folder = f"{cache_dir.rstrip('/')}/{tokenizer_digest(tokenizer_json)}"
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(shared.value, len)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                n = enc.encode(part["_text"].to_pylist(), sum)
                yield pa.RecordBatch.from_arrays(
                    [part["_content"].cast(pa.binary()), pa.array(n, pa.int64())], names=["_content", "n_tokens"]
                )

    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.unhex(F.sha2(text, 256))
    texts = docs.select(content.alias("_content"), text.alias("_text"))
    missing = _missing_texts(texts, folder)
    if missing is not None:
        missing.mapInArrow(counts, CACHE_SCHEMA).write.mode("append").parquet(folder)

    kept = [docs[c] for c in docs.columns if c not in (text_col, "n_bytes", "n_tokens")]
    keyed = docs.select(*kept, F.octet_length(text).cast("long").alias("n_bytes"), content.alias("_content"))
    # Runs that overlap in time may both store a text; its count is the same in both.
    stored = _read_cache(docs, folder).groupBy("_content").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(stored, "_content", "left").drop("_content")
