"""Corpus jobs over a folder of tables (``documents``, ``benchmark``, ``labels``).

Each takes (spark, tables_dir), runs one operator of this package over the whole table and
returns one row per document. Tokenizer files are found in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm import decontamination, line_quality, near_duplicates, piece_codec, quality_rules, sharding, source_mix, surrogates, token_counts, token_store
from ledgerstar.llm.storage import Workspace, table
from ledgerstar.plans.store import shared_root

TOKEN_LIMIT = 1024
SHARDS = 24
END_OF_DOCUMENT = 1
QUALITY_LIMIT = 0.3
# A fifth of all documents, by a checksum of their ids, never teaches a model.
HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 5 = 0"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document inside passages of the benchmark, and the items they are from."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(docs, table(spark, tables_dir, "benchmark"), Workspace(spark, "benchmark-overlap"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_counts_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document; counts are cached per corpus folder."""
    corpus = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    cache = shared_root(spark, f"llm/token-counts-{corpus}")
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), cache)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in shards of equal row counts, equal texts together."""
    work = Workspace(spark, "balanced-shards")
    text = F.col("text")
    docs = table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.when(text.isNotNull(), F.xxhash64(text)).alias("link"),
    )
    docs = work.pin(docs, "documents")
    placed = sharding.shard_linked(docs.drop("link"), docs.select("doc_id", "link"), SHARDS, work)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies, and which document of each is kept."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), Workspace(spark, "near-duplicates"))


def source_mix_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with weighted sources takes from each document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size"))
    docs = Workspace(spark, "source-mix").pin(docs, "sizes")
    return source_mix.mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", "taken")


def surrogate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data and secrets replaced by surrogates.

    The environment variable SURROGATE_KEY holds the key. Without it each run draws its own, so
    that nobody can guess it; surrogates then agree within the run only."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return surrogates.replace_entities(docs, key, Workspace(spark, "surrogates"))


def train_line_quality(spark: SparkSession, tables_dir: str) -> line_quality.LineField:
    """The line model, fitted on the labels outside the held-out fifth."""
    labels = table(spark, tables_dir, "labels").select("doc_id", "quality").where(f"not ({HELD_OUT})")
    return line_quality.train(table(spark, tables_dir, "documents"), labels)


def line_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document from the good and bad lines in it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = line_quality.score_documents(docs, train_line_quality(spark, tables_dir))
    good = (F.col("score") >= QUALITY_LIMIT).cast("int")
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", good.alias("predicted"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to a token store and read its index and sums back."""
    store = Workspace(spark, "token-store").path("documents")
    token_store.write_token_store(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), store, END_OF_DOCUMENT)
    return token_store.token_digests(spark, store)


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    measured = quality_rules.with_measures(docs, lang_col="lang")
    return measured.select(
        "doc_id",
        *(f"_q.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (~quality_rules.passes(quality_rules.BASE_RULES)).alias("base_failed"),
        quality_rules.passes(quality_rules.BASE_RULES + quality_rules.RULES).alias("kept"),
    )


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the piece model and decode it again; digests of both."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = piece_codec.encode_texts(table(spark, tables_dir, "documents"), model)
    return piece_codec.decode_texts(encoded, model).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
