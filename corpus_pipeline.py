"""From raw documents to token files, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on; ``run`` writes
every stage's result as Parquet and reads it back as the next one's input. The last stage
returns one row per document written to the token store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm import decontamination, line_quality, near_duplicates, queries, source_mix, token_store
from ledgerstar.llm.storage import Workspace, table

NEAR_PERCENT = 80


def drop_bad_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose lines are mostly good."""
    scored = line_quality.score_documents(docs, queries.train_line_quality(spark, tables_dir))
    return scored.where(F.col("score") >= queries.QUALITY_LIMIT).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    groups = near_duplicates.near_duplicates(docs, Workspace(spark, "near-duplicates"), NEAR_PERCENT)
    return docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages; one that is mostly such passages goes."""
    found = decontamination.find_benchmark_text(docs, table(spark, tables_dir, "benchmark"), Workspace(spark, "benchmark-text"))
    clean = found.where("n_hit = 0 or clean_text is not null")
    changed = {"text": F.col("clean_text"), "n_chars": F.when(F.col("n_hit") > 0, F.length("clean_text")).otherwise(F.col("n_chars"))}
    return clean.withColumns(changed).select(*(F.col(c).cast(kind) for c, kind in docs.dtypes))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    mixed = source_mix.mix_sources(docs.withColumn("size", source_mix.word_count(F.col("text"))))
    drawn = source_mix.draw(mixed)
    return drawn.select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the final documents, with each one's place and checksum."""
    store = Workspace(spark, "token-store").path("pipeline")
    token_store.write_token_store(docs, queries.tokenizer_file("word_bpe_49k.json"), store, queries.END_OF_DOCUMENT)
    return token_store.token_digests(spark, store)


STAGES = [
    ("quality classifier", drop_bad_text),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    work = Workspace(spark, "pipeline")
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = work.pin(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
