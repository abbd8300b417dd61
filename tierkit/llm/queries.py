"""The operations of this subpackage applied to whole tables, each a function of (spark, data folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierkit.llm import languages
from tierkit.llm.contamination import find_items
from tierkit.llm.language_model import score_texts, train_language_model
from tierkit.llm.mixing import mix_sources
from tierkit.llm.near_copies import group_near_copies
from tierkit.llm.near_vectors import link_near_vectors
from tierkit.llm.packing import pack_documents
from tierkit.llm.pages import extract_pages
from tierkit.llm.ranked_search import search_documents
from tierkit.llm.shards import assign_shards
from tierkit.llm.token_files import read_token_files, write_token_files
from tierkit.llm.toxicity import score_toxicity, train_on
from tierkit.session import new_work_dir

N_SHARDS = 40
TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one to keep."""
    return group_near_copies(_table(spark, data_dir, "documents"))


def _fold(folds: int, doc_id: str = "doc_id") -> Column:
    """A document's fold, from the CRC-32 of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of 40 shards of nearly equal bytes; ``slot`` numbers the rows of a shard from 0."""
    placed = assign_shards(_table(spark, data_dir, "documents"), N_SHARDS, new_work_dir(spark, "slot-map"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside fold 0 of 5."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = score_toxicity(documents, train_on(documents, labels.filter(_fold(5) != 0)))
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a training mix takes of every document, in training order."""
    return mix_sources(_table(spark, data_dir, "documents"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a bigram model of those outside fold 2 of 7."""
    documents = _table(spark, data_dir, "documents")
    model = train_language_model(documents.filter(_fold(7) != 2), new_work_dir(spark, "language-model"))
    return score_texts(documents, model).select(
        "doc_id",
        (_fold(7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return extract_pages(_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those outside fold 1 of 3."""
    documents = _table(spark, data_dir, "documents")
    named = languages.identify_languages(documents, languages.train_on(documents.filter(_fold(3) != 1)))
    return named.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links to similar ones of its label, and the one to keep of each group."""
    return link_near_vectors(_table(spark, data_dir, "embeddings"))


def _tokenizer(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document's token ids stand in files written in the order of doc_id, read back from them.

    The tokenizer file is taken from ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    tokenizer = _tokenizer(tokenizer_dir)
    folder = new_work_dir(spark, "token-ids")
    return read_token_files(write_token_files(_table(spark, data_dir, "documents"), tokenizer, folder), folder)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document's token ids stand in training sequences of up to 1024 ids.

    The tokenizer file is found as in ``document_token_files``.
    """
    packed = pack_documents(_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
