"""From raw documents to token ids: drop toxic texts and near copies, mask secrets, mix sources, encode."""

from __future__ import annotations

import os
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession, functions as F

from capwarden.llm.mixing import mixture
from capwarden.llm.near_duplicates import without_near_duplicates
from capwarden.llm.secret_scans import without_secrets
from capwarden.llm.sentence_pieces import MODEL_FILE, encoded
from capwarden.llm.tables import documents
from capwarden.llm.toxicity import learn, toxicity
from capwarden.warehouse.store import shared_root

REJECTED_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5; the scores are learnt from the labels under ``sf_dir``.

    All documents stay, with a warning, if the labels tell no text from another:
    those that are missing or all alike give every text the same score.
    """
    machine = learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if not machine.terms:
        warnings.warn(f"no toxic texts dropped: the labels under {sf_dir} do not tell them from others")
        return docs
    return docs.filter(toxicity(F.col("text"), machine) < REJECTED_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that of the smallest id."""
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` to match; null texts stay as they are."""
    masked = docs.withColumn("text", without_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), F.col("n_chars")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once, or up to three times."""
    return mixture(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, lang, source, n_tokens, token_ids)``, with the model in the folder that TOKENIZER_DIR names."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encoded(docs, model_file).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``sf_dir``, each written to the cluster's shared folder."""
    folder, docs = shared_root(spark, f"corpus-{uuid.uuid4().hex}"), documents(spark, sf_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
