"""Turn raw documents into a training corpus of token ids, in five stages.

Each stage takes the documents that the one before it left, as files, and
decides for good: what it drops or alters stays so for all later stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import bytepairs, cotraining, mixing, neardup, secrets
from sensorflow.operators.enrich import sized_for_broadcast
from sensorflow.session import new_work_dir
from sensorflow.settings import BROADCAST_MAX_ROWS


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return cotraining.keep_good(docs, cotraining.train(docs, spark.read.parquet(f"{root}/labels.parquet")))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word runs overlap by 80 percent or more."""
    dropped = neardup.near_duplicates(docs, size=5).where("not kept").select("doc_id")
    return docs.join(sized_for_broadcast(dropped, BROADCAST_MAX_ROWS), "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask credentials in the texts."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give the documents an order, by ``slot``, in which every source keeps to its weight."""
    return mixing.mixed_documents(docs, slot="slot")


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the documents, in the order of the mix, as byte-pair ids."""
    return bytepairs.encode_documents(mixing.in_mix_order(docs), os.path.join(
        os.environ["TOKENIZER_DIR"], bytepairs.RANK_FILE), metadata=("slot",))


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("secret scan", without_secrets),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``, each written as files and read again; in the order of the mix."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        path = new_work_dir(spark, "corpus-stage")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return mixing.in_mix_order(docs)
