"""Turn a table of raw documents into token ids for training.

``STAGES`` lists the steps in order. Each takes the session, the documents
that the step before has kept, and the folder of the tables; all but the last
return documents with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.llm import byte_bpe, exact_dedup, mixing, near_dedup, queries, toxicity
from cirrus.llm.common import shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model of the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~queries.held_out())
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks for."""
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS, queries.MIX_SHARE, queries.MAX_REPEAT)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return byte_bpe.encode_documents(docs, queries.byte_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
