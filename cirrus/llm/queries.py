"""The operators with production parameters over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm import byte_bpe, exact_dedup, mixing, near_dedup, neighbours, repeated_bytes, repeated_passages, secrets, token_alignment, token_counts, token_files, toxicity
from cirrus.llm.common import shared_folder

# Sources in order of name take these weights in turn; the mix holds this share of all words.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
MIX_SHARE = 1.5
MAX_REPEAT = 2.0


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def byte_vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the multilingual byte vocabulary; ``folder`` defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))


def piece_model(folder: str | None = None) -> bytes:
    """The piece model's file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the weighted mix takes each document, and the words it takes."""
    plan = mixing.mixing_plan(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MAX_REPEAT)
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return byte_bpe.round_trip(_table(spark, data_dir, "documents"), byte_vocabulary())


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and the copy that stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def held_out(doc_id="doc_id") -> Column:
    """Whether a document belongs to the fifth whose labels no model may see."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel | None:
    """Model of the labelled documents outside the held-out fifth."""
    labels = _table(spark, data_dir, "labels").where(~held_out())
    return toxicity.fit(_table(spark, data_dir, "documents"), labels)


def toxic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    scores = toxicity.score(_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *[secrets.count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]],
        F.sha2(secrets.written(F.col("base")), 256).alias("base_sha256"),
        secrets.written(F.col("spans")).alias("spans"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, write the ids to packed files and describe what these hold."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    path = shared_folder(spark, "tokens")
    token_files.write_tokens(_table(spark, data_dir, "documents"), vocabulary, 1, path)
    return token_files.check_documents(spark, path)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones hold."""
    return repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents")).drop("kept")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 50 bytes that earlier ones hold."""
    return repeated_bytes.remove_repeated_bytes(_table(spark, data_dir, "documents")).drop("kept")


def counted_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it is over the usual window."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), piece_model(), limit=4096)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary overlap in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        both = file.read(), piece_model()
    aligned = token_alignment.align_documents(_table(spark, data_dir, "documents"), *both)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"), *both)
