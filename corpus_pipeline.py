"""Prepares a corpus for training: clean, distinct, uncontaminated, anonymous, encoded.

Every stage takes (spark, docs, data_dir) and returns a table; all but the last
return documents with the columns they came with.  ``run`` writes each stage's
table to the cluster's shared folder and reads it for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargewatch.llm import byte_pairs, decontamination, personal_data, quality_rules, similarity_join
from rechargewatch.llm.tables import documents, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, and hosts that mostly fail them."""
    return quality_rules.keep_good_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of similar ones."""
    return similarity_join.keep_one_of_each_group(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data inside the texts; ``n_chars`` follows the new text."""
    clean = personal_data.remove_personal_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text that is left, and the bytes that they decode to.

    The ids are stored in between: in one go, every task would hold two Python
    workers, and an executor keeps those for all later tasks.
    """
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids = stored(byte_pairs.encode_texts(docs, ranks_file), "encoded-texts")
    return byte_pairs.decode_ids(ids, ranks_file)


STAGES = [
    ("quality rules", keep_good),
    ("similar documents", keep_distinct),
    ("benchmark passages", drop_benchmarks),
    ("personal data", remove_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
