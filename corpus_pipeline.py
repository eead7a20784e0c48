"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before has written, so a lost executor or a broken run
costs one stage at most. ``run`` writes to a new folder under the session's checkpoint
folder; all stages but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from xrefspark.llm import mixing, packing, quality_model, secret_scan, simhash
from xrefspark.llm.documents import read_table
from xrefspark.session import run_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality_model.keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials that look live replaced in the text."""
    return secret_scan.remove_live(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out until every source has its share."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every piece of every document: its token IDs and its place in the training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("drop low quality", drop_low_quality),
    ("drop near duplicates", drop_near_duplicates),
    ("remove secrets", remove_secrets),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = run_folder(spark, f"{number}_{name.replace(' ', '_')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
