"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept, stored as Parquet in between, so a
lost executor or a rerun never goes back further than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storelens.llm.exact_dedup import drop_exact_duplicates
from storelens.llm.mixing import label_domains, mix
from storelens.llm.near_dedup import drop_near_duplicates
from storelens.llm.packing import pack_documents
from storelens.llm.quality_rules import keep_good
from storelens.session import stored
from storelens.sources.tables import read_table

#: Shares of all tokens; what the classifier can't tell apart makes up the rest of the toxic share.
TARGETS = {"clean": 0.99, "toxic": 0.01}


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good(docs)


def exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts whose runs of five words are 80 % alike."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that bring toxic text down to its target; none is repeated or left out by chance."""
    labels = label_domains(read_table(spark, sf_dir, "labels"))
    return mix(docs, labels, TARGETS, most=1.0, whole=0.5)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality", quality), ("exact", exact), ("near", near), ("mixing", mixing), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
