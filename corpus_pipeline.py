"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that the one
before has kept, and all but the last return them with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.contamination import contaminated_documents
from auditlens.llm.near_duplicates import near_duplicates
from auditlens.llm.packing import pack_documents
from auditlens.llm.quality_rules import quality_verdicts
from auditlens.llm.repeated_lines import repeated_lines, without_lines
from auditlens.session import materialize
from auditlens.sources.tables import read_table

# Shingles in common from which one document is a copy of another.
SIMILAR_PERCENT = 80


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return docs.join(quality_verdicts(docs).filter("kept"), "doc_id", "left_semi").select(*docs.columns)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier one.

    A near-duplicate keeps what it has from its original, as the next stage drops
    it as one.
    """
    left = without_lines(docs, repeated_lines(docs, copy_share=0.5, copy_percent=SIMILAR_PERCENT))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return docs.join(near_duplicates(docs, SIMILAR_PERCENT).filter("kept"), "doc_id", "left_semi").select(*docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return docs.join(contaminated_documents(docs, read_table(spark, sf_dir, "benchmark")), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into token sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicates", near_copies),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
