"""Cleaning of a document corpus for training: five stages, each written and read again.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with the
columns of ``documents``; the last one returns their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from glucoscope.llm.contamination import drop_leaked
from glucoscope.llm.quality import keep_good
from glucoscope.llm.repeats import cut_repeats
from glucoscope.llm.simhash import drop_near_copies
from glucoscope.llm.store import fold, stored, table
from glucoscope.llm.word_bpe import encode_texts


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality ranking accepts; it learns from four fifths of the labels."""
    labels = table(spark, tables_dir, "labels", "doc_id", "quality").where(fold("doc_id", 5) != 0)
    return keep_good(docs, labels)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest key of every group of near copies."""
    return drop_near_copies(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, their texts without passages that an earlier one holds."""
    return cut_repeats(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_leaked(docs, table(spark, tables_dir, "benchmark", "item_id", "text"))


def tokenised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids and the text that these decode to."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality ranking", good_quality),
    ("SimHash near copies", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark leaks", without_leaks),
    ("BPE tokens", tokenised),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, tables_dir, "documents", "*")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
