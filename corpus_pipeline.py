"""From raw documents to token files: a corpus for training a language model.

Each stage takes the session, the documents that the stage before it kept, and
the folder with the other tables. Its result is written and read again, so a
stage never runs twice and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import decontamination, mixing, near_duplicates, quality, token_files
from tessera.llm.common import saved
from tessera.llm.jobs import read, tokenizer_file
from tessera.session import work_path


def good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return quality.good_documents(docs, quality.quality_model(docs, read(spark, root, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def without_tests(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark_items(docs, read(spark, root, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids, as read back from the token files written here."""
    path = work_path(spark, "llm", "token-files", unique=True)
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path)


STAGES = [("quality", good_text), ("near duplicates", one_of_each), ("benchmark items", without_tests),
          ("source mix", mixed), ("token files", tokens)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
