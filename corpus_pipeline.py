"""From raw documents to token files for training.

Documents of poor quality go first, then all but one of each group of near-duplicates, then those that hold
benchmark items. The rest is mixed by source and written as token ids. Every stage reads what the one before
it wrote, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.llm import decontaminate, mixing, near_duplicates, quality, token_files
from lendwise.llm.subwords import tokenizer_path
from lendwise.sources.files import read_table
from lendwise.workspace import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs, "doc_id")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_documents(docs, "doc_id")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return the place, size and checksum of each document in them."""
    files = token_files.write_token_files(docs, "doc_id", Workspace(spark, name="corpus").path("ids"), tokenizer_path())
    return token_files.describe_token_files(files, "long").withColumnRenamed("key", "doc_id")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the result of the last one."""
    work = Workspace(spark, name="pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
