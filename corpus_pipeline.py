"""From raw documents to token shards: filter, deduplicate, decontaminate, mix and tokenise.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written before the next stage reads it, so a
lost executor never repeats an earlier stage.  All stages but the last keep the columns of the documents.  Tables
besides the documents (labels, benchmark) come from the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from periodwise.llm import decontamination, jobs, mixing, near_dups, quality, token_shards
from periodwise.operators.graphs import stored
from periodwise.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good_documents(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_dups.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix_documents(docs, jobs.MIX_WEIGHTS, jobs.MIX_SHARE)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return token_shards.tokenise(docs, jobs.vocabulary_file())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result lists the tokenised documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
