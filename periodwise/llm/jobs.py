"""The training-data operators applied to a folder of tables.

Every function takes (spark, folder) and returns a DataFrame over the whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from periodwise.llm import (
    chat,
    decontamination,
    fill_in_middle,
    language,
    main_text,
    mixing,
    near_dups,
    quality,
    secret_scan,
    token_shards,
    toxicity,
    url_rules,
    vector_codes,
)
from periodwise.sources.tables import read_table

#: advertising-heavy domains are blocked but for the sections that editors vouch for
URL_RULES = [
    url_rules.Rule("block", "net"),
    url_rules.Rule("allow", "example.net", "/en/"),
    url_rules.Rule("block", "example.com", "/de/"),
    url_rules.Rule("allow", "org", "/fr/"),
]

#: weights that the sources take in turn, and the size of the mix against that of the corpus
MIX_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document, with their positions."""
    return secret_scan.find_secrets(read_table(spark, folder, "documents"))


def tokenise_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in the token shards written for the corpus."""
    return token_shards.tokenise(read_table(spark, folder, "documents"), vocabulary_file())


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into the weighted mix of sources."""
    return mixing.mix_sizes(read_table(spark, folder, "documents"), MIX_WEIGHTS, MIX_SHARE)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near duplicates it belongs to."""
    return near_dups.near_duplicate_classes(read_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat or paraphrase a benchmark item, with the item."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every crawled page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return quality.judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def rotate_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training text from the view of each participant."""
    return chat.rotate_perspectives(read_table(spark, folder, "conversations"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each crawled page by its URL."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned without the held-out quarter."""
    return language.identify_held_out(read_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely readers would mark each document as toxic, learned without the held-out third."""
    return toxicity.score_held_out(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def move_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with checksums of the output and the restored text."""
    return fill_in_middle.checked_outputs(read_table(spark, folder, "documents"))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as a code of 16 bytes, with the error it makes."""
    return vector_codes.code_vectors(read_table(spark, folder, "embeddings"))
