"""The corpus jobs as functions of (spark, tables), each over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm import (
    exact_dedup,
    licences,
    packing,
    page_text,
    prefix_trie,
    quality,
    sharding,
    simhash,
    token_files,
    url_rules,
    whitening,
    word_bpe,
)
from rookery.llm.encoder import tokenizer_file
from rookery.llm.storage import read_input

# Rules for the hosts of a crawl: host, path and what becomes of urls below them.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's url may be crawled, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_input(spark, tables, "pages"), rules)


def licence_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.licence_report(read_input(spark, tables, "documents"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_pages(read_input(spark, tables, "pages"))


def token_files_report(spark: SparkSession, tables: str) -> DataFrame:
    """What the written token files hold of every document."""
    return token_files.token_file_report(read_input(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    return word_bpe.encoding_report(read_input(spark, tables, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return quality.quality_report(read_input(spark, tables, "documents"))


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which document each exact copy duplicates, and which copy stays."""
    return exact_dedup.exact_duplicates(read_input(spark, tables, "documents"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_input(spark, tables, "documents"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return packing.packing_report(read_input(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document and its place there, with its size and checksum to verify written shards."""
    placed = sharding.shuffle_into_shards(read_input(spark, tables, "documents"), stored=True)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The leading whitened components of every embedding; a deviation beyond 64 bits is null."""
    white = whitening.whiten_embeddings(read_input(spark, tables, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def conversation_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    """The prefix tree of all conversations: members, subtree totals and ends of every node."""
    return prefix_trie.prefix_trie(read_input(spark, tables, "conversations"))
