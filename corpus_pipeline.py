"""Prepares a training corpus from the documents table, stage by stage.

Each stage is a function of (spark, documents, data folder). What it returns is written
as Parquet and read back as the next one's documents, so that a lost executor or a
failed stage never costs more than that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import decontamination, mixing, quality_rules, repeated_passages, simhash
from panelcast.session import materialise
from panelcast.sources.io import table_path

POLICY = "2024-1"
SOURCE_WEIGHTS = [5, 2, 1]


def _packed(docs: DataFrame) -> DataFrame:
    """Id, text, and all other columns in one, where an operator's results can't replace them."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def _unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select("doc_id", "text", "others.*").select(*columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that break no rule of the policy."""
    return quality_rules.keep(docs, POLICY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages that recur elsewhere; documents of which nothing is left go."""
    cut = repeated_passages.remove_repeated_passages(_packed(docs)).filter("n_removed = 0 OR n_removed < n_words")
    return _unpacked(cut, docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no passage of the benchmark occurs."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    clean = decontamination.find_passages(_packed(docs), benchmark).filter(F.size("spans") == 0)
    return _unpacked(clean, docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: documents repeated by their source's rate, numbered by ``copy``."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
