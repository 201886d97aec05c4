"""From raw documents to packed training sequences.

STAGES lists the steps in order.  Each takes (spark, docs, tables_dir) and returns
a DataFrame; `run` writes every result as Parquet and reads it back as the next
step's documents, so a lost executor never costs more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatledger.llm import best_fit_packing, quality_rules, simhash_near_dedup, source_mixing, suffix_array_dedup
from flatledger.llm.common import stored
from flatledger.llm.queries import MIX_WEIGHTS, mix_levels, vocabulary
from flatledger.sources.tables import read_table


def drop_bad_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, from sources that do."""
    return quality_rules.keep_good(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash_near_dedup.keep_one_of_each(spark, docs, shingle=4, radius=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 250 bytes or more, some 50 short words, that an earlier one has."""
    cut = suffix_array_dedup.trim_repeats(spark, docs, width=250)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """As many tokens as before, with each source at its target share."""
    mixed = source_mixing.mix(spark, docs, mix_levels(), MIX_WEIGHTS, seed=17)
    return mixed.select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 4096 tokens."""
    return best_fit_packing.pack(spark, docs, vocabulary())


STAGES = [
    ("quality rules", drop_bad_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
