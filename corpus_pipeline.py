"""Turn raw documents into mixed, tokenised training data, one stage after the other.

Each stage takes the documents that the stage before it kept and decides about
all of them.  Its result is written as Parquet and read again, so a stage is
planned with the true size of its input and a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.bpe import encode_documents
from shoplens.llm.language import fit_languages, identify_languages
from shoplens.llm.mixing import mix_sources
from shoplens.llm.near_copies import near_copies
from shoplens.llm.private_data import sanitise
from shoplens.llm.storage import stored
from shoplens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are like no language learned from, and those without letters."""
    return identify_languages(docs, fit_languages(docs)).filter(~F.col("rejected")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; rows without an id stay."""
    copies = near_copies(docs).filter(F.col("component_id") != F.col("doc_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and terms that reveal it; the length is that of the new text."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has the same share of the characters."""
    return mix_sources(docs).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs).select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("private_data", remove_private_data),
    ("mixing", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
