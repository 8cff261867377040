"""Turns a table of raw documents into token ids for training a language model.

Each stage works on what the one before kept, and is written to the shared folder before the
next one starts, so a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.bytepairs import encode_texts, read_tokenizer
from feedpulse.llm.contamination import find_contamination, is_contaminated
from feedpulse.llm.language import identify_languages, learn_languages
from feedpulse.llm.lines import remove_repeated_lines
from feedpulse.llm.similar import near_duplicates
from feedpulse.llm.tables import read_documents, stored


def keep_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language is recognised; those without a letter go."""
    found = identify_languages(docs, learn_languages(docs))
    return found.where("lang_pred <> 'und'").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the lines that an earlier line of the corpus matches.

    Those that have no text left go.
    """
    size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return remove_repeated_lines(docs).withColumn("n_chars", size).where(F.col("text").rlike(r"\S"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The smallest document number of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("component_id <> doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that don't hold passages of the benchmark."""
    found = find_contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return _without(docs, found.where(is_contaminated()))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document (little-endian unsigned 32-bit integers) and their number."""
    encoded = encode_texts(docs.drop("n_chars"), read_tokenizer("byte_bpe_50k.tiktoken"), keep_pieces=False)
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    return docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("language", keep_languages),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("contamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``."""
    docs = read_documents(spark, tables)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables))
    return docs
