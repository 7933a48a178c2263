"""Raw documents to packed training sequences, in five stages.

Each stage is written as Parquet and read again as the next one's input, so a lost executor
never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadlens.llm.decontaminate import drop_contaminated
from roadlens.llm.exact_dedup import drop_copies
from roadlens.llm.language import corpus_languages, keep_identified
from roadlens.llm.packing import pack_documents, tokenizer_path
from roadlens.llm.similar_sets import drop_similar
from roadlens.llm.tables import read_table
from roadlens.session import run_dir

#: Tells rows apart whose ids are missing or repeated; written with the first stage's result.
ROW_KEY = "row_key"


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are written in a language; those without letters go."""
    return keep_identified(docs, corpus_languages(docs)).withColumn(ROW_KEY, F.monotonically_increasing_id())


def row_key(docs: DataFrame) -> str | None:
    return ROW_KEY if ROW_KEY in docs.columns else None


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The smallest id of each group of equal texts."""
    return drop_copies(docs, key_col=row_key(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The smallest id of each group of documents that share three quarters of their word 5-grams."""
    return drop_similar(docs, key_col=row_key(docs))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the table ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"), row_key(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of at most 4096 tokens."""
    return pack_documents(docs, tokenizer_path()).withColumn("ids_crc32", F.crc32("token_bytes"))


STAGES = [
    ("language", identify_language),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Result of all stages on the table ``documents`` in ``folder``."""
    docs, out = read_table(spark, folder, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
