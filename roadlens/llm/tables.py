"""Reading the corpus tables and a few column rules the operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadlens.session import run_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keyed_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a further column that tells all rows apart, and that column's name.

    The rows are stored with it, because a key that is computed again may differ.
    """
    key, path = f"row_{uuid.uuid4().hex}", run_dir(docs.sparkSession, "rows")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path), key


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    ``lower`` is the faster function and does the same on pure ASCII, where characters
    and bytes are equally many.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A higher-order function evaluates everything inside its lambda for each element, so
    an array that the lambda looks into has to be bound outside it.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
