"""Exact deduplication by sorting whole contents.

Copies within one input partition are first folded into a single row, so a text that
makes up a third of the corpus reaches the sort as at most one row per input partition.
The folded rows are range-partitioned on the first bytes of the normalised text and a hash
of the rest (Spark samples the splitters, which therefore stay short) and sorted
externally; equal texts then lie next to each other and the sorted aggregation compares
each text in full with its neighbour.  Documents find their group
again by the SHA-256 digest of the text, in a join of short rows that adaptive execution
can split where one text is very frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadlens.llm.tables import ascii_lower, keyed_rows, read_table

_HEAD_BYTES = 32


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest") -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z only.  ``keep`` says
    whether the ``smallest`` or the ``largest`` id of a group stays.

    A null text counts as the empty text.  Rows that repeat an id with the same text count
    in ``group_size`` and share the verdict of that id.  A row without an id is kept only
    if no row of its group has one.  An empty table gives an empty result; further columns
    of ``docs`` are ignored, whatever their names.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    pick = F.min if keep == "smallest" else F.max
    texts = docs.select(F.col(id_col).alias("doc_id"), _content(F.col(text_col)).alias("content"))
    groups = (_grouped(texts, [pick("doc_id").alias("id"), F.count("*").alias("copies")],
                       [pick(F.when(F.col("id").isNotNull(), F.struct("id"))).alias("kept_row"), F.sum("copies").alias("group_size")])
              .select(F.sha2("content", 256).alias("text_sha256"),
                      F.col("kept_row.id").alias("keep_id"), "group_size"))
    return (texts.select("doc_id", F.sha2("content", 256).alias("text_sha256"))
            .join(groups, "text_sha256", "left")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest", key_col: str | None = None) -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, all columns as they were.

    It is a row with the smallest or the largest id, or any row if none has an id.
    ``key_col`` names a stored column that tells all rows apart; without it the rows are
    stored with one first, since ids may be missing or repeated.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    if key_col is None:
        keyed, key = keyed_rows(docs)
        return drop_copies(keyed, id_col, text_col, keep, key).select(docs.columns)
    pick, pick_by = (F.min, F.min_by) if keep == "smallest" else (F.max, F.max_by)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(key_col).alias("key"), _content(F.col(text_col)).alias("content"))
    # rows without an id come last
    last = F.col("id").isNull() if keep == "smallest" else F.col("id").isNotNull()
    kept = _grouped(texts, [pick("doc_id").alias("id"), F.coalesce(pick_by("key", "doc_id"), F.min("key")).alias("key")],
                    [pick(F.struct(last.alias("last"), "id", "key")).alias("kept_row")])
    return docs.join(kept.select(F.col("kept_row.key").alias(key_col)), key_col, "left_semi").select(docs.columns)


def _grouped(texts: DataFrame, folds: list[Column], merges: list[Column]) -> DataFrame:
    """One row per ``content``: ``folds`` within each input partition, then ``merges`` over their results.

    One of ``merges`` must be a struct, which has no fixed width and so makes Spark
    aggregate along the sort order.
    """
    folded = texts.withColumn("part", F.spark_partition_id()).groupBy("content", "part").agg(*folds)
    order = ["head", "hash", "content"]
    return (folded.withColumns({"head": F.substring("content", 1, _HEAD_BYTES), "hash": F.xxhash64("content")})
            .repartitionByRange("head", "hash").sortWithinPartitions(*order)
            .groupBy(*order).agg(*merges))


def _content(text: Column) -> Column:
    return F.encode(ascii_lower(F.coalesce(text, F.lit(""))), "UTF-8")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copy groups of all ``documents``; of equal texts the newest (largest) id stays."""
    return copy_groups(read_table(spark, folder, "documents"), keep="largest")
