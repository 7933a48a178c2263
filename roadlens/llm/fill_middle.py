"""Fill-in-the-middle training texts: a document cut in three, with its middle moved to the end.

A text is a row of units: a run of ASCII letters, or any other single character.  Two cuts
are drawn among the gaps between units, and one match of a regular expression with counted
units puts the parts in their new order.  The counted groups are possessive: such a group
is matched in a loop that keeps nothing to go back to, so a text may have millions of units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadlens.llm.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNIT = "(?:[A-Za-z]++|[^A-Za-z])"
#: Units are counted in runs of this many, because each match counted is held in memory.
RUN = 1000


def count_units(text: Column) -> Column:
    runs = F.lit(rf"\G{UNIT}{{{RUN}}}+")
    return (F.regexp_count(text, runs) * RUN
            + F.regexp_count(F.regexp_replace(text, runs, F.lit("")), F.lit(UNIT))).cast("long")


def rearranged(text: Column, first: Column, second: Column, suffix_first: Column) -> Column:
    """``text`` with its middle, the units between the gaps ``first`` and ``second``, at the end."""
    def units(count: Column) -> Column:
        return F.concat(F.lit(f"({UNIT}{{"), count.cast("string"), F.lit("}+)"))

    parts = F.concat(F.lit(r"(?s)\A"), units(first), units(second - first), F.lit("(.*+)"))
    order = F.when(suffix_first, f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    return F.regexp_replace(text, parts, order)


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    def back(first: str, second: str, order: str) -> Column:
        return F.regexp_replace(output, F.lit(rf"(?s)\A{first}(.*?){second}(.*?){MIDDLE}(.*+)"), F.lit(order))

    return (F.when(form == "psm", back(PREFIX, SUFFIX, "$1$3$2"))
            .when(form == "spm", back(SUFFIX, PREFIX, "$2$3$1")).otherwise(output))


def fill_in_middle(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", seed: int = 1,
                   percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """One training text per row of ``docs``: id, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    About ``percent`` of the texts are rearranged, as prefix, suffix, middle (form ``psm``)
    or, for ``suffix_first_percent`` of them, as suffix, prefix, middle (``spm``).  The rest
    stay as they are (``plain``), and so do empty texts, null ones (they count as empty) and
    those that hold one of the markers.  Lengths are in code points, null for plain texts.

    All draws come from a hash of ``seed`` and the id, so a rerun gives the same texts.  Rows
    with the same id are cut alike, a null id counts as an empty one.  Other columns of
    ``docs`` are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = rows.select("id", "text", count_units(F.col("text")).alias("n"), draws.alias("draws"))

    def draw(number: int) -> Column:
        return F.conv(F.substring("draws", 8 * number + 1, 8), 16, 10).cast("long")

    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (F.when((F.col("text") == "") | marked | (draw(2) % 100 >= percent), "plain")
            .when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    gaps = F.array_sort(F.array(draw(0) % (F.col("n") + 1), draw(1) % (F.col("n") + 1)))
    rows = rows.select("id", "text", "n", form.alias("form"), gaps.alias("gaps"))
    moved = rearranged(F.col("text"), F.col("gaps")[0], F.col("gaps")[1], F.col("form") == "spm")
    rows = rows.select("id", "n", "form", F.when(F.col("form") == "plain", F.col("text")).otherwise(moved).alias("output"))
    middle_at = F.locate(MIDDLE, "output")
    prefix_chars = (F.when(F.col("form") == "psm", F.locate(SUFFIX, "output") - len(PREFIX) - 1)
                    .when(F.col("form") == "spm", middle_at - F.locate(PREFIX, "output") - len(PREFIX)))
    middle_chars = F.when(F.col("form") != "plain", F.length("output") - middle_at - len(MIDDLE) + 1)
    return rows.select(F.col("id").alias(id_col), "n", "form", prefix_chars.cast("long").alias("prefix_chars"),
                       middle_chars.cast("long").alias("middle_chars"), "output")


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the new text and of the text restored from it."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
