"""Benchmark decontamination with spaced seeds.

A seed is the hash of a few words at fixed distances; the words in between are ignored,
so a passage still meets its benchmark item when some words were replaced.  Every word
position of every document and every benchmark item gets one hash per mask.  A bit set
sized for the benchmark's hashes removes almost all document positions
before anything is joined; the join on the full hash then decides.  Around each hit the
item is laid over the document at the same offset, and the pair counts as an overlap when
some window of the item agrees with the document in all but a few words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadlens.llm.bitset import bit_set, maybe_held, slot_bits_for
from roadlens.llm.tables import keyed_rows, let, read_table
from roadlens.session import shared_dir

#: Word distances that a seed looks at.  Wherever two of 12 words are replaced, one of these seeds misses both.
MASKS = ((0, 1, 2, 3, 6), (0, 1, 3, 5, 6))
#: The same for two of 8 words.  These seeds meet more text by chance, so only passages too short for ``MASKS`` use them.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 4, 5), (0, 1, 6, 7))
_LONG_PASSAGE, _SHORT_PASSAGE = 12, 8
#: Shorter items have to be found word for word, by seeds that are as long as they are.
WHOLE_MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 3, 4, 5), (0, 1, 2, 3, 4, 5, 6))
_LEAST_WORDS = 5
_ALL_MASKS = MASKS + SHORT_MASKS + WHOLE_MASKS


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       window: int = 12, min_equal: int = 10) -> DataFrame:
    """Overlaps of documents with benchmark items: ``doc_id``, ``item_id``, ``first_word``, ``equal_words``, ``item_words``.

    Words are runs of letters and digits, compared in lower case.  There is one row for
    each document, item and offset at which ``window`` successive words of the item (all
    of them, if it is shorter) agree with the document in all but ``window - min_equal``
    words.  ``first_word`` is the item's first word counted in the document's words; it is
    negative when only a later part of the item was copied.

    At most two words of a window may be replaced, none in an item of 5 to 7 words.  Null and
    empty texts have no words and overlap with nothing; neither do items of fewer than 5 words,
    which any text may hold by chance.  Repeated documents or items do not repeat rows.  Empty tables
    give an empty result; further columns are ignored.
    """
    if window < _SHORT_PASSAGE or not 0 <= window - min_equal <= 2:
        raise ValueError(f"seeds find windows of {_SHORT_PASSAGE} words or more with up to two replaced")
    shared_dir(docs.sparkSession)
    items = (benchmark.select(F.col(item_col).alias("item_id"), _word_hashes(F.col(item_text_col)).alias("item"))
             .where(F.size("item") >= _LEAST_WORDS).distinct())
    width = F.least(F.lit(window), F.size("item"))
    groups = [(width >= _LONG_PASSAGE, MASKS), (width.between(_SHORT_PASSAGE, _LONG_PASSAGE - 1), SHORT_MASKS),
              *[(width == len(mask), (mask,)) for mask in WHOLE_MASKS]]
    # masks that no item needs cost nothing
    groups = [(rows, own) for condition, own in groups if not (rows := items.where(condition)).isEmpty()] or [(items, MASKS)]
    masks = tuple(mask for _, own in groups for mask in own)
    item_seeds = reduce(DataFrame.union, [
        rows.select("item_id", F.inline(_seeds(F.col("item"), lambda seed: seed.isNotNull(), own))) for rows, own in groups]).checkpoint()
    bits = slot_bits_for(item_seeds.count())
    hits = let(F.col("held"), lambda held: _seeds(F.col("words"), lambda seed: maybe_held(held, seed, bits), masks))
    # read twice below: for the hits and for the words around them
    near = (docs.select(F.col(id_col).alias("doc_id"), _word_hashes(F.col(text_col)).alias("words"),
                        bit_set(item_seeds, "seed", bits).scalar().alias("held"))
            .select("doc_id", "words", hits.alias("hits"))
            .where(F.size("hits") > 0)
            .checkpoint())
    placed = (near.select("doc_id", F.inline("hits"))
              .join(item_seeds.select("item_id", "seed", F.col("position").alias("item_position")), "seed")
              .select("doc_id", "item_id", (F.col("position") - F.col("item_position")).alias("first_word"))
              .distinct())
    laid = placed.join(items, "item_id").join(near.select("doc_id", "words"), "doc_id")
    agree = F.transform("item", lambda word, k: F.when(
        (F.col("first_word") + k >= 0) & (F.get("words", F.col("first_word") + k) == word), 1).otherwise(0))
    width = F.least(F.lit(window), F.size("agree"))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.size("agree") - width + 1), lambda start: _total(F.slice("agree", start, width))))
    return (laid.select("doc_id", "item_id", "first_word", agree.alias("agree"))
            .where(best >= width - F.when(width < _SHORT_PASSAGE, 0).otherwise(window - min_equal))
            .select("doc_id", "item_id", "first_word",
                    _total(F.col("agree")).alias("equal_words"), F.size("agree").alias("item_words"))
            .distinct())


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key_col: str | None = None) -> DataFrame:
    """``docs`` without the documents that overlap with an item of ``benchmark``.

    ``key_col`` names a stored column that tells all rows apart; without it the rows are
    stored with one first, since ids may be missing or repeated.
    """
    if key_col is None:
        keyed, key = keyed_rows(docs)
        return drop_contaminated(keyed, benchmark, key).select(docs.columns)
    leaked = benchmark_overlaps(docs, benchmark, key_col).select(F.col("doc_id").alias(key_col)).distinct()
    return docs.join(leaked, key_col, "left_anti").select(docs.columns)


def _word_hashes(text: Column) -> Column:
    """Hashes of the words, in order; null texts have none."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(word))


def _seeds(words: Column, wanted, masks: tuple[tuple[int, ...], ...]) -> Column:
    """Array of ``(position, seed)`` of each mask at each position, where ``wanted(seed)`` holds."""
    def by_mask(held: Column, mask: tuple[int, ...]) -> Column:
        seeds = F.transform(held, lambda _, i: F.when(
            i + mask[-1] < F.size(held), F.xxhash64(F.lit(_ALL_MASKS.index(mask)), *[F.get(held, i + d) for d in mask])))
        return F.filter(
            F.transform(seeds, lambda seed, i: F.when(wanted(seed), F.struct(i.alias("position"), seed.alias("seed")))),
            lambda found: found.isNotNull())

    return let(words, lambda held: F.concat(*[by_mask(held, mask) for mask in masks]))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, number: total + number)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every overlap of ``documents`` with ``benchmark``."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
