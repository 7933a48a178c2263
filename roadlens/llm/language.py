"""Language identification for documents that mix languages.

Every word gets a log-likelihood under each language from character trigrams.
Expectation-maximisation then estimates which share of the document's words each language
wrote.  Of the nested sets made of the strongest one, two, ... languages, the one with the
best likelihood less a penalty for its size names the document's languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadlens.llm.tables import read_table
from roadlens.llm.words import chunks
from roadlens.session import ship_package

UNDETERMINED = "und"
_BUCKETS = 1 << 15


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                    per_language: int = 1000) -> dict[str, np.ndarray]:
    """Log-probabilities of hashed trigrams for each language in ``lang_col``.

    Fitted on about ``per_language`` documents of each language, chosen by a hash of the
    id, so the cost does not grow with the corpus.  Rows without a text or a language
    teach nothing.  Without any labelled row there are no languages.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                           F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 20)).alias("draw")).dropna(subset=["text", "lang"])
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(per_language / n * (1 << 20)) + 1)])
    # a handful of tasks sums the trigrams, whatever the number of input partitions
    sample = rows.where(F.col("draw") < share[F.col("lang")]).select("lang", "text").repartition(8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams, _, _ = _trigrams([text.as_py()])
                counts[lang] = counts.get(lang, 0) + np.bincount(grams, minlength=_BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                          pa.array([c.astype("<i8").tobytes() for c in counts.values()], pa.binary())],
                                         ["lang", "counts"])

    totals: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(count, "lang string, counts binary").collect():
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.frombuffer(row["counts"], "<i8")
    return {lang: np.log((c + 0.5) / (c.sum() + 0.5 * _BUCKETS)).astype(np.float32) for lang, c in sorted(totals.items())}


def identify_languages(docs: DataFrame, model: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text",
                       penalty: float = 3.0) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score``, ``languages`` (language and share of words, strongest first).

    ``lang_pred`` is the strongest language and ``score`` its share of the words.  A null
    text or one without letters is ``und`` with score 0 and no languages; so is every text
    if ``model`` is empty.  Ties go to the alphabetically first language.  Only the text
    matters: repeated rows get equal results, and further columns are ignored.
    """
    ship_package(docs.sparkSession)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"lang": lang, "share": share} for lang, share in langs]
                     for langs in language_shares(batch.column(1), model, penalty)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0]["lang"] if f else UNDETERMINED for f in found], pa.string()),
                 pa.array([f[0]["share"] if f else 0.0 for f in found], pa.float64()),
                 pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                ["doc_id", "lang_pred", "score", "languages"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        identify, "doc_id long, lang_pred string, score double, languages array<struct<lang: string, share: double>>")


def keep_identified(docs: DataFrame, model: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text has no language (no text or no letters).

    An empty ``model`` tells no languages apart, so every text with a letter stays.
    """
    ship_package(docs.sparkSession)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            written = map(bool, language_shares(texts, model)) if model else (any(map(str.isalpha, t.as_py() or "")) for t in texts)
            yield batch.filter(pa.array(written, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def language_shares(texts: pa.Array, model: dict[str, np.ndarray], penalty: float = 3.0) -> Iterator[list[tuple[str, float]]]:
    """For each text its languages with their shares of the words, strongest first."""
    table = np.stack(list(model.values()), axis=1) if model else None
    for chunk in chunks(texts):
        yield from _mixtures(chunk, list(model), table, penalty)


def _mixtures(texts: list[str], langs: list[str], table: np.ndarray | None, penalty: float) -> list:
    grams, word_starts, word_docs = _trigrams(texts)
    if not len(grams) or table is None:
        return [[] for _ in texts]
    likelihood = np.add.reduceat(table[grams], word_starts, axis=0)
    peak = likelihood.max(axis=1, keepdims=True)
    density = np.exp(likelihood - peak)
    docs, starts, sizes = np.unique(word_docs, return_index=True, return_counts=True)
    owner = np.repeat(np.arange(len(docs)), sizes)

    def fit(shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(rounds):
            joint = shares[owner] * density
            joint /= joint.sum(axis=1, keepdims=True) + 1e-30
            shares = np.add.reduceat(joint, starts, axis=0) / sizes[:, None]
        return shares, np.add.reduceat(np.log((shares[owner] * density).sum(axis=1) + 1e-30), starts)

    full, _ = fit(np.full((len(docs), len(langs)), 1 / len(langs), np.float32), 8)
    order = np.argsort(-full, axis=1, kind="stable")
    rank = np.argsort(order, axis=1, kind="stable")
    best, best_value = None, None
    for k in range(1, len(langs) + 1):
        # no likelihood is above 0, so from here on the penalty alone outweighs what any text could gain
        if best is not None and (-penalty * (k - 1) * np.log(sizes + 1) <= best_value).all():
            break
        shares, value = fit((rank < k) * np.float32(1 / k), 1 if k == 1 else 5)
        value = value - penalty * (k - 1) * np.log(sizes + 1)
        if best is None:
            best, best_value = shares, value
        else:
            better = value > best_value
            best, best_value = np.where(better[:, None], shares, best), np.maximum(value, best_value)
    found: list = [[] for _ in texts]
    for doc, shares in zip(docs.tolist(), best.astype(float).tolist()):
        found[doc] = sorted(((lang, min(1.0, s)) for lang, s in zip(langs, shares) if s > 0), key=lambda x: (-x[1], x[0]))
    return found


@cache
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hashed trigram around each letter of all texts, where each word begins among them, and the word's text."""
    lowered = [t.lower() for t in texts]
    points = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), "<u4")
    letter = letters()[points]
    codes = np.where(letter, points, 0).astype(np.uint32)
    at = np.flatnonzero(letter)
    mixed = codes[at - 1] * np.uint32(0x9E3779B1) + codes[at] * np.uint32(0x85EBCA77) + codes[at + 1] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    grams = (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(17)
    starts = np.flatnonzero(~letter[at - 1])
    ends_of_texts = np.cumsum([len(t) + 1 for t in lowered])
    return grams, starts, np.searchsorted(ends_of_texts, at[starts] - 1, side="right")


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the corpus that models never learn from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts)) == part


def corpus_languages(docs: DataFrame) -> dict[str, np.ndarray]:
    """The model of the corpus's own language labels, without the held-out quarter."""
    return learn_languages(docs.where(~held_out(F.col("doc_id"), 4, 2)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of ``documents``."""
    docs = read_table(spark, folder, "documents")
    return identify_languages(docs, corpus_languages(docs)).select(
        "doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score", "languages")
