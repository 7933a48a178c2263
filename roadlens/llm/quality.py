"""Document quality by attention over passages.

Only whole documents are labelled, so each document is a bag of passages of 64 words.  Every
passage is encoded; a gated attention, learned from the document labels, says how much each
passage counts, and the classifier scores the weighted mean of the encoded passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadlens.llm.language import held_out
from roadlens.llm.tables import read_table
from roadlens.llm.words import BLANK, Words, chunks
from roadlens.session import ship_package

PASSAGE_WORDS = 64
_HIDDEN, _GATE = 16, 8
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOP = np.isin(_BYTES, list(b".,;:?'\"-()"))
_KINDS = np.stack([_LETTER, _UPPER, _DIGIT, _STOP, ~(_LETTER | _DIGIT | _STOP | BLANK)])


def passage_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages in order, and the text of each; a text without words has one passage of zeros."""
    words = Words(texts, lower=False)
    wordless = np.flatnonzero(words.per_doc == 0)
    features, owner = np.zeros((0, 11), np.float32), np.zeros(0, np.int64)
    if len(words.starts):
        place = np.arange(len(words.doc)) - np.repeat(np.cumsum(words.per_doc) - words.per_doc, words.per_doc)
        first = np.flatnonzero(place % PASSAGE_WORDS == 0)
        hashes = words.hashes()
        repeats = [np.concatenate([np.zeros(min(k, len(hashes)), bool), hashes[k:] == hashes[:-k]]) & (place >= k) for k in (1, 2)]
        sums = lambda x: np.add.reduceat(x, first, dtype=np.float32)
        count, size = sums(np.ones(len(place))), sums(words.sizes)
        in_bytes = [np.add.reduceat(kind[words.data], words.starts[first], dtype=np.float32) / size for kind in _KINDS]
        in_words = [sums(flag) / count for flag in (words.sizes == 1, words.sizes > 14, *repeats)]
        features = np.column_stack([size / count / 8, *in_bytes, *in_words, np.log1p(count) / 4]).astype(np.float32)
        owner = words.doc[first]
    owner = np.concatenate([owner, wordless])
    order = np.argsort(owner, kind="stable")
    return np.concatenate([features, np.zeros((len(wordless), 11), np.float32)])[order], owner[order]


class AttentionScorer:
    """Gated attention pooling over passages and a logistic classifier on top."""

    def __init__(self, features: np.ndarray, owner: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.02):
        draw = np.random.default_rng(7).normal
        self.centre, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-3
        self.weights = {"encode": draw(0, 0.3, (features.shape[1] + 1, _HIDDEN)), "look": draw(0, 0.3, (_HIDDEN, _GATE)),
                        "gate": draw(0, 0.3, (_HIDDEN, _GATE)), "attend": draw(0, 0.3, _GATE), "score": draw(0, 0.3, _HIDDEN + 1)}
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            for k, slope in self._slopes(features, owner, labels).items():
                m, v = moments[k]
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                self.weights[k] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    def _forward(self, features: np.ndarray, owner: np.ndarray) -> tuple:
        w, starts = self.weights, np.flatnonzero(np.diff(owner, prepend=-1))
        inputs = np.column_stack([(features - self.centre) / self.spread, np.ones(len(features))])
        encoded = np.tanh(inputs @ w["encode"])
        look, gate = np.tanh(encoded @ w["look"]), 1 / (1 + np.exp(-(encoded @ w["gate"])))
        raised = np.exp((look * gate) @ w["attend"])
        attention = raised / np.add.reduceat(raised, starts)[owner]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = 1 / (1 + np.exp(-(pooled @ w["score"][:-1] + w["score"][-1])))
        return inputs, encoded, look, gate, attention, pooled, scores, starts

    def _slopes(self, features: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        inputs, encoded, look, gate, attention, pooled, scores, starts = self._forward(features, owner)
        error = (scores - labels) / len(labels)
        to_passage = (error[:, None] * w["score"][:-1])[owner]
        pull = (encoded * to_passage).sum(axis=1)
        to_attention = attention * (pull - np.add.reduceat(attention * pull, starts)[owner])
        to_look = to_attention[:, None] * gate * w["attend"] * (1 - look * look)
        to_gate = to_attention[:, None] * look * w["attend"] * gate * (1 - gate)
        to_encoded = attention[:, None] * to_passage + to_look @ w["look"].T + to_gate @ w["gate"].T
        return {"encode": inputs.T @ (to_encoded * (1 - encoded * encoded)), "look": encoded.T @ to_look,
                "gate": encoded.T @ to_gate, "attend": to_attention @ (look * gate),
                "score": np.append(error @ pooled, error.sum()) + 1e-4 * w["score"]}

    def score(self, texts: list[str]) -> np.ndarray:
        return self._forward(*passage_features(texts))[6]


def learn_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", id_col: str = "doc_id",
                  most_documents: int = 6000) -> AttentionScorer | None:
    """Scorer fitted on about ``most_documents`` rows with a 0 or 1 in ``label_col``, chosen by a hash of the id.

    Rows without a label teach nothing; without any labelled row there is no scorer.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col(label_col).isin(0, 1))
    total = rows.select(label_col).count()
    drawn = rows.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 20)) < int(most_documents / max(total, 1) * (1 << 20)) + 1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = [passage_features([text.as_py() or ""])[0].tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(encoded, pa.binary()), batch.column(1)], ["passages", "label"])

    found = drawn.select(text_col, F.col(label_col).cast("double")).mapInArrow(encode, "passages binary, label double").collect()
    if not found:
        return None
    found.sort(key=lambda row: (row["label"], bytes(row["passages"])))
    bags = [np.frombuffer(row["passages"], np.float32).reshape(-1, 11) for row in found]
    return AttentionScorer(np.concatenate(bags), np.repeat(np.arange(len(bags)), list(map(len, bags))),
                           np.array([row["label"] for row in found]))


def score_quality(docs: DataFrame, scorer: AttentionScorer | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row: how likely its text has label 1, from 0 to 1.

    Null and empty texts are scored as documents without words.  Without a scorer every
    score is 0.5.  Only the text matters, so repeated texts score alike; further columns
    are ignored, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [scorer.score(chunk) if scorer else np.full(len(chunk), 0.5) for chunk in chunks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from ``labels`` without the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").where(~held_out(F.col("doc_id"), 5, 0))
    scorer = learn_quality(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_quality(docs, scorer).select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
