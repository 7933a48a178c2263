"""Personal data in texts, found by patterns and completed by a skip-chain random field.

Patterns find what is written in full.  Other tokens with a digit or an ``@`` may be parts
or repetitions of the same entities: these tokens are the nodes of a conditional random
field.  Neighbouring tokens are linked along the text, and
distant tokens with the same letters and digits share a potential, so the evidence of one
mention reaches the others.  Loopy message passing then gives each token's label.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadlens.llm.tables import read_table
from roadlens.session import ship_package

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]
"""Start, index in :data:`KINDS`, end (exclusive), in code points."""

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match begins where a run of digits does, so a long run is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")


def _emails(text: str) -> Iterator[Span]:
    """As a scan for ``[A-Za-z0-9._%+-]+@domain`` finds them, going from one ``@`` to the next."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, 0, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Addresses and numbers written in full, in order of start, then kind."""
    if not _MARKED.search(text):
        return []
    spans = list(_emails(text))
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in found[0].split(".")):
            spans.append((found.start(), 1, found.end()))
    for found in _CARD.finditer(text):
        digits = re.sub("[ -]", "", found[0])
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((found.start(), 2, found.end()))
    for found in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, found[0])) <= 15:
            spans.append((found.start(), 3, found.end()))
    return sorted(spans)


_EDGE = "()[]{}<>,;:!?\"'"
_NO_LABEL = 0


def _tokens(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, text and key of each token with a digit or an ``@``; equal keys mark similar tokens."""
    found = []
    for token in _TOKEN.finditer(text):
        core = token[0].rstrip(_EDGE + ".")
        start = token.start() + len(core) - len(core := core.lstrip(_EDGE))
        if core:
            key = "".join(filter(str.isalnum, core.partition("@")[0])).lower()
            found.append((start, start + len(core), core, key))
    return found


def _features(token: str) -> list[float]:
    digits = sum(map(str.isdigit, token))
    letters = sum(map(str.isalpha, token))
    name, at, domain = token.partition("@")
    return [1, bool(at), bool(at and name and "." in domain), not letters, letters > 0 and digits > 0, token[0] == "+",
            token.count(".") == 3 and not letters, digits < 4, 4 <= digits < 9, 9 <= digits < 12, 12 <= digits < 20, digits >= 20,
            "-" in token, "." in name and letters > 0, len(token) > 24]


def _labels(tokens: list[tuple[int, int, str, str]], spans: list[Span]) -> list[int]:
    """1 + kind of the first pattern span that overlaps each token, or 0; both are in order."""
    labels, first = [], 0
    for start, end, *_ in tokens:
        while first < len(spans) and spans[first][2] <= start:
            first += 1
        label, k = _NO_LABEL, first
        while k < len(spans) and spans[k][0] < end:
            if start < spans[k][2]:
                label = 1 + spans[k][1]
                break
            k += 1
        labels.append(label)
    return labels


def _links(texts: list[str], tokens: list[list[tuple[int, int, str, str]]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of nodes: neighbours with only blanks between them, and successive tokens of one key."""
    chain, skip, first = [], [], 0
    for text, own in zip(texts, tokens):
        last: dict[str, int] = {}
        for k, (start, _, _, key) in enumerate(own):
            if k and start - own[k - 1][1] <= 3 and any(map(str.isspace, text[own[k - 1][1]:start])):
                chain.append((first + k - 1, first + k))
            if len(key) >= 4:
                if key in last:
                    skip.append((last[key], first + k))
                last[key] = first + k
        first += len(own)
    return np.array(chain, int).reshape(-1, 2), np.array(skip, int).reshape(-1, 2)


class SkipChainField:
    """Conditional random field with linear-chain and skip edges, fitted piece by piece to the pattern spans of ``texts``."""

    def __init__(self, texts: list[str], steps: int = 300):
        tokens = [_tokens(text) for text in texts]
        labels = np.array([x for text, own in zip(texts, tokens) for x in _labels(own, pattern_spans(text))], int)
        shapes = np.array([_features(t[2]) for own in tokens for t in own], float).reshape(len(labels), len(_features("0")))
        size = len(KINDS) + 1
        self.weights = np.zeros((len(_features("0")), size))
        for _ in range(steps if len(labels) else 0):
            error = _softmax(shapes @ self.weights) - np.eye(size)[labels]
            self.weights -= 2 * (shapes.T @ error / len(labels) + 1e-4 * self.weights)
        share = np.bincount(labels, minlength=size) + 1.0
        share /= share.sum()
        chain, skip = _links(texts, tokens)
        self.chain = self._agreement(labels, chain, share, 0.0)
        self.skip = self._agreement(labels, skip, share, 0.95)

    @staticmethod
    def _agreement(labels: np.ndarray, pairs: np.ndarray, share: np.ndarray, alike: float) -> np.ndarray:
        """Log of how much oftener two linked labels occur together than by chance.

        ``alike`` is how often they are equal as far as no pair has shown otherwise.
        """
        by_chance = np.outer(share, share)
        seen = 20 * ((1 - alike) * by_chance + alike * np.diag(share))
        np.add.at(seen, (labels[pairs[:, 0]], labels[pairs[:, 1]]), 1)
        return np.log(seen / seen.sum() / by_chance)

    def marginals(self, texts: list[str], tokens: list[list[tuple[int, int, str, str]]], known: np.ndarray, rounds: int = 8) -> np.ndarray:
        """Label probabilities of all tokens; ``known`` labels other than 0 are evidence."""
        own = np.log(_softmax(np.array([_features(t[2]) for found in tokens for t in found], float) @ self.weights) + 1e-9)
        own[known > 0] = np.log(1e-6)
        own[known > 0, known[known > 0]] = 0
        chain, skip = _links(texts, tokens)
        pairs = np.concatenate([chain, skip])
        source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
        back = np.roll(np.arange(len(source)), len(pairs))
        ends = np.cumsum([0, len(chain), len(skip), len(chain), len(skip)])
        bonds = [np.exp(bond) for bond in (self.chain, self.skip, self.chain.T, self.skip.T)]
        messages, belief = np.zeros((len(source), own.shape[1])), own
        for _ in range(rounds if len(source) else 0):
            sent = belief[source] - messages[back]
            top = sent.max(axis=1, keepdims=True)
            sent = np.exp(sent - top)
            sent = top + np.log(np.concatenate([sent[a:b] @ bond for a, b, bond in zip(ends, ends[1:], bonds)]))
            messages = 0.5 * messages + 0.5 * (sent - np.logaddexp.reduce(sent, axis=1, keepdims=True))
            belief = own.copy()
            np.add.at(belief, target, messages)
        return _softmax(belief)

    def added_spans(self, texts: list[str], found: list[list[Span]], least: float = 0.9) -> list[list[Span]]:
        """Spans of tokens outside the pattern spans whose label has a probability of ``least`` or more."""
        tokens = [_tokens(text) for text in texts]
        known = np.array([x for own, spans in zip(tokens, found) for x in _labels(own, spans)], int)
        if not len(known):
            return [[] for _ in texts]
        chance = self.marginals(texts, tokens, known)
        label = np.where((known == 0) & (chance.max(axis=1) >= least), chance.argmax(axis=1), _NO_LABEL).tolist()
        added, node = [], iter(label)
        for text, own in zip(texts, tokens):
            spans: list[Span] = []
            for (start, end, *_), k in zip(own, node):
                if k and spans and spans[-1][1] == k - 1 and not text[spans[-1][2]:start].strip("() \t\n"):
                    start = spans.pop()[0]
                if k:
                    spans.append((start, k - 1, end))
            added.append(spans)
        return added


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def learn_field(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", most_documents: int = 2000,
                longest: int = 20_000) -> SkipChainField:
    """Field fitted on about ``most_documents`` texts that hold a digit or an ``@``, chosen by a hash of the id.

    Texts of more than ``longest`` characters don't take part, which bounds what the driver holds.
    Without any text to learn from, the field adds nothing to the patterns.
    """
    marked = docs.where(F.col(text_col).rlike("[0-9@]") & (F.length(text_col) <= longest)).select(text_col, F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 20)).alias("draw"))
    total = marked.count()
    drawn = marked.where(F.col("draw") < int(most_documents / max(total, 1) * (1 << 20)) + 1)
    return SkipChainField(sorted(row[0] for row in drawn.select(text_col).collect()))


def find_personal_data(docs: DataFrame, field: SkipChainField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of every row: ``kind``, ``start``, ``end`` (exclusive, in code points) and ``by_pattern``.

    Spans are in order of start, then kind as in :data:`KINDS`; those that the field adds
    never overlap one found by a pattern.  Null and empty texts have no spans.  Only the
    text matters, so repeated rows get equal spans; further columns are ignored.
    """
    ship_package(docs.sparkSession)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans: list[list[dict]] = []
            for start in range(0, len(batch), 256):
                texts = [text.as_py() or "" for text in batch.column(1)[start:start + 256]]
                found = [pattern_spans(text) for text in texts]
                for own, more in zip(found, field.added_spans(texts, found)):
                    every = sorted([(*s, True) for s in own] + [(*s, False) for s in more])
                    spans.append([{"kind": KINDS[k], "start": a, "end": b, "by_pattern": sure} for a, k, b, sure in every])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        find, "doc_id long, spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all ``documents``: counts and digest of what the patterns find, and all spans as text."""
    docs = read_table(spark, folder, "documents")
    found = find_personal_data(docs, learn_field(docs))
    sure = F.filter("spans", lambda span: span["by_pattern"])
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(sure, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(line(sure), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"))
