"""Cost-balanced packing of documents into fixed-length training sequences.

Each task packs the documents it reads, block by block, so nothing is shuffled and a lost
task packs the same way again.  Within a block the documents are taken from the longest to
the shortest; each goes to the sequence that is cheapest so far and still has room, where a
piece of ``n`` tokens costs ``n + n * n / capacity``: a linear part for the dense layers and
a quadratic one for attention within the document.  A document that fits nowhere whole is
cut.  The sequences of a block hold exactly its tokens: whole ones, and the rest in
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadlens.llm.tables import read_table
from roadlens.session import ship_package

SCHEMA = "doc_id long, start long, length long, token_bytes binary, doc_tokens long, sequence_id long, offset long"
#: Texts of these characters only can be split into words by a rule and encoded word by word.
_PLAIN = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")
_WORD = re.compile(r"[a-zß-öø-ÿ]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\sa-zß-öø-ÿ0-9]+")


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, end_id: int = 2, block_tokens: int = 1 << 20) -> DataFrame:
    """Pieces of all documents in their sequences, as ``SCHEMA`` says.

    ``token_bytes`` holds the piece's ids as little-endian unsigned 32-bit numbers,
    ``start`` counts the document's ids before it, ``offset`` the ids before it in the
    sequence.  Every document ends with ``end_id``, so a null or empty text is one piece of
    one token.  Repeated rows and null ids are packed like any other row, and an empty
    table gives no pieces.  A task holds at most one block and one document at a time.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_cached_encoder(vocabulary)
        first = TaskContext.get().partitionId() << 36
        end = np.uint32(end_id).tobytes()
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                tokens.append(encode(text.as_py() or "") + end)
                held += len(tokens[-1]) // 4
                if held >= block_tokens:
                    packed, first = _pack_block(ids, tokens, capacity, first)
                    yield packed
                    ids, tokens, held = [], [], 0
        if ids:
            yield _pack_block(ids, tokens, capacity, first)[0]

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, SCHEMA)


def word_cached_encoder(vocabulary: str, most_words: int = 400_000) -> Callable[[str], bytes]:
    """Encoder of texts to little-endian 32-bit ids that looks frequent words up in a cache.

    The ids are those of the tokenizer in ``vocabulary`` (a lower-casing BPE that encodes
    each word by itself).  Texts with characters that its normaliser may change in other
    ways than lower-casing go through the tokenizer whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(vocabulary)
    byte_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    class Words(dict):
        def __missing__(self, word: str) -> bytes:
            spelled = word if word.isascii() else byte_letters.pre_tokenize_str(word)[0][0]
            packed = np.array([t.id for t in tokenizer.model.tokenize(spelled)], "<u4").tobytes()
            if len(self) < most_words:
                self[word] = packed
            return packed

    words = Words()

    def encode(text: str) -> bytes:
        if "<|" in text or not _PLAIN.fullmatch(text):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(words.__getitem__, _WORD.findall(text.lower())))

    return encode


def place(lengths: list[int], capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Pieces ``(document, start, length, sequence, offset)`` of documents of these lengths, and the number of sequences."""
    total = sum(lengths)
    rest = total % capacity
    sizes = [capacity] * (total // capacity) + [1 << b for b in range(capacity.bit_length()) if rest >> b & 1]
    size = np.array(sizes)
    room, cost, pieces = size.copy(), np.zeros(len(sizes)), []
    for doc in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        start = 0
        while start < lengths[doc]:
            left = lengths[doc] - start
            fits = room >= left
            # cut where the longest piece goes in, if the rest fits nowhere whole
            k = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            n = min(left, int(room[k]))
            pieces.append((doc, start, n, k, int(size[k] - room[k])))
            room[k] -= n
            cost[k] += n + n * n / capacity
            start += n
    return pieces, len(sizes)


def _pack_block(ids: list, tokens: list[bytes], capacity: int, first: int) -> tuple[pa.RecordBatch, int]:
    lengths = [len(t) // 4 for t in tokens]
    pieces, sequences = place(lengths, capacity)
    columns = ([ids[d] for d, *_ in pieces], [s for _, s, *_ in pieces], [n for _, _, n, *_ in pieces],
               [tokens[d][4 * s:4 * (s + n)] for d, s, n, *_ in pieces], [lengths[d] for d, *_ in pieces],
               [first + k for *_, k, _ in pieces], [at for *_, at in pieces])
    kinds = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      [f.split()[0] for f in SCHEMA.split(", ")]), first + sequences


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_table(pieces: DataFrame) -> DataFrame:
    """``pieces`` with a checksum in place of the ids themselves."""
    return pieces.select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 4096 tokens."""
    return piece_table(pack_documents(read_table(spark, folder, "documents"), tokenizer_path()))
