"""Merkle witnesses against trees built level by level in plain Python."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from roadlens.llm import merkle
from roadlens.llm.merkle import document_manifest, folded, with_witnesses


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Root, and for each leaf the digests before and after it, level by level."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, node in zip(paths, at):
            run = node - node % 3
            path.append((nodes[run:node], nodes[node + 1:run + 3]))
        at = [node // 3 for node in at]
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def manifest(leaves: dict) -> dict:
    """(subroot, root, path) by tree and place in it."""
    names = sorted(leaves, key=lambda name: (name is not None, (name or "").encode()))
    built = {name: tree(leaves[name]) for name in names}
    root, tops = tree([built[name][0] for name in names])
    return {(name, i): (built[name][0], root, path + tops[t])
            for t, name in enumerate(names) for i, path in enumerate(built[name][1])}


@pytest.mark.parametrize("height", [1, 2, 8])
def test_blocks_of_any_height_give_the_same_trees(spark, monkeypatch, height):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    block = merkle.WIDTH ** height

    def append(nodes):                       # workers don't see the patched height, and other tests use them again
        usual, merkle.HEIGHT = merkle.HEIGHT, height
        try:
            return merkle_append(nodes)
        finally:
            merkle.HEIGHT = usual

    merkle_append = merkle._append_block
    monkeypatch.setattr(merkle, "_append_block", append)
    leaves = {name: [digest(f"{name} {i}") for i in range(size)]
              for name, size in {None: 1, "": 2, "a": 3, "é": 10, "z": 28, "\U0001F600": 9, "hot": 4 * min(block, 20) + 1}.items()}
    rows = [(name, i, d, "kept") for name, ds in leaves.items() for i, d in enumerate(ds)]
    random.Random(4).shuffle(rows)
    made = with_witnesses(spark.createDataFrame(rows, "tree string, n int, digest string, extra string").repartition(5), ["n"])
    got = made.withColumn("folded", folded(F.col("digest"), F.col("witness"))).collect()
    want = manifest(leaves)
    assert len(got) == len(rows)
    for row in got:
        subroot, root, path = want[row.tree, row.n]
        assert (row.subroot, row.root, row.folded, row.extra) == (subroot, root, root, "kept")
        assert row.witness == ["".join(before) + "*" + "".join(after) for before, after in path]


def test_changed_rows_fail(spark):
    rows = [(name, i, digest(f"{name}{i}")) for name in "ab" for i in range(20)]
    made = with_witnesses(spark.createDataFrame(rows, "tree string, n int, digest string"), ["n"])
    assert made.where(folded(F.sha2("digest", 256), F.col("witness")) == F.col("root")).count() == 0


def test_repeated_and_null_keys(spark):
    rows = [("a", None, digest("x")), ("a", 1, digest("z")), ("a", 1, digest("y")), ("a", 1, digest("y"))]
    got = with_witnesses(spark.createDataFrame(rows, "tree string, n int, digest string"), ["n"]).collect()
    assert {r.root for r in got} == {tree([digest("x"), *sorted([digest("z"), digest("y"), digest("y")])])[0]}


def test_empty_table_and_clashing_names(spark):
    none = spark.createDataFrame([], "tree string, n int, digest string")
    assert with_witnesses(none, ["n"]).collect() == []
    with pytest.raises(ValueError, match="root"):
        with_witnesses(none.withColumn("root", F.lit(1)), ["n"])


def test_documents_table(spark, odd_dir):
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").orderBy("doc_id").collect()
    leaves, places, found = {}, {}, {}
    for d in docs:
        leaf, bare = (digest("".join(map(field, (d.doc_id, d.source, d.lang, d.n_chars, t))))
                      for t in (d.text, d.text and d.text.replace("\n", "")))
        places[d.doc_id] = d.source, len(leaves.setdefault(d.source, []))
        leaves[d.source].append(leaf)
        found[d.doc_id] = leaf, bare if zlib.crc32(str(d.doc_id).encode()) % 2 == 0 else leaf
    want = manifest(leaves)
    got = document_manifest(spark, odd_dir).collect()
    assert len(got) == len(docs)
    for row in got:
        subroot, root, path = want[places[row.doc_id]]
        leaf, node = found[row.doc_id]
        for before, after in path:
            node = digest("".join([*before, node, *after]))
        proof = digest("".join("".join(before + after) for before, after in path))
        assert tuple(row) == (row.doc_id, leaf, subroot, root, proof, node, node == root)
    assert {r.verified for r in got} == {True, False}
