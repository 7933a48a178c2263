"""Merkle trees over the rows of a dataset, with a witness for every row.

Each tree takes its leaves in order.  Leaves are appended one by one: while a run of nodes
is open, the leaves below it have partial witnesses, and the sibling that completes the run
extends them.  Spark appends aligned blocks of leaves in parallel; the roots of a tree's
blocks are then further appends, to a tree of their own, until one root is left.

A node is the SHA-256 of the lower-case hex digests of its run, joined.  A witness lists
the runs from the leaf to the root, each as the digests of the run with ``*`` in the place of
the node itself; ``folded`` computes the root from it.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from roadlens.llm.tables import read_table
from roadlens.session import run_dir

#: Nodes in a run, and runs from a leaf to the root of its block (3 ** 8 = 6,561 leaves).
WIDTH, HEIGHT = 3, 8

_ADDED = {"row", "part", "shift", "position", "size", "block", "witness", "subroot", "root", "rest", "top",
          "its_tree", "its_part", "its_block"}


class OpenTree:
    """A tree that leaves are appended to, with the witness of each so far."""

    def __init__(self):
        self.witnesses: list[list[str]] = []
        self.runs: list[list[tuple[str, int]]] = []     # open nodes by level: digest, first leaf below
        self.closed: list[int] = []                      # complete runs by level

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, len(self.witnesses) - 1)

    def _add(self, level: int, digest: str, first: int) -> None:
        if level == len(self.runs):
            self.runs.append([])
            self.closed.append(0)
        self.runs[level].append((digest, first))
        if len(self.runs[level]) == WIDTH:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        self.closed[level] += 1
        digests = [digest for digest, _ in run]
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        for place, (_, first) in enumerate(run):
            step = "".join(digests[:place]) + "*" + "".join(digests[place + 1:])
            for witness in self.witnesses[first:ends[place]]:
                witness.append(step)
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), run[0][1])

    def root(self, height: int | None = None) -> str:
        """Close what is open, to the single node that is left, or to ``height`` runs above the leaves."""
        level = 0
        while True:
            run = self.runs[level]
            if run and (level < height if height is not None else self.closed[level] or len(run) > 1):
                self._close(level)
            elif run:
                return run[0][0]
            level += 1


def _append_block(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("position")
    tree = OpenTree()
    for digest in nodes["digest"].to_pylist():
        tree.append(digest)
    whole = nodes["size"][0].as_py() <= WIDTH ** HEIGHT
    root = tree.root(None if whole else HEIGHT)
    return (nodes.append_column("witness", pa.array(tree.witnesses, pa.list_(pa.string())))
            .append_column("root", pa.array([root] * len(nodes), pa.string())))


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``position`` and ``size`` in their tree.

    Rows are range-partitioned, so a tree of any size is spread evenly.  They are stored
    in that order first: a partitioning computed again may cut elsewhere.
    """
    spark, path = leaves.sparkSession, run_dir(leaves.sparkSession, "leaves")
    ordered = (leaves.repartitionByRange("tree", *order, "digest").sortWithinPartitions("tree", *order, "digest")
               .withColumn("row", F.monotonically_increasing_id()))
    ordered.write.parquet(path)
    rows = spark.read.schema(ordered.schema).parquet(path).withColumn("part", F.shiftright("row", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    parts = parts.select(F.col("tree").alias("its_tree"), F.col("part").alias("its_part"), F.sum("rows").over(tree).alias("size"),
                         (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"))
    return (rows.join(parts, F.col("tree").eqNullSafe(F.col("its_tree")) & (F.col("part") == F.col("its_part")))
            .select(*leaves.columns, (F.col("row") + F.col("shift")).alias("position"), "size"))


def _grown(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree``, ``position``, ``size``, ``digest`` and further columns) with ``witness`` and ``root``."""
    spark, path, block = nodes.sparkSession, run_dir(nodes.sparkSession, "blocks"), WIDTH ** HEIGHT
    nodes = nodes.withColumn("block", F.floor(F.col("position") / block))
    schema = T.StructType([*nodes.schema.fields, T.StructField("witness", T.ArrayType(T.StringType())),
                           T.StructField("root", T.StringType())])
    nodes.groupBy("tree", "block").applyInArrow(_append_block, schema).write.parquet(path)
    blocks = spark.read.schema(schema).parquet(path)
    if not blocks.where(F.col("size") > block).limit(1).count():
        return blocks.drop("block")
    above = _grown(blocks.where(F.col("position") % block == 0)
                   .select("tree", F.col("block").alias("position"), F.ceil(F.col("size") / block).alias("size"),
                           F.col("root").alias("digest")))
    above = above.select(F.col("tree").alias("its_tree"), F.col("position").alias("its_block"),
                         F.col("witness").alias("rest"), F.col("root").alias("top"))
    return _extended(blocks.join(above, F.col("tree").eqNullSafe(F.col("its_tree")) & (F.col("block") == F.col("its_block")))
                     .drop("block"))


def _extended(joined: DataFrame) -> DataFrame:
    """Witnesses continued by ``rest``, which leads on to ``top``."""
    return (joined.withColumn("witness", F.concat("witness", "rest")).withColumn("root", F.col("top"))
            .drop("its_tree", "its_block", "rest", "top"))


def with_witnesses(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``witness``, ``subroot`` and ``root``.

    ``leaves`` has a ``digest`` (lower-case hex) and a ``tree`` for each row, null being a tree
    too.  The leaves of a tree follow ``order``, rows alike in it their digest.  The roots of
    the trees, ordered by ``tree``, are the leaves of one more tree, which gives ``root``.
    Further columns are kept; names that this module adds are refused.
    """
    taken = _ADDED & set(leaves.columns)
    if taken:
        raise ValueError(f"rename the columns {', '.join(sorted(taken))}")
    trees = _grown(_numbered(leaves, order))
    tops = trees.where(F.col("position") == 0).select(F.lit(0).alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    tops = _grown(_numbered(tops, ["name"])).select(
        F.col("name").alias("its_tree"), F.col("witness").alias("rest"), F.col("root").alias("top"))
    proven = _extended(trees.withColumn("subroot", F.col("root")).join(tops, F.col("tree").eqNullSafe(F.col("its_tree"))))
    return proven.select(*leaves.columns, "witness", "subroot", "root")


def folded(digest: Column, witness: Column) -> Column:
    """The root that ``digest`` leads to; that of its tree if it is the one that ``witness`` was made for."""
    return F.aggregate(witness, digest, lambda node, run: F.sha2(F.replace(run, F.lit("*"), node), 256))


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value's size in bytes, a colon and the value, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether a copy found in storage still leads to the root.

    A source is a tree.  Copies of the documents whose id has an even CRC-32 have lost their
    line breaks; those that had any are found out.
    """
    docs = read_table(spark, folder, "documents")

    def leaf(text: Column) -> Column:
        return row_digest(docs["doc_id"], docs["source"], docs["lang"], docs["n_chars"], text)

    damaged = F.crc32(docs["doc_id"].cast("string")) % 2 == 0
    found = F.when(damaged, leaf(F.replace(docs["text"], F.lit("\n"), F.lit(""))))
    leaves = docs.select("doc_id", docs["source"].alias("tree"), leaf(docs["text"]).alias("digest"), found.alias("found"))
    proven = with_witnesses(leaves, ["doc_id"]).withColumn(
        "folded_root", folded(F.coalesce("found", "digest"), F.col("witness")))
    siblings = F.replace(F.array_join("witness", ""), F.lit("*"), F.lit(""))
    return proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
