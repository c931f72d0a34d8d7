"""A Merkle manifest of a corpus: digests by which any copy of a document can be checked on its own.

Every source has a hash tree over its documents in doc_id order, and the roots of the sources have a tree of
their own. The leaves lie in aligned partitions, each a subtree of whole levels. Above them partitions
exchange roots in rounds, like the stages of a butterfly network: in each round a partition meets one
partition of every sibling subtree, and all of them hash the common parent for themselves. After the last
round each partition holds the root and all siblings on its way there, so nothing has to be passed down.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkflow.llm.ranking import sorted_ranks
from inkflow.session import materialize

#: Children of a node, and the levels of the tree that one partition of leaves covers.
FANOUT, LEAF_LEVELS = 16, 3

#: What a record's digest covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<left string, right string>>"


def record_digest(*fields: Column) -> Column:
    """The sha256, in lower-case hex, of each field's UTF-8 length, a colon and its value; ``-`` for a null."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _hash(*texts: str) -> str:
    return sha256("".join(texts).encode("ascii")).hexdigest()


def tree_levels(leaves: int, fanout: int = FANOUT) -> int:
    """Levels above the leaves until a single node is left."""
    levels, width = 0, 1
    while width < leaves:
        levels, width = levels + 1, width * fanout
    return levels


def subtree(leaves: list[str], levels: int, fanout: int = FANOUT) -> list[list[str]]:
    """The nodes of each level above ``leaves``, which are the first of them."""
    nodes = [leaves]
    for _ in range(levels):
        below = nodes[-1]
        nodes.append([_hash(*below[k : k + fanout]) for k in range(0, len(below), fanout)])
    return nodes


def exchange_roots(nodes: DataFrame, rounds: int, fanout: int = FANOUT) -> DataFrame:
    """Let the nodes of each tree learn their root and the siblings on the way to it.

    ``nodes`` has tree, place (from 0), places (nodes of the tree) and node (a digest). In each round a
    node meets at most one node of every sibling subtree. The last subtree may have fewer nodes than its
    siblings; its nodes then take part in several meetings. Returns tree, place, node (now the root) and
    path (per level the siblings to the left and to the right).
    """
    nodes = nodes.select("tree", "place", "places", "node", F.array().cast(_PATH).alias("path"))
    for level in range(rounds):
        stride = fanout**level
        number = F.floor(F.col("place") / stride)
        digit, lane = number % fanout, F.col("place") % stride
        last = number == F.floor((F.col("places") - 1) / stride)
        width = F.when(last & (digit > 0), F.col("places") - number * stride).otherwise(stride)
        meetings = nodes.select(
            "*", F.floor(number / fanout).alias("parent"), digit.alias("digit"), lane.alias("own_lane"),
            F.explode(F.sequence(lane, F.greatest(lane, F.lit(stride - 1)), width)).alias("lane"))
        met = F.sort_array(F.collect_list(F.struct("digit", "node")).over(Window.partitionBy("tree", "parent", "lane")))
        joined = lambda kept: F.array_join(F.transform(F.filter("met", kept), lambda other: other["node"]), "")
        own = F.col("digit")
        step = F.struct(joined(lambda other: other["digit"] < own).alias("left"), joined(lambda other: other["digit"] > own).alias("right"))
        grows = F.col("places") > stride
        nodes = meetings.withColumn("met", met).where("lane = own_lane").select(
            "tree", "place", "places",
            F.when(grows, F.sha2(joined(lambda other: F.lit(True)).cast("binary"), 256)).otherwise(F.col("node")).alias("node"),
            F.when(grows, F.concat("path", F.array(step))).otherwise(F.col("path")).alias("path"))
    return nodes.select("tree", "place", "node", "path")


def _with_roots(fanout: int, levels: int) -> object:
    """A function for mapInArrow that adds to each partition of leaves the root of its subtree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [[leaf["leaf"] for leaf in x] for x in batch.column("leaves").to_pylist()]
            sizes = batch.column("places").to_pylist()
            roots = [subtree(x, min(levels, tree_levels(size, fanout)), fanout)[-1][0] for x, size in zip(leaves, sizes)]
            yield batch.append_column("node", pa.array(roots, pa.string()))

    return run


def _proofs(fanout: int, levels: int) -> object:
    """A function for mapInArrow that gives each leaf its proof and follows it from the received digest to the root."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                rows = part["leaves"]
                nodes = subtree([row["leaf"] for row in rows], min(levels, tree_levels(part["places"], fanout)), fanout)
                above = [(step["left"], step["right"]) for step in part["path"]]
                proofs, folded = [], []
                for k, row in enumerate(rows):
                    path = []
                    for below in nodes[:-1]:
                        first = k - k % fanout
                        path.append(("".join(below[first:k]), "".join(below[k + 1 : first + fanout])))
                        k //= fanout
                    path += above
                    digest = row["received"]
                    for left, right in path:
                        digest = _hash(left, digest, right)
                    proofs.append(_hash(*(side for step in path for side in step)))
                    folded.append(digest)
                yield pa.record_batch(
                    [pa.array([row["doc_id"] for row in rows], pa.int64()), pa.array([row["leaf"] for row in rows]),
                     pa.array([part["subroot"]] * len(rows), pa.string()), pa.array([part["root"]] * len(rows), pa.string()),
                     pa.array(proofs, pa.string()), pa.array(folded, pa.string())],
                    names=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    return run


def merkle_manifest(documents: DataFrame, received: dict[str, str] | None = None,
                    fanout: int = FANOUT, levels: int = LEAF_LEVELS) -> DataFrame:
    """Per document its leaf, its source's root, the corpus root, and whether its received copy belongs to them.

    ``received`` names, for fields whose copy is to be checked, the column that holds the copy. The copy's
    digest is hashed with the siblings of the recorded leaf up to ``folded_root``; it is ``verified`` if
    that is the root. ``proof_sha256`` is the digest of all these siblings, from the leaf's to those of the
    source's root, each level from left to right.

    Nulls have a digest of their own, so a null text differs from an empty one; a null source comes before
    all others. Documents that share a doc_id are ordered by digest, and equal rows are leaves of their own.
    Other columns are ignored. An empty table has no leaves and no root.
    """
    copies = {name: F.col((received or {}).get(name, name)) for name in FIELDS}
    rows = materialize(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("name"),
        record_digest(*map(F.col, FIELDS)).alias("leaf"), record_digest(*copies.values()).alias("received")), "leaves")
    width = fanout**levels
    parts = (sorted_ranks(rows, "name", "doc_id", "leaf", "received")
             .groupBy(F.col("group_rank").alias("tree"), F.floor(F.col("rank") / width).alias("place"))
             .agg(F.max("group_size").alias("places"),
                  F.sort_array(F.collect_list(F.struct("rank", "doc_id", "leaf", "received"))).alias("leaves")))
    shape = ("tree long, place long, places long, "
             "leaves array<struct<rank long, doc_id long, leaf string, received string>>, node string")
    parts = materialize(parts.mapInArrow(_with_roots(fanout, levels), shape), "subtrees")
    largest, trees = parts.agg(F.coalesce(F.max("places"), F.lit(0)), F.coalesce(F.max("tree") + 1, F.lit(0))).first()

    lower = materialize(exchange_roots(
        parts.select("tree", "place", F.ceil(F.col("places") / width).alias("places"), "node"),
        tree_levels(-(-largest // width), fanout), fanout), "paths")
    sources = lower.where("place = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(trees).alias("places"), "node")
    upper = exchange_roots(sources, tree_levels(trees, fanout), fanout).select(
        F.col("place").alias("tree"), F.col("node").alias("root"), F.col("path").alias("upper_path"))
    paths = lower.join(upper, "tree").select(
        "tree", "place", F.col("node").alias("subroot"), "root", F.concat("path", "upper_path").alias("path"))
    shape = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    proven = parts.drop("node").join(paths, ["tree", "place"]).mapInArrow(_proofs(fanout, levels), shape)
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
