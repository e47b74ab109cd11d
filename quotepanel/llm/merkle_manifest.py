"""A Merkle manifest of a dataset: one digest for the whole, and for every row a proof that it belongs.

Each row is a leaf.  The leaves of a group, such as a language, form a tree,
and the groups' roots form another one above them.  A level is built by a
self-join: the first node of every run of siblings fetches the others by their
computed positions and emits the parent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotepanel.session import stored

#: Children of a node.
FANOUT = 8
#: Characters of a digest in hexadecimal.
WIDTH = 64
NODE = ["tree", "at"]


def record_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text; a null as a dash."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their position ``at`` in their ``tree`` by ``order``, from 0, and the tree's size ``n``.

    Rows are sorted in ranges over all tasks.  What a range holds of a tree
    is counted, so no task sees a whole tree.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(ranges.withColumn("_row", F.monotonically_increasing_id()), "merkle_order")
    placed = placed.withColumn("_range", F.shiftright("_row", 33))
    tree = Window.partitionBy("tree")
    counts = placed.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_size"))
    counts = counts.select(
        "tree", "_range", F.sum("_size").over(tree).alias("n"),
        (F.sum("_size").over(tree.orderBy("_range")) - F.col("_size") - F.col("_first")).alias("_shift"))
    return (placed.join(counts, ["tree", "_range"]).withColumn("at", F.col("_row") + F.col("_shift"))
            .drop("_row", "_range", "_shift"))


def parents(nodes: DataFrame) -> DataFrame:
    """The next level above ``nodes`` (``tree``, ``at``, ``n``, ``digest``), for trees that have one.

    ``run`` holds the children's digests one after the other.
    """
    nodes = nodes.where("n > 1")
    first = nodes.where(F.col("at") % FANOUT == 0).select(
        "tree", F.col("at").alias("first"), "n", F.explode(F.sequence(F.lit(0), F.lit(FANOUT - 1))).alias("offset"))
    runs = first.withColumn("at", F.col("first") + F.col("offset")).join(nodes.select(*NODE, "digest"), NODE)
    run = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("offset", "digest"))), lambda child: child["digest"]), "")
    return runs.groupBy("tree", "first").agg(F.max("n").alias("n"), run.alias("run")).select(
        "tree", (F.col("first") / FANOUT).cast("long").alias("at"), F.ceil(F.col("n") / FANOUT).alias("n"), "run",
        F.sha2("run", 256).alias("digest"))


def levels_above(leaves: DataFrame) -> list[DataFrame]:
    """All levels above ``leaves``, the lowest first; each is stored."""
    largest = leaves.agg(F.max("n")).first()[0] or 0
    levels = []
    while largest > 1:
        levels.append(stored(parents(levels[-1] if levels else leaves), "merkle_level"))
        largest = -(-largest // FANOUT)
    return levels


def with_paths(leaves: DataFrame, levels: Sequence[DataFrame], roots: DataFrame) -> DataFrame:
    """``leaves`` with their ``path``: from the leaf to the top, what stands before and after its node in each run.

    ``roots`` has the columns that the nodes of a ``tree`` share, with the ``path`` from its root upwards.
    """
    shared = [c for c in roots.columns if c not in ("tree", "path")]
    above = None
    for level in [*reversed(levels), leaves]:
        found = level.where("n = 1").join(roots, "tree")
        if above is not None:
            start = (F.col("at") % FANOUT * WIDTH).cast("int")
            step = F.struct(F.substring("_run", F.lit(1), start).alias("before"),
                            F.substring("_run", start + WIDTH + 1, F.lit(FANOUT * WIDTH)).alias("after"))
            upper = above.select("tree", F.col("at").alias("_up"), F.col("run").alias("_run"),
                                 F.col("path").alias("_path"), *shared)
            below = (level.where("n > 1").withColumn("_up", (F.col("at") / FANOUT).cast("long"))
                     .join(upper, ["tree", "_up"]).withColumn("path", F.concat(F.array(step), "_path")))
            found = found.unionByName(below.select(*found.columns))
        above = found
    return above


def dataset_manifest(docs: DataFrame, fields: Sequence[str], group: str, key: str,
                     received: Mapping[str, str] | None = None) -> DataFrame:
    """Every row's place in the Merkle tree over ``docs``.

    Leaves are digests of ``fields``.  Those of one ``group`` value ascend by
    ``key``; the groups' roots ascend by group, null first.  Rows that share a
    key are ordered by digest, equal rows count each, and an empty table has no
    rows.  ``received`` names, for some fields, the column with the value that
    arrived in a copy of the dataset.

    Returns ``key``, ``leaf``, ``received_leaf``, ``subroot`` (the group's),
    ``root`` and ``path``, from which :func:`fold` recomputes the root.
    """
    received = received or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stored(docs.select(
        tree.alias("tree"), F.col(key).alias("key"), record_digest([F.col(c) for c in fields]).alias("digest"),
        record_digest([F.col(received.get(c, c)) for c in fields]).alias("received_leaf"),
        F.monotonically_increasing_id().alias("row")), "merkle_leaves")  # the row parts masses of equal rows
    leaves = stored(numbered(leaves, ["key", "digest", "row"]).drop("row"), "merkle_leaves")
    levels = levels_above(leaves)
    subroots = None
    for level in [leaves, *levels]:
        lone = level.where("n = 1").select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
        subroots = lone if subroots is None else subroots.unionByName(lone)
    subroots = stored(numbered(subroots, ["group"]), "merkle_subroots")
    upper = levels_above(subroots)
    top = (upper[-1] if upper else subroots).select(
        "tree", F.col("digest").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    roots = with_paths(subroots, upper, top).select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return with_paths(leaves, levels, roots).select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "received_leaf", "subroot", "root", "path")


def fold(path: Column | str, leaf: Column | str) -> Column:
    """The root that follows from ``leaf`` and the siblings along its ``path``."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(path: Column | str) -> Column:
    """SHA-256 of all siblings along ``path``, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def verified_rows(manifest: DataFrame, key: str) -> DataFrame:
    """Whether each row's received form still leads to the root of ``manifest``, with a digest of its proof."""
    folded = fold("path", "received_leaf")
    return manifest.select(key, "leaf", "subroot", "root", proof_digest("path").alias("proof_sha256"),
                           folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
