"""A Merkle tree over the rows of a dataset, which proves for every row that it is unchanged.

Every row is a leaf. The leaves of a group, in the order of their ids, are hashed in runs of eight up
to the root of the group, and the groups' roots in the same way up to the root of the dataset. Who
knows that root can check any single row with its proof: the digests beside its way up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riftlake.session import workspace

RUN = 8  # consecutive nodes under one parent
BLOCK = 8 ** 3  # nodes that share a window; whole runs, so no run is cut


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row. Each value is its length in bytes, a colon and its text, or a dash for null, so
    that no two different rows are written alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def numbered_leaves(leaves: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """Adds `place`, from 0 in each `group` in the given order, and `size`, the leaves of the group.

    Rows are sorted in ranges, which split a large group over many tasks. The ranges are written once,
    so their numbers hold for all later steps, and their sizes say where each begins.
    """
    ranges = leaves.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    ranges.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).write.parquet(path)
    ranges = leaves.sparkSession.read.parquet(path)
    group = Window.partitionBy("group")
    before = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranges.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
             .select("group", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("n").over(group).alias("size")))
    return ranges.join(parts, ["group", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def grow(leaves: DataFrame, path: str) -> list[DataFrame]:
    """The levels of the trees over `leaves` (`group`, `place`, `size`, `digest`), from the leaves up.

    Every node gets `left` and `right`, the digests of its siblings on either side. They stand a fixed
    number of rows before and after it, as far as its slot in the run and the length of the run allow.
    The first node of each run makes the parent. A node that is alone in its level is a root.
    """
    spark, levels, level = leaves.sparkSession, [], leaves
    rows = Window.partitionBy("group", F.floor(F.col("place") / BLOCK)).orderBy("place")
    slot = F.col("place") % RUN
    length = F.least(F.lit(RUN), F.col("size") - F.col("place") + slot)
    left = [F.when(slot >= back, F.lag("digest", back).over(rows)).otherwise("") for back in range(RUN - 1, 0, -1)]
    right = [F.when(slot + ahead < length, F.lead("digest", ahead).over(rows)).otherwise("") for ahead in range(1, RUN)]
    while True:
        level.select("*", F.concat(*left).alias("left"), F.concat(*right).alias("right")).write.parquet(f"{path}-{len(levels)}")
        levels.append(spark.read.parquet(f"{path}-{len(levels)}"))
        children = levels[-1].where("size > 1")
        if children.isEmpty():
            return levels
        level = children.where(slot == 0).select(
            "group", F.floor(F.col("place") / RUN).alias("place"), F.ceil(F.col("size") / RUN).alias("size"),
            F.sha2(F.concat("digest", "right"), 256).alias("digest"))


def roots(levels: list[DataFrame]) -> DataFrame:
    """The root of every group: `group` and `digest`."""
    found = [level.where("size = 1").select("group", "digest") for level in levels]
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0]


def proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the columns of `tops`, one row per `group`, whose `proof` is extended downwards.

    Proofs are handed from parents to children. A level has an eighth of the rows of the one below, so all
    joins together read little more than the last.
    """
    steps = F.array(F.struct("left", "right"))
    above = None
    for level in reversed(levels):
        nodes = level.where("size = 1").join(tops, "group")
        if above is not None:
            parents = above.select("group", F.col("place").alias("parent"), *[c for c in tops.columns if c != "group"])
            nodes = nodes.unionByName(
                level.where("size > 1").withColumn("parent", F.floor(F.col("place") / RUN))
                .join(parents, ["group", "parent"]).withColumn("proof", F.concat(steps, "proof")).drop("parent"))
        above = nodes
    return above


def fold(leaf: Column, proof: Column) -> Column:
    """The root that `leaf` leads to with the siblings in `proof`."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf's level up and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def dataset_manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                     id_col: str = "doc_id", group_col: str = "lang", presented: Column | None = None) -> DataFrame:
    """The manifest of `docs`: every row's place in the tree and the proof that it belongs there.

    Returns one row per input row: the id column, `leaf` (digest of `columns`), `subroot` (root of its
    group), `root`, `proof` (siblings as `left` and `right`, from the leaf up) and `presented`. The last is
    the digest that the caller wants to check against the proof, by default the leaf itself.

    Groups are ordered by name, null first. Rows that share an id, or have none, are ordered by their
    digest; equal rows are equal leaves side by side. Columns not named are not covered. An empty table
    has no root and gives no rows.
    """
    path = workspace(docs.sparkSession, "manifest")
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    digest = leaf_digest(*[F.col(name) for name in columns])
    leaves = docs.select(group.alias("group"), F.col(id_col).alias("id"), digest.alias("digest"),
                         F.lit(None).cast("string").alias("presented") if presented is None else presented.alias("presented"))
    levels = grow(numbered_leaves(leaves, ["id", "digest"], f"{path}/leaves"), f"{path}/level")
    subroots = roots(levels).select(F.lit("").alias("group"), F.col("group").alias("name"), "digest")
    top = grow(numbered_leaves(subroots, ["name"], f"{path}/groups"), f"{path}/top")
    root = roots(top).first()
    none = F.array().cast("array<struct<left: string, right: string>>")
    start = docs.sparkSession.range(1).select(F.lit("").alias("group"), none.alias("proof"))
    tops = proofs(top, start).select(F.col("name").alias("group"), F.col("digest").alias("subroot"), "proof")
    return proofs(levels, tops).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot",
        F.lit(root["digest"] if root else None).cast("string").alias("root"), "proof",
        F.coalesce("presented", "digest").alias("presented"))
