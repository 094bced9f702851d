"""Spark session settings and the shared work folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for epoch formatting, adaptive execution for runtime
# re-planning (coalescing, skew splits and broadcast decisions from measured sizes).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Adaptive coalescing merges shuffle partitions smaller than this. Partitioned writes of
    # small tables otherwise collapse into one task that writes every folder in turn; large
    # shuffles have partitions far above this size and are unaffected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "riftlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Returns a session with the lake's settings; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    listing = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if listing not in (conf or {}):
        # Listing a partitioned table starts one task per folder up to this bound; tables
        # written by day or by player have thousands of small folders, and a few tasks per
        # core list them faster than one task each.
        spark.conf.set(listing, str(max(16, 2 * spark.sparkContext.defaultParallelism)))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    On a local master with no folder configured, a fresh temporary folder is set as the
    checkpoint folder, since every task runs on this machine. On a cluster the setting must
    point at storage that every executor can reach, so its absence is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    root = tempfile.mkdtemp(prefix="riftlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for the tables of one run."""
    return f"{checkpoint_root(spark)}/riftlake/{name}-{uuid.uuid4().hex[:12]}"
