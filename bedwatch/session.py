"""Spark session settings and the shared working folder."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution with skew
# splitting (one hospital key can hold a large share of the feed), and no UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "bedwatch", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above, plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir`` (or the checkpoint folder set
    on the SparkContext). Jobs that cut lineage or keep progress write below
    it, so that a lost executor never takes intermediate results with it. Only
    a session that runs in a single process gets a temporary folder instead
    when none is set; on a cluster that is an error.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = value.get() if value.isDefined() else None
    if not value and re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
        value = tempfile.mkdtemp(prefix="bedwatch-shared-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach")
    return value.rstrip("/")
