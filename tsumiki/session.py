"""Session settings and the shared working folder of the jobs."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and splits
# skewed partitions at run time; the session zone is pinned so that date parts
# never depend on the machine (all shop timestamps are zone-less anyway).
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[*]", app: str = "tsumiki", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings above; cluster deployments pass their own master."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**SESSION_SETTINGS, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       "spark.ui.enabled": "false", **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir).

    Jobs keep snapshots, stream progress and lineage cuts under it, so that
    they survive the loss of any executor. It must be set by the deployment.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str, source_root: str) -> str:
    """A stable folder for one job's outputs over one source folder.

    The name carries a digest of the source path, so that jobs over different
    exports never share state, while reruns over the same export resume.
    """
    base = checkpoint_root(spark)
    # checkpoint dirs get a random leaf per application; keep state beside it
    parent = base.rsplit("/", 1)[0] if re.search(r"/[0-9a-f-]{36}$", base) else base
    digest = hashlib.sha1(os.path.abspath(source_root).encode()).hexdigest()[:10]
    leaf = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(source_root.rstrip("/")))
    return f"{parent}/tsumiki/{leaf}-{digest}/{job}"
