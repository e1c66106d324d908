"""Helpers that read the caller's session: shared folders and time zone."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their outputs, models and streaming checkpoints below it when
    the caller does not pass explicit paths.  Raises when it is not set,
    because a machine-local fallback would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # Spark Connect sessions expose no context; the setting must be given.
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root and context is not None and context.master.startswith("local"):
        # A single-machine session has no shared storage to name; a fresh
        # folder of its own serves it and is registered for later calls.
        root = tempfile.mkdtemp(prefix="sommelier-")
        context.setCheckpointDir(root)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; pass explicit output paths or "
            "configure a shared checkpoint folder"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, path: str | None = None) -> str:
    """Output folder of ``job``: ``path`` when given, else a fresh folder
    below the shared checkpoint root, unique per call."""
    if path:
        return path.rstrip("/")
    return f"{checkpoint_root(spark)}/sommelier/{job}-{uuid.uuid4().hex[:12]}"


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"
