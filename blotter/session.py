"""Session helpers: a local session for development and the shared folder
that long jobs and streams use for checkpoints.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "blotter", memory: str = "8g"
) -> SparkSession:
    """A ``local[cores]`` session tuned for small data: AQE on, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.
    Only a local-mode session, where every task runs on this machine, gets a
    fresh folder of its own when the setting is missing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="blotter-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run a block with a session setting changed, then put it back."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
