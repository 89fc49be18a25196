"""Session helpers: a tuned local session for tests and a shared scratch folder.

Jobs cut long lineage by writing intermediate tables below the folder named in
``spark.checkpoint.dir``; on a cluster that setting names shared storage.  A
folder is chosen here only when the session has none (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "leakless",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with settings suited to the library (AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config(_CHECKPOINT_KEY, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh one is chosen only for a local session that has none configured.

    Elsewhere a folder of one machine would be out of reach of the others, so the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="leakless-ckpt-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run's tables."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


_SHARED: dict = {}


def _input_state(spark: SparkSession, folder: str, tables: tuple[str, ...]) -> frozenset:
    """Name, size and time of change of every file below the given tables, without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(folder, t) for t in tables])
    return frozenset(tuple(r) for r in files.select("path", "length", "modificationTime").collect())


def shared(spark: SparkSession, kind: type, folder: str):
    """One workflow object per (session, workflow kind, input folder), as long as its input files stay the same.

    Workflows hold fitted state and checkpointed tables; sharing them lets
    several reports of one job reuse a single fit instead of refitting.
    """
    key = (id(spark), kind.__qualname__, str(folder))
    state = _input_state(spark, folder, kind.tables)
    found, known = _SHARED.get(key, (None, None))
    if found is None or found.spark is not spark or state != known:
        found = kind(spark, folder)
        _SHARED[key] = found, state
    return found
