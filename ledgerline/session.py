"""Session helpers: building a local session and locating shared work folders.

Jobs that must materialize intermediate results (to cut lineage, or because a
step is a sink) write below a *work root*. On a cluster that is the shared
folder named by ``spark.checkpoint.dir``, which must be set there; a local session may use its warehouse folder.
Each run takes a fresh, uniquely named sub-folder, so nothing is ever cleared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Compiled rule sets produce generated methods above HotSpot's 8 KB JIT limit; without
# this flag such methods stay in the bytecode interpreter.
JIT_OPTIONS = "-XX:-DontCompileHugeMethods"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ledgerline",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC wall clock, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    extra = dict(extra or {})
    for key in ("spark.driver.extraJavaOptions", "spark.executor.extraJavaOptions"):
        extra[key] = f"{extra.get(key, '')} {JIT_OPTIONS}".strip()
    for key, value in extra.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the checkpoint folder, in a local session else the warehouse."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable; keeps a folder the cluster already names."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get(CHECKPOINT_CONF, None) or f"{work_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path below the work root, unique to this call."""
    return f"{work_root(spark)}/ledgerline/{name}-{uuid.uuid4().hex[:12]}"
