"""Session settings, shared folders and the output database.

Library code never invents a machine-local folder: every scratch or output folder is
created under the shared folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DATABASE_CONF = "moodgauge.database"
DEFAULT_DATABASE = "moodgauge"

# Settings every job relies on: ANSI SQL, UTC wall times and adaptive execution
# (runtime broadcast of small shuffle outputs, skew splitting, partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "moodgauge", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and scratch output.

    ``spark.checkpoint.dir`` names it. Where that is unset, as on a laptop, a folder under the
    warehouse is used and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable with the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared root, unique to this call."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def output_database(spark: SparkSession) -> str:
    """The database holding every table this library writes; created on first use.

    A database the catalog does not know yet gets a fresh folder under the warehouse, so
    managed tables never collide with folders left by an earlier session of a
    session-scoped catalog.
    """
    name = spark.conf.get(DATABASE_CONF, DEFAULT_DATABASE)
    if not spark.catalog.databaseExists(name):
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        location = f"{warehouse}/{name}-{uuid.uuid4().hex[:12]}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def qualified(spark: SparkSession, table: str) -> str:
    """``database.table`` for a table of the output database, quoted."""
    return f"`{output_database(spark)}`.`{table}`"
