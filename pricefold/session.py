"""Session settings and shared storage locations.

Jobs never pick machine-local folders. Tables a job writes (landing tables,
merged copies of stored tables, stream checkpoints) go under the shared folder
named by the session's ``spark.checkpoint.dir``, or under an explicit path the
caller passes in.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from datetime import date

from pyspark.sql import SparkSession

# Settings read from the session conf, with the defaults used when unset.
AS_OF_KEY = "pricefold.asOf"
DEFAULT_AS_OF = "2025-07-01"
START_KEY = "pricefold.defaultStart"
DEFAULT_START = "2025-01-01"
# Number of tasks that pages are dealt to before parsing; unset, a page is parsed where it is read.
PARSE_TASKS_KEY = "pricefold.parseTasks"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "pricefold", shared: str | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE with skew handling, UTC, Arrow transfer.

    ``shared`` is the folder that the driver and all executors can reach; jobs write their tables there.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shared:
        builder = builder.config("spark.checkpoint.dir", shared)
    return builder.getOrCreate()


def as_of(spark: SparkSession) -> date:
    """The run day jobs plan against; fixed per run so reruns are reproducible."""
    return date.fromisoformat(spark.conf.get(AS_OF_KEY, DEFAULT_AS_OF))


def default_start(spark: SparkSession) -> date:
    """First day fetched for a source with no override and no stored history."""
    return date.fromisoformat(spark.conf.get(START_KEY, DEFAULT_START))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when a cluster's session names none.

    A session that runs inside one process gets a temporary folder instead.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[[^-]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricefold-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder, or pass an explicit output path")
    return path.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh location for a table written by this run (never an existing path)."""
    return f"{shared_dir(spark)}/pricefold/{name}/{uuid.uuid4().hex}"


def ship_code_with_tasks() -> None:
    """Pickle this package's task functions by value, so executors need not have it installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["pricefold"])
