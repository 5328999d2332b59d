"""Session settings and shared working folders.

Every job works in UTC: stored times carry no zone and are read as UTC, and
order requests with an explicit zone are converted to UTC.  Jobs that write
(refresh runs, intake stores, quality tables, exports) put their output under
a shared working folder.  That folder is the session setting
``spark.souk.workdir`` when present, else ``<spark.checkpoint.dir>/souk``; on a
cluster both must name shared storage that every executor can reach.  Only a
local session (master ``local[...]``) without either falls back to a private
temporary folder.

State that lasts from run to run lies where these settings say; without them each
job starts afresh in a folder of its own:

* ``spark.souk.warehouse``  published warehouse runs, which refreshes extend and reports read
* ``spark.souk.store``      stored orders, lines and intake outcomes, with the streams' checkpoints

Reports look back from now, or from the time in ``spark.souk.as_of`` or in the
environment variable ``SOUK_AS_OF`` (``yyyy-MM-dd HH:mm:ss``, UTC).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WORKDIR_CONF = "spark.souk.workdir"
WAREHOUSE_CONF = "spark.souk.warehouse"
STORE_CONF = "spark.souk.store"
AS_OF_CONF = "spark.souk.as_of"


def local_session(cores: int = 8, app: str = "souk", memory: str = "8g") -> SparkSession:
    """A local session with the settings the jobs are designed for.

    Adaptive execution re-plans joins at run time (broadcasting sides that
    turn out small, splitting skewed partitions), which the fact joins rely on
    when one product or one customer holds a large share of the rows.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone all stored times are in."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    return spark.conf.get("spark.checkpoint.dir", None) or None


def workdir(spark: SparkSession) -> str:
    """Root of the shared folder that jobs write into."""
    explicit = spark.conf.get(WORKDIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark)
    if base:
        return base.rstrip("/") + "/souk"
    if spark.sparkContext.master.startswith("local"):
        # A local session has no cluster to share with: a private folder will do.
        local = tempfile.mkdtemp(prefix="souk-work-")
        spark.conf.set(WORKDIR_CONF, local)
        return local
    raise ValueError(
        f"no shared working folder: set {WORKDIR_CONF} or spark.checkpoint.dir on the session"
    )


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, never shared with another run."""
    return f"{workdir(spark)}/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, setting: str, job: str) -> str:
    """The folder that a setting names for lasting state, or a fresh one."""
    return spark.conf.get(setting, None) or new_job_dir(spark, job)


def utc_now() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def report_time(spark: SparkSession) -> str:
    """The time that reports look back from."""
    return spark.conf.get(AS_OF_CONF, None) or os.environ.get("SOUK_AS_OF") or utc_now()
