"""Session settings and the shared work folder used by writing jobs."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

UTC = _dt.timezone.utc


# Bronze rows are fat (one landed file each) and explode into hundreds of candidates, so a
# scan split should follow each core's share of the input rather than the 4 MB open-cost
# floor; and small shuffles should not be coalesced below a few hundred KB per task.  Both
# only change plans for small inputs: large scans are capped by maxPartitionBytes and large
# shuffles by the advisory partition size.  Settings given at start-up win.
SMALL_INPUT_DEFAULTS = {
    "spark.sql.files.openCostInBytes": str(1 << 20),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(64 << 10),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC dates and adaptive execution.

    Calendar dates of timestamps (snapshot days, candle days, run days) are defined in UTC,
    so the session time zone must be UTC whatever the cluster default is.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    startup = spark.sparkContext.getConf()
    for key, value in SMALL_INPUT_DEFAULTS.items():
        if not startup.contains(key):
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = "local[*]", app: str = "coinlake", **conf: str) -> SparkSession:
    """Create a session with settings suited to the jobs (used by tests and the CLI).

    ``master=None`` leaves the master to the environment (e.g. ``spark-submit``).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide shared folder named by ``spark.checkpoint.dir``.

    Jobs that write tables, checkpoints or stream state put them under this folder, never on
    a machine-local disk, so that they survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
        # A single-machine session (tests, a laptop) has no shared store: use a scratch folder.
        root = tempfile.mkdtemp(prefix="coinlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def as_utc(value):
    """A collected timestamp with its zone.  Spark hands timestamps to Python in the local time of
    the process, without a zone; other values are returned as they are."""
    return value.astimezone(UTC) if isinstance(value, _dt.datetime) else value


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class RunContext:
    """Identity of one pipeline run: an id and one UTC instant stamped on every row it writes."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    run_ts: _dt.datetime = field(default_factory=lambda: _dt.datetime.now(UTC))
