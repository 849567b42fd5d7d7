"""Session settings and the shared folder that jobs write their outputs to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of this library expects: adaptive execution (partition
# coalescing and skew-join splitting at runtime), UTC session time and no UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

SHUFFLES_DROPPED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "mlworks",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and stream checkpoints.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session with
    no such setting gets a folder of its own, because there every executor
    shares the machine's disk.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        base = tempfile.mkdtemp(prefix="mlworks-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def shared_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path below the shared root; ``fresh`` appends a unique run folder."""
    pieces = [shared_root(spark), *parts]
    if fresh:
        pieces.append(uuid.uuid4().hex[:12])
    return "/".join(p.strip("/") if i else p for i, p in enumerate(pieces))


def written_once(df: DataFrame, *parts: str) -> DataFrame:
    """Write a frame to a fresh folder below the shared root and read it from there.

    Every later use then sees the same rows in the same partitions as
    recorded, which re-evaluating a sort does not promise. What was shuffled
    for it is not needed again and leaves the disk at once.
    """
    spark = df.sparkSession
    path = shared_path(spark, *parts, fresh=True)
    before = spark.conf.get(SHUFFLES_DROPPED, "false")
    spark.conf.set(SHUFFLES_DROPPED, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLES_DROPPED, before)
    return spark.read.schema(df.schema).parquet(path)


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(root, f"{name}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, as ``--py-files`` would.

    Jobs that run NumPy or pandas inside tasks send functions that refer to
    this package; the package is zipped once per Spark context on the driver
    and distributed with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_mlworks_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if not os.path.isdir(package_dir):
        sc._mlworks_shipped = True
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="mlworks-pkg-"), "mlworks.zip")
    parent = os.path.dirname(package_dir)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    sc._mlworks_shipped = True
