"""Spark session helpers and shared storage locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.sensorspark.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "sensorspark", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Adaptive execution re-plans joins and coalesces small shuffles at run
    time; the UI is off because batch jobs never need it.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Where the setting is absent, a folder below the session's warehouse is
    used: every executor can reach the warehouse, which does not hold for a
    machine's temporary folder.  The folder is registered with the session,
    so ``DataFrame.checkpoint()`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = output_root(spark).rstrip("/") + "/checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Folder where jobs write their tables when no path is given.

    ``spark.sensorspark.output.dir`` wins; otherwise a ``sensorspark``
    folder under the session's warehouse directory, the shared location a
    cluster keeps tables in.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/sensorspark"
    return root


def job_path(spark: SparkSession, *parts: str, source: str | None = None) -> str:
    """A path below :func:`output_root` for one job's table.

    ``source`` (the input folder) adds a short digest of it, so runs over
    different inputs keep separate tables.
    """
    if source is not None:
        import hashlib

        parts = (*parts, "src-" + hashlib.sha1(source.encode()).hexdigest()[:10])
    return "/".join([output_root(spark).rstrip("/"), *parts])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for an intermediate table."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared table and read it back.

    Cuts the lineage: what follows rereads the table when an executor is
    lost, and frames that are used several times are computed once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``sensorspark`` importable by Python workers.

    Arrow-batched tasks unpickle functions defined in this package, so the
    workers must be able to import it.  When it is not installed on the
    executors, a zip of the package is added to the session once.
    """
    key = id(spark.sparkContext)
    if key in _SHIPPED:
        return
    _SHIPPED.add(key)
    import importlib.util
    import tempfile
    import zipfile

    spec = importlib.util.find_spec("sensorspark")
    if spec is None or not spec.submodule_search_locations:
        return
    pkg_dir = list(spec.submodule_search_locations)[0]
    parent = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="sensorspark-pkg-"), "sensorspark.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(target)
