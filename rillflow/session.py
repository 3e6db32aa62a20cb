"""Session helpers: UTC time zone, durable scratch folders and local sessions."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so epoch values map to the same instants everywhere."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, as ``--py-files`` would.

    Worker-side code (state functions, the feed source, list stores, partition
    hooks) imports ``rillflow``.  An installed package is already importable; in
    local mode a source checkout is zipped once per application and added with
    ``addPyFile``.  On a cluster, install the package or pass it with ``--py-files``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if not (sc.master or "").startswith("local"):
        _SHIPPED.add(app)
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if os.path.basename(os.path.dirname(package_dir)) not in ("site-packages", "dist-packages"):
        archive = os.path.join(tempfile.mkdtemp(prefix="rillflow-pkg-"), "rillflow.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
        sc.addPyFile(archive)
    _SHIPPED.add(app)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, else the context's checkpoint folder.

    On a cluster this must be a shared, durable file system.  When neither is set
    and Spark runs in local mode, a fresh local folder becomes the context's
    checkpoint folder; on a cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running streaming jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rillflow-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new folder for one run of ``job`` under the checkpoint root.

    Streaming jobs keep their checkpoint, state versions and outputs here.  Each
    call without ``run_id`` names a fresh folder, so runs never collide.
    """
    root = checkpoint_root(spark).rstrip("/")
    run = run_id or uuid.uuid4().hex[:12]
    return f"{root}/rillflow/{job}/{run}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rillflow",
                  memory: str = "4g") -> SparkSession:
    """A local session configured as the library expects (used by tests and local runs)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
