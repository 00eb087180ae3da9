"""Spark session settings the engine relies on, and the shared work folder.

Every date in the engine is a UTC calendar date, so the session time zone is
pinned to UTC before any plan is analysed. Intermediate tables and model
artefacts go to a folder under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``), never to a machine-local path.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "martlens",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's defaults.

    On a cluster leave ``master`` unset so the launcher decides; pass
    ``local[N]`` for a laptop run.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in _SQL_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Pin the runtime SQL settings the engine's date logic depends on.

    Also makes the package importable on executors, whose Python workers run
    the engine's pandas functions.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the executors' Python path once per application.

    A deployment that already ships the package (``--py-files`` or an
    installed wheel) may set ``martlens.shipPackage`` to ``false``. Otherwise
    the package sources are zipped on the driver, and ``addPyFile`` sends the
    archive to every executor, as ``--py-files`` does.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    if spark.conf.get("martlens.shipPackage", "true").lower() == "false":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    sources = sorted(
        os.path.join(folder, name)
        for folder, _, names in os.walk(package_dir)
        for name in names if name.endswith((".py", ".sql")))
    digest = hashlib.sha1()
    for path in sources:
        with open(path, "rb") as handle:
            digest.update(path.encode() + handle.read())
    target = os.path.join(tempfile.mkdtemp(prefix="martlens-"), f"martlens-{digest.hexdigest()[:16]}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sources:
            archive.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(target)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir when it
    was set programmatically); when neither is set, a folder under the
    session's warehouse directory is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        # Unset (a local or test session): use the session's warehouse folder,
        # which a cluster also places on shared storage.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_martlens_work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Folder for the tables and models derived from one source folder in this run.

    The path holds the application id and a digest of the source path, so two
    source folders never share outputs and a run only ever replaces folders it
    made itself; outputs of earlier runs are left as they are.
    """
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:16]
    run = re.sub(r"[^A-Za-z0-9_-]", "_", spark.sparkContext.applicationId)
    return "/".join([checkpoint_root(spark), "martlens", run, digest, *parts])


def fresh_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A work folder no earlier call has used: for jobs that write new tables per call."""
    return work_dir(spark, source_dir, *parts, uuid.uuid4().hex)


def tables_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Folder for tables that outlive the application and are replaced version by version."""
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:16]
    return "/".join([checkpoint_root(spark), "martlens", "tables", digest, *parts])


def source_state(spark: SparkSession, source_dir: str) -> str:
    """Digest of the names, sizes and times of a folder's files: changes when the source does."""
    gateway = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = gateway.Path(source_dir)
    system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(root):
        return "absent"
    files, found = system.listFiles(root, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()


def written_copy(frame, source_dir: str, name: str):
    """Write ``frame`` to a new work folder and read it back, for results that several steps scan."""
    path = fresh_dir(frame.sparkSession, source_dir, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


_BUILT: dict[tuple[str, str, str], tuple[str, object]] = {}


def materialize(spark: SparkSession, source_dir: str, name: str, build):
    """Write ``build()`` to the work folder and read it back; reuse it while the source stays as it is.

    Later stages of the same application share the written table. When files of
    ``source_dir`` have changed since, the table is built again into a folder of
    its own, so readers of the earlier copy keep it. ``build`` returns a
    DataFrame; an optional check runs on the written copy when ``build`` returns
    ``(frame, check)``.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir), name)
    state = source_state(spark, source_dir)
    if key in _BUILT and _BUILT[key][0] == state:
        return _BUILT[key][1]
    result = build()
    frame, check = result if isinstance(result, tuple) else (result, None)
    written = written_copy(frame, source_dir, name)
    if check is not None:
        check(written)
    _BUILT[key] = (state, written)
    return written
