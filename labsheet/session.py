"""Session helpers: recommended settings and the shared folder for checkpoints and tables.

Jobs cut lineage with reliable ``checkpoint()`` and write their tables under
the folder the cluster names in ``spark.checkpoint.dir``. That setting is read
from the session; a folder is only created when it is unset and Spark runs in
local mode (tests, a laptop). On a cluster an unset folder is an error, since
a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One master log can hold a large share of all cells: split it even if the next step then needs a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Generated methods above 8000 bytes of bytecode are never JIT-compiled by
    # the JVM; with this limit Spark splits such stages (25 cleaned fields in
    # one projection) into smaller compiled methods instead of leaving them
    # to the bytecode interpreter.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str = "local[*]", app: str = "labsheet", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only when unset in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="labsheet-ckpt-"))
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """Folder for tables a job writes: the checkpoint folder's parent-independent run area."""
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/labsheet-{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: survives executor loss and keeps iterative plans short."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def temporary_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder for tables that results may read at any time.

    It is removed when the application ends; one that is killed leaves it behind.
    """
    path = new_run_dir(spark, label)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder under the shared folder for tables that only the enclosed steps read; it is removed after them."""
    path = new_run_dir(spark, label)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, label: str, within: str | None = None, *partition_by: str) -> DataFrame:
    """Write ``df`` as a table in a temporary folder of its own, or in the one given, and read it back.

    This cuts lineage like a checkpoint. Spark also learns the table's real
    size, so it broadcasts the table in a join only while it is small.
    """
    path = f"{within or temporary_dir(df.sparkSession, label)}/{label}"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``labsheet`` importable in Python workers (``mapInPandas``, pandas UDFs).

    The package is zipped once per application and handed to ``addPyFile``,
    which distributes it to every executor, including ones added later.
    Installed copies on the executors make this a no-op in effect.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg)
    fd, zpath = tempfile.mkstemp(prefix="labsheet-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(zpath)
    _SHIPPED.add(app)
