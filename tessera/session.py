"""Session helpers: the shared work folder, shipping this package, Arrow batch limits."""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

from tessera.storage import filesystem, qualified

_SHIPPED: set[str] = set()

# Arrow batches that carry whole files or texts are bounded by bytes, not only by rows.
_MAX_ARROW_BATCH_BYTES = 16 * 1024 * 1024


def prepare(spark: SparkSession) -> SparkSession:
    """Bound Arrow batches by bytes and make sure a shared checkpoint folder exists."""
    try:
        current = int(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch"))
    except (TypeError, ValueError):
        current = None
    if current is None or current > _MAX_ARROW_BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(_MAX_ARROW_BATCH_BYTES))
    work_root(spark)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    The package is zipped once per application into the shared work folder
    and added with ``addPyFile``, so executors need no installation.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{work_root(spark)}/pyfiles/{app}-{uuid.uuid4().hex[:8]}/tessera.zip"
    fs, path = filesystem(qualified(spark, target))
    fs.create_dir(path.rpartition("/")[0], recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)


def work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder under the SQL warehouse is used and
    registered as the checkpoint folder, so reliable checkpoints work.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_tessera_work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written once to the cluster's shared work folder and read back.

    This cuts the lineage: later steps read the files, also after the loss of
    an executor, and never repeat the work behind them.  Very large rows want
    few ``rows_per_file``, since whole row groups are held in memory; 0 sets no limit.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
