"""Session settings the jobs depend on, and where jobs put their outputs."""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Provider class of Spark's built-in Avro data source.  The short name "avro"
# is only registered when the spark-avro module is on the classpath as a
# package; the class name resolves whenever the module is present at all.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings that the JSON semantics of the jobs rely on.

    A JSON object that repeats a key keeps the last value, as standard JSON
    decoders do; Spark's variant parser rejects such objects unless told
    otherwise.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the cluster's checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.  On a
    local master with neither set, a fresh folder is created and registered as
    the checkpoint folder; on a cluster the setting is required, because a
    machine-local folder would not be visible to all executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="landfall-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/landfall/{name}-{uuid.uuid4().hex[:12]}"


def send_with_tasks(module_name: str) -> None:
    """Ship a module's functions to Python workers by value.

    Functions that run inside tasks (``mapInPandas``, ``applyInPandas``) are
    normally sent as references to their module, which every executor would
    then have to have installed; by value, the code travels with the task.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
