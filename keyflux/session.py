"""Session settings and the shared work folder.

Operators never create sessions; applications and tests call
:func:`build_session`.  Jobs that write intermediate tables, stream
checkpoints or labelled outputs place them under the folder named by
``spark.checkpoint.dir``, which on a cluster must be shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "keyflux", conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the settings the operators assume (UTC, AQE, RocksDB state)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or by ``setCheckpointDir`` where that is unset.

    Raises ``RuntimeError`` when neither names one: a folder of one machine's own would hide files from the others.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs and checkpoints "
                           "when the session is built")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/keyflux/{job}/{uuid.uuid4().hex[:12]}"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Stateful processors keep their state in RocksDB; set it unless the session already chose a provider."""
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    if current != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back, cutting its lineage."""
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Let Python workers run this package's functions without installing it.

    Stateful processors, ``mapInPandas`` functions and sink clients are
    defined here.  Registering the package with cloudpickle makes Spark send
    their code with each task (and to the driver-side runner that prepares
    stateful processors), so executors need only pyspark, pandas and numpy.
    """
    import keyflux
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(keyflux)
