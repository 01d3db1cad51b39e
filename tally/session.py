"""Session construction and the shared working folder.

Jobs that cut lineage (iterative graph work) or keep streaming progress need a
folder every executor can reach.  That folder is the session's
``spark.checkpoint.dir``.  Where the session names none, a fresh folder on its
default file system is used; a folder on one machine's disk only if Spark itself
runs on that one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tally", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution switched on.

    Adaptive query execution coalesces small shuffle partitions, splits skewed
    join partitions and turns joins into broadcasts only after it has measured
    the smaller side, which suits inputs whose key distribution is uneven.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def runs_on_one_machine(spark: SparkSession) -> bool:
    """True for ``local`` masters, whose tasks run inside the driver's process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or a fresh one if none is named.

    Raises when the session names none, runs on several machines and has a
    machine's own disk as its default file system: a folder there would not be
    visible to the other machines.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and runs_on_one_machine(spark):
            root = tempfile.mkdtemp(prefix="run-")
        elif not root:
            store = context._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
            if store.startswith("file:"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
            root = f"{store.rstrip('/')}/tmp/run-{uuid.uuid4().hex[:12]}"
        context.setCheckpointDir(root)
    return context.getCheckpointDir().rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the shared scratch folder and return it as read from there.

    This cuts the lineage: a lost executor costs a reread, not the work before
    it.  The planner also knows the size of a stored table, so it broadcasts
    one only where it is small.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
