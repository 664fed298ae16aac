"""Session settings and the shared output folder of a run."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes, and the session time zone is pinned
# so timestamp arithmetic does not depend on the machine.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "zonewise", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Apply the SQL settings of DEFAULT_CONF to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``). Only a local session without one
    gets a fresh temporary folder; a cluster session must name one, since
    executors cannot see a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="zonewise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


class Workspace:
    """A fresh folder under the shared root holding one run's tables.

    Every job writes below its own new folder, so overwriting a table only
    ever replaces files this run wrote.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        if path is None:
            stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
            path = f"{shared_root(spark).rstrip('/')}/zonewise/run-{stamp}-{uuid.uuid4().hex[:8]}"
        else:
            shared_root(spark)
        self.path = path
        self._saved: set[str] = set()

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def save(self, df, name: str):
        """Write `df` as a Parquet table named `name` in this run's folder and scan it back.

        Used to cut the lineage of iterative jobs: the next step reads a
        table on shared storage, with exact sizes for join planning.
        """
        path = self.table_path(name)
        df.write.mode("overwrite").parquet(path)
        self._saved.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def has(self, name: str) -> bool:
        """Whether a table of this name was written completely in this run's folder, now or before a restart."""
        done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.table_path(name)}/_SUCCESS")
        return done.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(done)

    def drop(self, *names: str) -> None:
        """Delete tables that `save` wrote through this object, once nothing reads them any more."""
        for name in names:
            if name not in self._saved:
                raise ValueError(f"{name!r} was not saved in this run")
            self._saved.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.table_path(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def ensure_workspace(spark: SparkSession, workspace: Workspace | None) -> Workspace:
    return workspace if workspace is not None else Workspace(spark)
