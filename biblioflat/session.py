"""Session helpers: a configured SparkSession and the shared work location.

Jobs that write intermediate or result tables put them under the cluster's shared
checkpoint location (`spark.checkpoint.dir`), never in a machine-local folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins from measured
# sizes (broadcasting only sides under the threshold) and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app: str = "biblioflat", **conf: str) -> SparkSession:
    """A SparkSession with the recommended settings; extra settings override them."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint location of this session.

    Uses the context's checkpoint directory or `spark.checkpoint.dir`. Only when
    neither is set and the session runs on one machine is a fresh local folder created and set;
    on a cluster, whose executors don't share such a folder, that raises ValueError.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        try:
            conf_dir = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf_dir = None
    if not conf_dir:
        if not re.match(r"local($|\[)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        conf_dir = tempfile.mkdtemp(prefix="biblioflat-checkpoints-")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def work_location(spark: SparkSession, label: str) -> str:
    """A new, unique folder path for one job run under the shared checkpoint location."""
    return f"{checkpoint_dir(spark).rstrip('/')}/biblioflat/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written once as Parquet under the shared checkpoint location and read back.

    The planner then knows its true size before it chooses a join: a small set of ids is
    broadcast, and the large table that it selects from isn't shuffled. A checkpoint would
    keep the size estimate of the plan behind it.
    """
    path = work_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class BucketedTables:
    """Tables stored in buckets of a key, for loops that join them on it again and again without a shuffle.

    The files lie under the shared checkpoint location. Leaving the `with` block drops the tables' names from the
    catalogue; their files stay and can be read with `files`.
    """

    def __init__(self, spark: SparkSession, key: str):
        self.spark, self.key, self.names = spark, key, []
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def __enter__(self) -> BucketedTables:
        return self

    def __exit__(self, *_) -> None:
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """`df` written once and read back by bucket."""
        self.path = work_location(self.spark, label)
        self.names.append(f"{label}_{uuid.uuid4().hex}".replace("-", "_"))
        df.write.bucketBy(self.buckets, self.key).sortBy(self.key).option("path", self.path).saveAsTable(self.names[-1])
        return self.spark.table(self.names[-1])

    def files(self) -> DataFrame:
        """The last stored table, read from its files."""
        return self.spark.read.parquet(self.path)
