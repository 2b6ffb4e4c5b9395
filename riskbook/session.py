"""Spark session settings and the shared work area.

Jobs that write intermediate tables, checkpoints or reports put them under the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that folder
is shared storage (HDFS, object store), so anything written there survives the
loss of an executor. Only when the setting is absent, as in a local run, do we
fall back to a folder under the SQL warehouse.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# coalesces partitions at run time and splits skewed join partitions (a single
# placeholder debtor can hold a large share of bureau lines); timestamps are
# read and windowed in UTC; ANSI mode stays on so bad casts fail loudly.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "riskbook",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. If it is unset, a folder
    under the SQL warehouse is used and registered as the checkpoint folder, so
    ``DataFrame.checkpoint()`` works in the same session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured
    else:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # The context appends a random child folder; its parent is the root.
            root = current.rsplit("/", 1)[0]
        elif not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        else:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            root = warehouse.rstrip("/") + "/_riskbook_work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def source_stamp(spark: SparkSession, data_dir: str, tables=("loan_extract", "bureau_extract")) -> str:
    """Changes whenever the files of the tables do: a digest of their names,
    sizes and times of change."""
    seen = []
    for table in tables:
        files, path = _file_system(spark, f"{data_dir.rstrip('/')}/{table}.parquet")
        if files.exists(path):
            seen += sorted((f.getPath().getName(), f.getLen(), f.getModificationTime())
                           for f in files.listStatus(path))
    return hashlib.sha256(repr(seen).encode()).hexdigest()[:16]


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job keeps its outputs for one source folder: the same in every session."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/{job}/{source}"


def new_version(spark: SparkSession, job: str, data_dir: str) -> str:
    """A new folder for one run's outputs, unseen by readers until it is completed."""
    return f"{job_folder(spark, job, data_dir)}/{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"


def complete_version(spark: SparkSession, version: str) -> None:
    """From now on ``latest_version`` finds this version instead of earlier ones."""
    files, marker = _file_system(spark, f"{version}/_COMPLETE")
    files.create(marker, True).close()


def latest_version(spark: SparkSession, job: str, data_dir: str) -> str | None:
    """The newest completed outputs of a job for a source folder, if there are any."""
    folder = job_folder(spark, job, data_dir)
    files, path = _file_system(spark, folder)
    if not files.exists(path):
        return None
    names = sorted((f.getPath().getName() for f in files.listStatus(path)), reverse=True)
    return next((f"{folder}/{name}" for name in names
                 if files.exists(_file_system(spark, f"{folder}/{name}/_COMPLETE")[1])), None)


def publish(df: DataFrame, job: str, data_dir: str) -> DataFrame:
    """Write ``df`` as the job's newest output and return it read back."""
    spark = df.sparkSession
    version = new_version(spark, job, data_dir)
    df.write.parquet(f"{version}/rows")
    complete_version(spark, version)
    return spark.read.schema(df.schema).parquet(f"{version}/rows")


def checkpoint(df, eager: bool = True):
    """Cut the lineage of ``df`` by writing it to the reliable checkpoint folder.

    An eager checkpoint runs one job to count the rows and a second to write
    them; ``df`` is cached across the two so that it is computed only once.
    """
    work_root(df.sparkSession)
    if not eager:
        return df.checkpoint(eager=False)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


#: The JVM leaves methods of more bytecode than this uncompiled.
COMPILED_BYTES = "8000"


@contextmanager
def compiled(spark: SparkSession):
    """Run actions inside without generated code that is too long to be compiled.

    Spark puts a wide projection into one method, which the JVM would then interpret
    for every row. Below this limit Spark splits it into methods that get compiled."""
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, COMPILED_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the shared work area and read back.

    Later steps read only the columns they need, and no loss of an executor
    makes them compute it again."""
    path = fresh_work_dir(df.sparkSession, name)
    with compiled(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_for_cores(df, key: str):
    """``df`` hash-partitioned on ``key`` over max(cores, shuffle partitions)
    partitions.

    For a table that iterative, CPU-heavy passes scan many times: adaptive
    execution may have coalesced it into a few partitions, which would leave
    most cores idle in every pass. An explicit partition count is kept as it
    is by adaptive execution; at scale the shuffle-partition setting, sized
    for the data, is the larger of the two.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(cores, configured), key)
