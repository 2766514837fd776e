"""Session-level helpers: shared work folders, reuse of intermediate results, sized broadcasts."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have before it is joined with a shuffle instead of
# being broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000

# Rows that a task sorts or de-duplicates at a time, so that it has no need to spill them.
ROWS_PER_TASK = 250_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir` (or the context's checkpoint dir).

    Only a local-mode session without one gets a fresh temporary folder, since there every
    task runs on this machine; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach; "
                "outputs and stream state are written below it"
            )
        path = tempfile.mkdtemp(prefix="aqpanel-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/aqpanel/{name}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, name: str, *parts: str) -> str:
    """A folder below the shared folder that is the same on every run with the same parts.

    Streams keep their progress here, so a restarted job resumes instead of starting over.
    """
    tag = uuid.uuid5(uuid.NAMESPACE_URL, "|".join(parts)).hex
    return f"{shared_dir(spark)}/aqpanel/{name}/{tag}"


def reuse(df: DataFrame) -> DataFrame:
    """Write a result that several jobs read to the shared folder, and go on from the written copy.

    Nothing stays cached in the session, so other jobs' plans don't change, and a lost executor costs only
    the tasks it was running. The files can be deleted once the results built on them are used.
    """
    path = fresh_dir(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint folder and continue from the saved copy."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Partition `df` by `keys` into as many tasks as `n_rows` rows need, at least one per core.

    Rows that lie next to each other compress to little, so by size alone Spark would merge partitions
    until a task's rows no longer fit into its memory.
    """
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(least, math.ceil(n_rows / ROWS_PER_TASK)), *keys)


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "inner",
                row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a lookup table, broadcasting it only when its row count is below `row_limit`.

    The count runs one small job over the lookup side. Above the limit the join falls back to a
    shuffle join, so a lookup that grows with the data never has to fit on one executor.
    """
    n = small.count()
    if n <= row_limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
