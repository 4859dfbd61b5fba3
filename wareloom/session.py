"""Session helpers: where jobs keep their tables and how they cut lineage.

Jobs never invent machine-local folders on a cluster.  Their working storage
lives under the shared folder named by ``spark.checkpoint.dir``.  Only when
that setting is missing *and* Spark runs in local mode (tests, laptops) is a
fresh temporary folder taken and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.Lock()


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and materialized tables of this session."""
    with _LOCK:
        path = spark.conf.get("spark.checkpoint.dir", None)
        sc = spark.sparkContext
        if not path:
            path = _LOCAL_ROOTS.get(sc.applicationId)
        if not path:
            if not (sc.master or "").startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
            path = tempfile.mkdtemp(prefix="wareloom-")
            _LOCAL_ROOTS[sc.applicationId] = path
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the session's shared folder (nothing is created)."""
    return "/".join([checkpoint_root(spark), "wareloom", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder, for one run's output."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


_CUTS: ContextVar[list | None] = ContextVar("cuts", default=None)


@contextmanager
def work_tables() -> Iterator[None]:
    """Remove, at the end of the block, what :func:`cut_lineage` wrote in it.

    For steps that write their results elsewhere before they end; also usable
    as a decorator.
    """
    made: list = []
    outer = _CUTS.set(made)
    try:
        yield
    finally:
        _CUTS.reset(outer)
        for spark, path in made:
            remove_path(spark, path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared folder and read it
    back.

    Used where a later step must see exactly the same rows (partition ids,
    sampled range bounds, generated ids) as an earlier one, and to keep long
    plans short.  The table lives on shared storage, so it survives the loss
    of executors, and it is computed once (a reliable RDD checkpoint would
    compute its input twice unless cached).
    """
    spark = df.sparkSession
    path = fresh_path(spark, "cut")
    made = _CUTS.get()
    if made is not None:
        made.append((spark, path))
    df.write.option("compression", "zstd").mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the Hadoop file system it names."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def folder_state(spark: SparkSession, folder: str) -> tuple:
    """Name, size and time of change of everything directly in ``folder``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(p)
    return tuple(sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in found))


def is_parquet_table(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path) and path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if fs.exists(p):
        fs.delete(p, True)


def run_concurrently(*steps: Callable[[], object]) -> list:
    """Run independent steps from separate threads and return their results.

    Spark schedules the jobs the steps submit side by side, so several small
    jobs keep the cluster busy together.  The first error is raised.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(copy_context().run, step) for step in steps]
        return [f.result() for f in futures]


def _versions(spark: SparkSession, base: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(base)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def complete_versions(spark: SparkSession, base: str) -> list[str]:
    """Complete version folders ``<base>/v=N``, oldest first."""
    return [f"{base.rstrip('/')}/v={n:06d}" for n in _versions(spark, base)]


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Newest complete version folder ``<base>/v=N``, or None."""
    versions = _versions(spark, base)
    return f"{base.rstrip('/')}/v={versions[-1]:06d}" if versions else None


def next_version(spark: SparkSession, base: str) -> str:
    """A new version folder above every existing one.

    Replacing a table writes a new version instead of deleting the old
    files, so a reader of the old version is never cut off and nothing
    outside this run's own output is removed.
    """
    versions = _versions(spark, base)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(base)
    fs = p.getFileSystem(conf)
    taken = 0
    if fs.exists(p):
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                taken = max(taken, int(name[2:]))
    return f"{base.rstrip('/')}/v={max(taken, versions[-1] if versions else 0) + 1:06d}"


COMMIT_PREFIX = "_COMMITTED."


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of everything directly in ``folder``; none if it doesn't exist."""
    fs, p = _fs_and_path(spark, folder)
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []


def create_empty_file(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.create(p, False).close()


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The attempt a commit marker in ``folder`` names, if any."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return None
    names = sorted(
        st.getPath().getName()[len(COMMIT_PREFIX):]
        for st in fs.listStatus(p)
        if st.getPath().getName().startswith(COMMIT_PREFIX)
    )
    return f"{folder.rstrip('/')}/{names[0]}" if names else None


def new_attempt(folder: str) -> str:
    """A fresh folder for one attempt at writing ``folder``'s output."""
    return f"{folder.rstrip('/')}/attempt-{uuid.uuid4().hex[:12]}"


def commit_attempt(spark: SparkSession, attempt: str) -> None:
    """Mark ``attempt`` as the committed output of its parent folder."""
    parent, name = attempt.rstrip("/").rsplit("/", 1)
    create_empty_file(spark, f"{parent}/{COMMIT_PREFIX}{name}")
