"""Session, table and stage-folder helpers shared by every job."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "news_lines", "loan_listings", "econ_observations", "econ_series", "saved_day_tones",
)


def build_session(master: str | None = None, app_name: str = "lendscope",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session configured for these jobs.

    Adaptive execution stays on so skewed joins and small shuffles are re-planned at
    run time; the session time zone is pinned so month and day keys never shift;
    streaming state lives in RocksDB, off the JVM heap, because the record
    de-duplication keeps one entry per distinct record for the whole run.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and saved stages.

    Read from the session (`spark.checkpoint.dir`, or the context's checkpoint
    folder). The jobs never invent a machine-local folder: a missing setting is an
    error the caller must fix.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder for stages"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the context checkpoints into the configured shared folder."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def _canonical(path: str) -> str:
    """Absolute form of a local path; URIs (`scheme://...`) are kept as given."""
    return path.rstrip("/") if "://" in path else os.path.abspath(path)


#: Raise this when streams or incremental stores can't read what earlier code stored.
STATE_VERSION = "1"

_CODE_FINGERPRINT: str | None = None


def code_fingerprint() -> str:
    """Hash of this library's source, so stages written by other code are not reused."""
    global _CODE_FINGERPRINT
    if _CODE_FINGERPRINT is None:
        h = hashlib.sha1()
        root = os.path.dirname(os.path.abspath(__file__))
        for folder, dirs, files in sorted(os.walk(root)):
            dirs.sort()
            for f in sorted(files):
                if f.endswith(".py"):
                    h.update(f.encode())
                    with open(os.path.join(folder, f), "rb") as fh:
                        h.update(fh.read())
        _CODE_FINGERPRINT = h.hexdigest()
    return _CODE_FINGERPRINT


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Path, names, sizes and modification times of all files below an input folder."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    parts = [_canonical(path)]
    if fs.exists(p):
        files, found = fs.listFiles(p, True), []
        while files.hasNext():
            st = files.next()
            found.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        parts += sorted(found)
    return "|".join(parts)


def stage_path(spark: SparkSession, name: str, *source: str, by_content: bool = True) -> str:
    """Folder of a saved stage, keyed by its name, its inputs and the library code.

    With `by_content` (batch stages), changing an input file (size or modification
    time) or the library gives a new folder, so a stage is only reused for the
    same inputs and code. Streams and incremental stores pass `by_content=False`:
    they are keyed by the input path and STATE_VERSION only, so new input files are
    picked up by the same checkpoint and appended instead of starting over.
    """
    h = hashlib.sha1((code_fingerprint() if by_content else STATE_VERSION).encode())
    for s in source:
        h.update((input_fingerprint(spark, s) if by_content else _canonical(s)).encode())
    return f"{checkpoint_root(spark)}/lendscope-stages/{name}/{h.hexdigest()[:20]}"
