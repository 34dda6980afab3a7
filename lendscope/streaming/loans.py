"""Loan listings typed as they arrive from the cohort files, restartable.

Typing is stateless, so each micro-batch is typed with the batch rules and
committed to its own folder named by the batch id; a replayed batch writes a new
attempt of the same batch and readers take one committed attempt per batch, so no
listing is stored twice after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendscope.sources.loans import TYPED_LOAN_COLUMNS, quarantined_rows, typed_loans
from lendscope.sources.stages import committed, write_attempt


def listing_stream(spark: SparkSession, source_dir: str, file_glob: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source_dir)


def _read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    parts = sorted(committed(spark, root, "batch=").values())
    return spark.read.parquet(*parts) if parts else None


def ingest_listing_stream(spark: SparkSession, source_dir: str, file_glob: str, schema: StructType,
                          out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Type arriving listings into `<out_root>/typed`, junk rows into `/quarantine`."""
    stream = listing_stream(spark, source_dir, file_glob, schema, max_files_per_trigger)

    def commit(df: DataFrame, bid: int) -> None:
        df = df.persist()
        write_attempt(typed_loans(df), f"{out_root}/typed", f"batch={bid:012d}")
        write_attempt(quarantined_rows(df), f"{out_root}/quarantine", f"batch={bid:012d}")
        df.unpersist()

    q = (stream.writeStream.foreachBatch(commit)
         .option("checkpointLocation", f"{out_root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    out = _read_batches(spark, f"{out_root}/typed")
    if out is None:
        return typed_loans(spark.createDataFrame([], schema))
    return out.select(*TYPED_LOAN_COLUMNS)
