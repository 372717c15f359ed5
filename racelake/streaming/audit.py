"""Append-only audit log of raw lap events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from racelake.streaming.job import StreamingJob, build_append_job


def audit_job(
    events: DataFrame, folder: str, run_no: int | None = None
) -> StreamingJob:
    """Build a job that appends all events, including late and duplicate ones. ``run_no`` tags the ingesting run."""
    return build_append_job(
        events if run_no is None else events.withColumn("run_no", lit(run_no)), folder
    )


def audit_summary(audit_log: DataFrame) -> DataFrame:
    """Aggregate the audit log by slice and race for reconciliation against the producer's records."""
    return audit_log.groupBy("slice_no", "race_id").agg(
        count("*").alias("event_count"),
        count_distinct("driver_id").alias("driver_count"),
        F.sum("lap_ms").alias("total_lap_ms"),
        F.min("lap_timestamp").alias("first_event"),
        F.max("lap_timestamp").alias("last_event"),
    )
