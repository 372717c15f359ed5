"""Streaming sources for the timing feed. Deliveries land in an inbox as ``delivery=<n>`` directories, n increasing.

The producer stages a delivery of any number of files elsewhere, then renames it into the inbox. Files are read
oldest first, so it must finish one delivery before starting the next. If exactly one non-empty file in every
delivery is named ``lead.parquet``, a job can also consume the feed one complete delivery at a time.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from racelake.sources.csv_files import parse_csv_column
from racelake.sources.schemas import LAP_EVENT_SCHEMA, SOURCE_SCHEMAS

DELIVERY_COLUMN = "delivery"
FILES_PER_TRIGGER = 1_000
LEAD_FILE = "lead.parquet"

_DELIVERED_LAP_SCHEMA = f"{LAP_EVENT_SCHEMA}, {DELIVERY_COLUMN} int"


def read_lap_events(
    spark: SparkSession, inbox: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Stream Parquet lap events with their ``delivery`` number, processing any backlog in bounded micro-batches."""
    # Disable the file listing cache, which can give a micro-batch fewer files than are available.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_trigger, maxCachedFiles=0
    )
    return reader.schema(_DELIVERED_LAP_SCHEMA).parquet(inbox)


@dataclass(frozen=True)
class Deliveries:
    """A lap event source that reads exactly one delivery per micro-batch, regardless of backlog or delivery size.

    Spark can limit a micro-batch only by files or bytes, so the stream and its checkpoint track one lead file at a
    time, and the full delivery is loaded with a batch read. A delivery without a lead file is never read.
    """

    spark: SparkSession
    inbox: str

    def leads(self) -> DataFrame:
        """Stream the lead files, one per micro-batch."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=1, pathGlobFilter=LEAD_FILE
        )
        return reader.schema(_DELIVERED_LAP_SCHEMA).parquet(self.inbox)

    def whole(self, lead_batch: DataFrame) -> DataFrame:
        """Read all lap events in the delivery identified by a micro-batch from ``leads``."""
        paths = [
            f"{self.inbox}/{DELIVERY_COLUMN}={delivery}"
            for (delivery,) in lead_batch.select(DELIVERY_COLUMN).take(1)
        ]
        reader = lead_batch.sparkSession.read.schema(_DELIVERED_LAP_SCHEMA).option(
            "basePath", self.inbox
        )
        return reader.parquet(*paths) if paths else lead_batch


def read_pit_stops(
    spark: SparkSession, inbox: str, files_per_trigger: int = 1
) -> DataFrame:
    """Stream pit stop Parquet files recursively from a dedicated inbox."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_trigger, recursiveFileLookup=True
    )
    return reader.schema(SOURCE_SCHEMAS["pit_stops"]).parquet(inbox)


def read_lap_uploads(
    spark: SparkSession, inbox: str, files_per_trigger: int = 1
) -> DataFrame:
    """Stream raw lap CSV files recursively from the inbox. Headers and empty lines yield null race and driver IDs."""
    lines = spark.readStream.options(
        maxFilesPerTrigger=files_per_trigger, recursiveFileLookup=True
    ).text(inbox)
    return parse_csv_column(lines, "value", SOURCE_SCHEMAS["lap_times"])
