"""Load feed files as they land, with Structured Streaming.

A landing folder receives one Parquet file per feed file (``feed_file=<name>``
partitions, with the feed's line columns). A file stream reads it in
modification-time order, so files must land in arrival order, and every
micro-batch is handed to ``HospitalStore.load_feeds``, which loads each new
file as its own load in arrival order.

Exactly-once comes from the store, not from the stream: a micro-batch
replayed after a restart finds its files already committed and skips them,
and loads those anew whose batch was interrupted. The stream checkpoint only saves re-reading committed files.

A micro-batch takes files up to a total size, not a number of files: every
load has a fixed cost, and a backlog of many small files must not pay it again
and again.

Running aggregates ("derived" tables) are written and committed together with
the batch they come from, and the running result is the sum over committed
batches. So nothing is counted twice, and nothing is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from bedwatch.plans.store import DerivedFn, HospitalStore
from bedwatch.schemas import LINE_COLUMNS, QUALITY_FEED_COLUMNS, WEEKLY_FEED_COLUMNS

#: The columns of each feed that a load reads.
USED_COLUMNS = {"weekly": [*LINE_COLUMNS, *WEEKLY_FEED_COLUMNS],
                "quality": [*LINE_COLUMNS, "snapshot_date", *QUALITY_FEED_COLUMNS]}


class FeedStream:
    """A file stream of one feed into a store, with optional derived tables.

    ``derived`` maps a table name to a function from committed line outcomes
    (of the loads in one micro-batch) to partial aggregates, which must be
    additive across loads.
    """

    def __init__(self, spark: SparkSession, store: HospitalStore, feed: str,
                 landing_dir: str, schema, today: Column | None = None,
                 derived: dict[str, DerivedFn] | None = None, bytes_per_batch: int = 1 << 30):
        if feed not in USED_COLUMNS:
            raise ValueError("feed must be 'weekly' or 'quality'")
        self.spark, self.store, self.feed = spark, store, feed
        self.landing_dir, self.schema, self.today = landing_dir, schema, today
        self.derived = derived or {}
        self.bytes_per_batch = bytes_per_batch

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self.store.load_feeds(**{f"{self.feed}_feed": batch}, today=self.today, derived=self.derived)

    def run(self, checkpoint_dir: str | None = None) -> None:
        """Process every landed file that is not yet loaded, then stop."""
        checkpoint_dir = checkpoint_dir or self.store.path("stream-checkpoints", self.feed)
        stream = (self.spark.readStream.schema(self.schema)
                  .option("maxBytesPerTrigger", self.bytes_per_batch)
                  .parquet(self.landing_dir).select(*USED_COLUMNS[self.feed]))
        query = (stream.writeStream.foreachBatch(self._handle)
                 .option("checkpointLocation", checkpoint_dir)
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def state_covid_partials(outcomes: DataFrame) -> DataFrame:
    """Per state (trailing spaces removed) and week: COVID sum and
    accepted lines of the accepted weekly lines."""
    acc = outcomes.where(F.col("reject_reason").isNull())
    return acc.groupBy(F.rtrim("state").alias("state"), "collection_week").agg(
        F.sum("inpatient_beds_used_covid_7_day_avg").alias("total_covid"),
        F.count(F.lit(1)).alias("accepted_lines"))


def state_covid_totals(partials: DataFrame) -> DataFrame:
    """Running totals from partials (null when every value is null)."""
    return partials.groupBy("state", "collection_week").agg(
        F.sum("total_covid").cast("decimal(38,6)").alias("total_covid"),
        F.sum("accepted_lines").cast("bigint").alias("accepted_lines"))


def rejects_by_day_partials(outcomes: DataFrame) -> DataFrame:
    """Per arrival day (UTC, whatever the session's time zone) and reason:
    rejected lines."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    rej = outcomes.where(F.col("reject_reason").isNotNull())
    return rej.groupBy(utc_day.alias("arrival_day"), "reject_reason").agg(
        F.count(F.lit(1)).alias("lines"))


def rejects_by_day(partials: DataFrame) -> DataFrame:
    return partials.groupBy("arrival_day", "reject_reason").agg(
        F.sum("lines").cast("bigint").alias("lines"))
