"""A warehouse folder that loads write to and reports read from.

Every call that loads files is one *batch*. It writes its data under the root
folder, in a folder ``batch=<id>`` of each table (Parquet unless noted):

- ``outcomes/<feed>``: every line with its reject reason and typed values;
- ``hospital_weekly``, ``hospital_quality``: facts of accepted lines;
- ``rejects/<feed>``: CSV with a header, quotes doubled, in one folder
  ``feed_file=<file>`` for each file;
- ``hospital_info``: the whole dimension as the batch leaves it;
- ``derived/<feed>/<name>``: aggregates that a stream keeps;
- ``loads``: one record for each file, with its counts, written last.

A batch is *committed* by its records: a single file that appears at once.
Readers see committed batches only, so a batch that stopped halfway counts as
not loaded, and the next call loads its files anew. A load is known by feed,
file name and arrival time: the same delivery is never loaded twice, and a new
delivery under an old name is. Files are judged against everything committed
before them, whatever their arrival time.

The stored tables that a warehouse starts from are read where they are and
never copied; pass them as ``base`` whenever the warehouse is opened.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from bedwatch.operators.dimension import dimension_rows, upsert_dimension
from bedwatch.operators.outcomes import assign_outcomes, file_of, with_load_order
from bedwatch.operators.rows import (
    prepare_quality_lines, prepare_weekly_lines, text_name)
from bedwatch.plans.loads import QUALITY_KEYS, WEEKLY_KEYS
from bedwatch.schemas import (
    INFO_SCHEMA, MEASURES, QUALITY_CSV_HEADERS, QUALITY_FEED_COLUMNS, QUALITY_SCHEMA,
    WEEKLY_FEED_COLUMNS, WEEKLY_SCHEMA)
from bedwatch.sources.tables import Warehouse

BATCH = "batch"
LOADS_SCHEMA = ("batch_no bigint, load_no bigint, feed string, feed_file string, received_at timestamp, "
                "accepted bigint, rejected bigint, new_hospitals bigint, batch string")
DELIVERY = ["feed", "feed_file", "received_at"]
#: Lines of one reject file that go to the same task.
REJECT_LINES = 1_000_000
#: Texts are written and read exactly as they are.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}

DerivedFn = Callable[[DataFrame], DataFrame]


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _reject_columns(feed: str) -> dict[str, Column]:
    """The source columns of a feed as cleaned text, by their CSV headers."""
    if feed == "weekly":
        return {c: F.col(text_name(c) if c in MEASURES or c == "collection_week" else c)
                for c in WEEKLY_FEED_COLUMNS}
    headers = {column: header for header, column in QUALITY_CSV_HEADERS.items()}
    return {headers[c]: F.col(c) for c in QUALITY_FEED_COLUMNS}


def _of_same_dates(stored: DataFrame, lines: DataFrame, date: str) -> DataFrame:
    """The stored rows whose date occurs in ``lines``, so that a load of few
    weeks reads few weeks of the history. Only the dates come back here."""
    # A filter before the aggregate would parse every date once more.
    dates = [row[0] for row in lines.select(date).distinct().collect() if row[0] is not None]
    return stored.where(F.col(date).isin(dates)) if dates else stored.limit(0)


class HospitalStore:
    """Loads and reads the three tables kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base: Warehouse | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base or Warehouse(*(spark.createDataFrame([], s)
                                        for s in (INFO_SCHEMA, WEEKLY_SCHEMA, QUALITY_SCHEMA)))

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # ----------------------------------------------------------------- reads
    def loads(self) -> DataFrame:
        """One record for each committed file."""
        if not _exists(self.spark, self.path("loads")):
            return self.spark.createDataFrame([], LOADS_SCHEMA)
        return self.spark.read.schema(LOADS_SCHEMA).parquet(self.path("loads"))

    def _committed(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.loads().select(BATCH).distinct(), BATCH, "left_semi").drop(BATCH)

    def _facts(self, table: str, schema: T.StructType, base: DataFrame) -> DataFrame:
        base = base.select(*schema.names)
        if not _exists(self.spark, self.path(table)):
            return base
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.StringType())]))
        return base.unionByName(self._committed(rows.parquet(self.path(table))))

    def tables(self) -> Warehouse:
        """The committed state of the three tables."""
        return Warehouse(self.dimension(),
                         self._facts("hospital_weekly", WEEKLY_SCHEMA, self.base.weekly),
                         self._facts("hospital_quality", QUALITY_SCHEMA, self.base.quality))

    def dimension(self) -> DataFrame:
        """The hospital dimension after the last committed batch."""
        last = self.loads().agg(F.max(F.struct("batch_no", BATCH)).alias("last")).first()["last"]
        if last is None:
            return self.base.info.select(*INFO_SCHEMA.names)
        return self.spark.read.schema(INFO_SCHEMA).parquet(self.path("hospital_info", f"batch={last[BATCH]}"))

    def outcomes(self, feed: str) -> DataFrame:
        """Committed line outcomes of a feed (``weekly`` or ``quality``)."""
        return self._committed(self.spark.read.parquet(self.path("outcomes", feed)))

    def derived(self, name: str, feed: str = "weekly") -> DataFrame:
        """What all committed batches have added to a derived table of a feed."""
        return self._committed(self.spark.read.parquet(self.path("derived", feed, name)))

    def rejects(self, feed: str) -> DataFrame:
        """Rejected lines as the CSV files have them: ``feed_file``,
        ``line_no``, the source columns under their feed names and
        ``reject_reason``."""
        columns = WEEKLY_FEED_COLUMNS if feed == "weekly" else QUALITY_FEED_COLUMNS
        fields = ["line_no bigint", *[f"{c} string" for c in columns], "reject_reason string",
                  "batch string", "feed_file string"]
        rows = (self.spark.read.schema(", ".join(fields)).options(**CSV_OPTIONS, multiLine=True)
                .csv(self.path("rejects", feed)))
        return self._committed(rows).select("feed_file", "line_no", *columns, "reject_reason")

    # ---------------------------------------------------------------- writes
    def load_weekly(self, feed: DataFrame) -> DataFrame:
        """``load_feeds`` for weekly files alone."""
        return self.load_feeds(weekly_feed=feed)

    def load_quality(self, feed: DataFrame, today: Column | None = None) -> DataFrame:
        """``load_feeds`` for quality files alone."""
        return self.load_feeds(quality_feed=feed, today=today)

    def load_feeds(self, weekly_feed: DataFrame | None = None, quality_feed: DataFrame | None = None,
                   today: Column | None = None, derived: Mapping[str, DerivedFn] | None = None) -> DataFrame:
        """Load every file of the feeds that is not loaded yet, as one batch.

        Files follow one another by arrival time, then name, weekly before
        quality. ``derived`` maps names to functions from the outcomes of a feed
        to aggregates that are kept with the batch, for each feed apart. Returns the record of each
        file of the feeds, loaded now or before.
        """
        feeds = {name: feed for name, feed in (("weekly", weekly_feed), ("quality", quality_feed))
                 if feed is not None}
        files = None
        for name, feed in feeds.items():
            part = feed.select(F.lit(name).alias("feed"), "feed_file", "received_at").distinct()
            files = part if files is None else files.unionByName(part)
        batch = uuid.uuid4().hex
        order = Window.orderBy("received_at", "feed_file", F.desc("feed"))  # one row for each file
        todo = files.join(self.loads().select(*DELIVERY), DELIVERY, "left_anti").withColumn(
            "file_rank", F.row_number().over(order))
        todo = self._write(todo, batch, "files")
        if not todo.isEmpty():
            self._load(batch, feeds, todo, today, derived or {})
        return self.loads().join(files, DELIVERY, "left_semi")

    def _write(self, rows: DataFrame, batch: str, *table: str) -> DataFrame:
        path = self.path(*table, f"batch={batch}")
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _load(self, batch: str, feeds: dict[str, DataFrame], todo: DataFrame, today: Column | None,
              derived: Mapping[str, DerivedFn]) -> None:
        before, outcomes = self.tables(), {}
        for name, feed in feeds.items():
            ranks = todo.where(F.col("feed") == name)
            weekly = name == "weekly"
            lines = with_load_order(prepare_weekly_lines(feed) if weekly else prepare_quality_lines(feed, today), ranks)
            keys, stored = (WEEKLY_KEYS, before.weekly) if weekly else (QUALITY_KEYS, before.quality)
            judged = assign_outcomes(lines, keys, _of_same_dates(stored, lines, keys[1]))
            outcomes[name] = self._write(judged, batch, "outcomes", name)

        rows = None
        for name, judged in outcomes.items():
            accepted = judged.where(F.col("reject_reason").isNull())
            schema, day = ((WEEKLY_SCHEMA, "collection_week") if name == "weekly"
                           else (QUALITY_SCHEMA, "update_time"))
            self._write(accepted.select(*schema.names).repartitionByRange(day, "hospital_pk")
                        .sortWithinPartitions(day), batch, f"hospital_{name}")
            self._write_rejects(judged, batch, name)
            part = dimension_rows(accepted, F.col("load_ord"), location=name == "weekly")
            rows = part if rows is None else rows.unionByName(part)
            for table, function in derived.items():
                self._write(function(judged), batch, "derived", name, table)
        self._write(upsert_dimension(before.info, rows), batch, "hospital_info")
        self._write(self._load_records(outcomes, todo, before.info).coalesce(1), batch, "loads")

    def _write_rejects(self, judged: DataFrame, batch: str, feed: str) -> None:
        part = F.floor(F.col("line_no") / REJECT_LINES)
        (judged.where(F.col("reject_reason").isNotNull())
         .select("feed_file", "line_no", *[c.alias(h) for h, c in _reject_columns(feed).items()], "reject_reason")
         .repartition("feed_file", part).sortWithinPartitions("feed_file", "line_no")
         .write.partitionBy("feed_file").options(**CSV_OPTIONS)
         .csv(self.path("rejects", feed, f"batch={batch}")))

    def _load_records(self, outcomes: dict[str, DataFrame], todo: DataFrame, info: DataFrame) -> DataFrame:
        """Counts of each file. A hospital is new in the first file, in load
        order, that has an accepted line of it."""
        lines = None
        for judged in outcomes.values():
            part = judged.select(file_of(F.col("load_ord")).alias("file_rank"), "hospital_pk",
                                 F.col("reject_reason").isNull().alias("accepted"))
            lines = part if lines is None else lines.unionByName(part)
        counts = lines.groupBy("file_rank").agg(F.count_if("accepted").alias("accepted"),
                                                F.count_if(~F.col("accepted")).alias("rejected"))
        new = (lines.where("accepted").groupBy("hospital_pk").agg(F.min("file_rank").alias("file_rank"))
               .join(info.select("hospital_pk"), "hospital_pk", "left_anti")
               .groupBy("file_rank").agg(F.count(F.lit(1)).alias("new_hospitals")))
        last = self.loads().agg(F.max("batch_no")).first()[0] or 0
        return (todo.join(counts, "file_rank", "left").join(new, "file_rank", "left")
                .select(F.lit(last + 1).cast("bigint").alias("batch_no"),
                        F.col("file_rank").cast("bigint").alias("load_no"), *DELIVERY,
                        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                          for c in ("accepted", "rejected", "new_hospitals")]))
