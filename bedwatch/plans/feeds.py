"""Jobs over the raw feeds: cleaning, row rules, parsing and monitoring.

All of them are narrow projections of the feed followed, where needed, by a
partial aggregate; none keeps per-line state on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from bedwatch.functions.cleaning import parse_feed_date, point_parts
from bedwatch.operators.outcomes import (
    file_arrival, file_of, first_valid_per_key, line_of, stored_key_set, with_load_order)
from bedwatch.operators.rows import (
    prepare_quality_lines, prepare_weekly_lines, text_name)
from bedwatch.schemas import MEASURES, WEEKLY_FEED_COLUMNS

WEEKLY_KEYS = ["hospital_pk", "collection_week"]


def clean_weekly_feed(feed: DataFrame) -> DataFrame:
    """Typed weekly lines: missing values null, text kept exactly."""
    lines = prepare_weekly_lines(feed)
    return lines.select(
        "feed_file", "line_no", "hospital_pk", "collection_week", "state",
        "hospital_name", "address", "city", "zip", "fips_code", "longitude", "latitude",
        *MEASURES)


def clean_quality_feed(feed: DataFrame) -> DataFrame:
    """Typed quality lines under the stored column names."""
    lines = prepare_quality_lines(feed)
    return lines.select(
        "feed_file", "line_no", "hospital_pk", "update_time", "state", "hospital_name",
        "address", "city", "zip", "type_of_hospital", "ownership", "emergency",
        "overall_quality_rating")


def validate_weekly_rows(feed: DataFrame) -> DataFrame:
    """The first row rule each weekly line breaks (null when none)."""
    return prepare_weekly_lines(feed).select(
        "feed_file", "line_no", F.col("row_reason").alias("reject_reason"))


def validate_quality_rows(feed: DataFrame, today: Column | None = None) -> DataFrame:
    """The first row rule each quality line breaks (null when none)."""
    return prepare_quality_lines(feed, today).select(
        "feed_file", "line_no", F.col("row_reason").alias("reject_reason"))


def parse_geocoded_points(feed: DataFrame) -> DataFrame:
    """Every distinct point text split into longitude and latitude."""
    texts = (feed.select("geocoded_hospital_address")
             .where(F.col("geocoded_hospital_address").isNotNull()).distinct())
    lon, lat = point_parts(F.col("geocoded_hospital_address"))
    return texts.select("geocoded_hospital_address", lon.alias("longitude"),
                        lat.alias("latitude"), lon.isNotNull().alias("ok"))


def parse_feed_dates(weekly_feed: DataFrame, quality_feed: DataFrame) -> DataFrame:
    """Every distinct date text of both feeds, parsed in the three layouts."""
    texts = (weekly_feed.select(F.col("collection_week").alias("date_text"))
             .unionByName(quality_feed.select(F.col("snapshot_date").alias("date_text")))
             .where(F.col("date_text").isNotNull()).distinct())
    return texts.select("date_text", parse_feed_date(F.col("date_text")).alias("parsed"))


def feed_column_profile(feed: DataFrame) -> DataFrame:
    """Per used weekly column: lines, missing, unreadable and negative counts.

    One pass over the feed: all counters are computed in one aggregate, then
    turned into one row per column with ``stack``.
    """
    lines = prepare_weekly_lines(feed)
    aggs = [F.count(F.lit(1)).alias("lines")]
    for c in WEEKLY_FEED_COLUMNS:
        text = F.col(text_name(c)) if c in MEASURES or c == "collection_week" else F.col(c)
        if c == "collection_week":
            unreadable = text.isNotNull() & F.col("collection_week").isNull()
        elif c == "geocoded_hospital_address":
            unreadable = text.isNotNull() & F.col("longitude").isNull()
        elif c in MEASURES:
            unreadable = text.isNotNull() & F.col(c).isNull()
        else:
            unreadable = F.lit(False)
        negative = F.coalesce(F.col(c) < 0, F.lit(False)) if c in MEASURES else F.lit(False)
        aggs += [F.count_if(text.isNull()).alias(f"m{len(aggs)}"),
                 F.count_if(unreadable).alias(f"u{len(aggs)}"),
                 F.count_if(negative).alias(f"n{len(aggs)}")]
    totals = lines.agg(*aggs)
    names = totals.columns[1:]
    parts = []
    for i, c in enumerate(WEEKLY_FEED_COLUMNS):
        m, u, n = names[3 * i: 3 * i + 3]
        parts.append(f"'{c}', `{m}`, `{u}`, `{n}`")
    stacked = totals.selectExpr(
        "lines", f"stack({len(WEEKLY_FEED_COLUMNS)}, {', '.join(parts)}) "
                 "as (column_name, missing, unreadable, negative)")
    return stacked.select("column_name", "lines", "missing", "unreadable", "negative")


def file_arrival_order(feed: DataFrame) -> DataFrame:
    """Per file: arrival time, line count, arrival rank and whether a file with
    a greater name arrived strictly earlier. Windows run over one row per file."""
    files = file_arrival(feed)
    micros = F.unix_micros("received_at")
    earlier = (Window.orderBy(micros)
               .rangeBetween(Window.unboundedPreceding, -1))
    latest_name_before = F.max("feed_file").over(earlier)
    return files.select(
        "feed_file", "received_at", "lines", F.col("file_rank").cast("int").alias("arrival_rank"),
        F.coalesce(latest_name_before > F.col("feed_file"), F.lit(False)).alias("out_of_order"))


def first_valid_line_per_key(feed: DataFrame) -> DataFrame:
    """Per weekly key: the first valid line in load order and the number of
    valid lines (stored history ignored)."""
    files = file_arrival(feed)
    firsts = first_valid_per_key(with_load_order(prepare_weekly_lines(feed), files), WEEKLY_KEYS)
    return (firsts.withColumn("file_rank", file_of(F.col("first_ord")))
            .join(files.select(F.col("file_rank").cast("bigint"), "feed_file"), "file_rank")
            .select("hospital_pk", "collection_week", "feed_file",
                    line_of(F.col("first_ord")).alias("line_no"), "valid_lines"))


def duplicate_submissions(feed: DataFrame) -> DataFrame:
    """Weekly keys sent on two or more valid lines: lines, files and distinct
    versions of the eight measures (nulls equal).

    Lines are first reduced to one row for each key, version and file, where
    null equals null. Every step is a partial aggregate, so repeated lines and
    a hot key collapse before they are shuffled.
    """
    lines = prepare_weekly_lines(feed)
    valid = F.col("row_reason").isNull()
    sent = (lines.groupBy(*WEEKLY_KEYS, *MEASURES, "feed_file").agg(F.count_if(valid).alias("n"))
            .where(F.col("n") > 0))
    return (sent.groupBy(*WEEKLY_KEYS)
            .agg(F.sum("n").cast("bigint").alias("lines"), F.count_distinct("feed_file").alias("files"),
                 F.count_distinct(F.struct(*MEASURES)).alias("versions"))
            .where(F.col("lines") >= 2))


def stored_key_collisions(feed: DataFrame, weekly: DataFrame) -> DataFrame:
    """Valid weekly lines whose key is already in the stored history.

    One condition after the join tells validity and key together. A filter on
    the rule result alone, or an inner join, would be pushed below the cleaning
    projections and repeat their work for every line.
    """
    lines = prepare_weekly_lines(feed).select("feed_file", "line_no", *WEEKLY_KEYS, "row_reason")
    judged = lines.join(stored_key_set(weekly, WEEKLY_KEYS), WEEKLY_KEYS, "left")
    return (judged.where(F.when(F.col("row_reason").isNull(), F.col("stored")))
            .select("feed_file", "line_no", *WEEKLY_KEYS))


def facility_id_variants(quality_feed: DataFrame, info: DataFrame) -> DataFrame:
    """Quality ids that match a stored hospital only after left-padding with
    zeros to six characters."""
    ids = (quality_feed.where(F.col("facility_id").isNotNull())
           .groupBy("facility_id").agg(F.count(F.lit(1)).alias("lines")))
    pks = info.select("hospital_pk")
    unmatched = ids.join(pks, ids["facility_id"] == pks["hospital_pk"], "left_anti")
    # lpad alone would cut ids longer than six characters.
    padded = unmatched.withColumn(
        "padded", F.when(F.length("facility_id") < 6, F.lpad("facility_id", 6, "0"))
        .otherwise(F.col("facility_id")))
    return (padded.join(pks, padded["padded"] == pks["hospital_pk"], "inner")
            .where(F.col("padded") != F.col("facility_id"))
            .select("facility_id", F.col("hospital_pk").alias("matched_pk"), "lines"))


def approx_distinct_hospitals_per_week(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hospitals with valid lines per week;
    sketches merge map-side, so repeated lines and hot keys cost nothing."""
    lines = prepare_weekly_lines(feed)
    valid_pk = F.when(F.col("row_reason").isNull(), F.col("hospital_pk"))
    return (lines.groupBy("collection_week")
            .agg(F.approx_count_distinct(valid_pk, rsd).alias("hospitals_estimate"),
                 F.count(valid_pk).alias("_n"))
            .where(F.col("_n") > 0).drop("_n"))


__all__ = ["clean_weekly_feed", "clean_quality_feed", "validate_weekly_rows",
           "validate_quality_rows", "parse_geocoded_points", "parse_feed_dates",
           "feed_column_profile", "file_arrival_order", "first_valid_line_per_key",
           "duplicate_submissions", "stored_key_collisions", "facility_id_variants",
           "approx_distinct_hospitals_per_week"]


# --------------------------------------------------------------------------
# The same rules in DuckDB SQL over tables registered under their own names.
# They restate the contracts independently of the Spark plans above and are
# used by the tests to cross-check them.

_MISSING_SQL = ", ".join(f"'{t}'" for t in (
    "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "#N/A", "#NA", "<NA>"))
_NUMBER_RE = r"\s*[+-]?[0-9]+(\.[0-9]+)?\s*"


def _missing_sql(c: str) -> str:
    return (f"CASE WHEN {c} = '' OR {c} IN ({_MISSING_SQL}) OR (regexp_full_match({c}, '{_NUMBER_RE}') "
            f"AND TRY_CAST(trim({c}) AS DECIMAL(38,10)) = -999999) THEN NULL ELSE {c} END")


def _number_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_NUMBER_RE}') THEN TRY_CAST(trim({c}) AS DECIMAL(18,6)) END"


def _date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({c}, '%Y/%m/%d') AS DATE) "
            f"WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END")


def _point_piece_sql(c: str, i: int) -> str:
    piece = f"string_split(regexp_replace(substr({c}, 7), '^[()]+|[()]+$', '', 'g'), ' ')[{i}]"
    return _number_sql(piece)


_POINT_OK = "({lon} IS NOT NULL AND {lat} IS NOT NULL)"

# Weekly feed lines after the missing-value rule (``c``), typed (``lines``),
# with the first broken row rule in ``row_reason``.
WEEKLY_LINES_SQL = (
    "WITH c AS (SELECT feed_file, line_no, received_at, "
    + ", ".join(f"{_missing_sql(col)} AS {col}" for col in WEEKLY_FEED_COLUMNS)
    + " FROM capacity_feed), t AS (SELECT *, "
    + f"{_date_sql('collection_week')} AS week, "
    + f"{_point_piece_sql('geocoded_hospital_address', 1)} AS lon0, "
    + f"{_point_piece_sql('geocoded_hospital_address', 2)} AS lat0, "
    + ", ".join(f"{_number_sql(m)} AS v_{i}" for i, m in enumerate(MEASURES))
    + " FROM c), lines AS (SELECT *, "
    + "CASE WHEN lon0 IS NOT NULL AND lat0 IS NOT NULL THEN lon0 END AS lon, "
    + "CASE WHEN lon0 IS NOT NULL AND lat0 IS NOT NULL THEN lat0 END AS lat, "
    + "CASE WHEN hospital_pk IS NULL OR collection_week IS NULL THEN 'null_key' "
    + "WHEN week IS NULL THEN 'bad_date' "
    + "WHEN length(rtrim(state)) > 2 THEN 'state_too_long' "
    + "WHEN geocoded_hospital_address IS NOT NULL AND (lon0 IS NULL OR lat0 IS NULL) THEN 'bad_point' "
    + "WHEN " + " OR ".join(f"({m} IS NOT NULL AND v_{i} IS NULL)" for i, m in enumerate(MEASURES))
    + " THEN 'bad_number' "
    + "WHEN " + " OR ".join(f"v_{i} < 0" for i in range(len(MEASURES)))
    + " THEN 'negative_measure' END AS row_reason FROM t)"
)

VALIDATE_WEEKLY_ROWS_SQL = (
    WEEKLY_LINES_SQL + " SELECT feed_file, line_no, row_reason AS reject_reason FROM lines")

CLEAN_WEEKLY_FEED_SQL = (
    WEEKLY_LINES_SQL + " SELECT feed_file, line_no, hospital_pk, week AS collection_week, state, "
    "hospital_name, address, city, zip, fips_code, lon AS longitude, lat AS latitude, "
    + ", ".join(f"v_{i} AS {m}" for i, m in enumerate(MEASURES)) + " FROM lines")

# Quality feed lines after the missing-value rules, typed, with row_reason
# (``today`` is the current date).
QUALITY_LINES_SQL = (
    "WITH c0 AS (SELECT feed_file, line_no, received_at, "
    + f"{_missing_sql('snapshot_date')} AS snapshot_date, "
    + ", ".join(f"{_missing_sql(col)} AS {col}" for col in (
        "facility_id", "facility_name", "address", "city", "state", "zip_code", "hospital_type",
        "hospital_ownership", "emergency_services", "hospital_overall_rating"))
    + " FROM quality_feed), c AS (SELECT * REPLACE (CASE WHEN hospital_overall_rating = "
    "'Not Available' THEN NULL ELSE hospital_overall_rating END AS hospital_overall_rating) FROM c0), "
    "lines AS (SELECT *, facility_id AS hospital_pk, "
    + f"{_date_sql('snapshot_date')} AS update_time, "
    + f"{_number_sql('hospital_overall_rating')} AS rating, "
    "CASE WHEN lower(trim(emergency_services)) IN ('true','t','yes','y','1') THEN true "
    "WHEN lower(trim(emergency_services)) IN ('false','f','no','n','0') THEN false END AS flag FROM c), "
    "qlines AS (SELECT *, CASE WHEN facility_id IS NULL OR snapshot_date IS NULL THEN 'null_key' "
    "WHEN update_time IS NULL THEN 'bad_date' "
    "WHEN length(rtrim(state)) > 2 THEN 'state_too_long' "
    "WHEN hospital_overall_rating IS NOT NULL AND rating IS NULL THEN 'bad_number' "
    "WHEN emergency_services IS NOT NULL AND flag IS NULL THEN 'bad_boolean' "
    "WHEN rating <= 0 THEN 'nonpositive_rating' "
    "WHEN update_time > current_date THEN 'future_date' END AS row_reason FROM lines)"
)

VALIDATE_QUALITY_ROWS_SQL = (
    QUALITY_LINES_SQL + " SELECT feed_file, line_no, row_reason AS reject_reason FROM qlines")

PARSE_FEED_DATES_SQL = (
    "WITH d AS (SELECT collection_week AS date_text FROM capacity_feed UNION "
    "SELECT snapshot_date FROM quality_feed) SELECT date_text, "
    + _date_sql("date_text") + " AS parsed FROM d WHERE date_text IS NOT NULL")

FILE_ARRIVAL_ORDER_SQL = (
    "WITH f AS (SELECT feed_file, min(received_at) AS received_at, count(*) AS lines "
    "FROM capacity_feed GROUP BY feed_file) SELECT feed_file, received_at, lines, "
    "CAST(row_number() OVER (ORDER BY received_at, feed_file) AS INTEGER) AS arrival_rank, "
    "EXISTS (SELECT 1 FROM f g WHERE g.feed_file > f.feed_file AND g.received_at < f.received_at) "
    "AS out_of_order FROM f")

STORED_KEY_COLLISIONS_SQL = (
    WEEKLY_LINES_SQL + " SELECT feed_file, line_no, hospital_pk, week AS collection_week FROM lines "
    "WHERE row_reason IS NULL AND EXISTS (SELECT 1 FROM hospital_weekly w WHERE "
    "w.hospital_pk = lines.hospital_pk AND w.collection_week = lines.week)")

FIRST_VALID_LINE_PER_KEY_SQL = (
    WEEKLY_LINES_SQL + ", v AS (SELECT hospital_pk, week, feed_file, line_no, "
    "row_number() OVER (PARTITION BY hospital_pk, week ORDER BY received_at, feed_file, line_no) AS rn, "
    "count(*) OVER (PARTITION BY hospital_pk, week) AS n FROM lines WHERE row_reason IS NULL) "
    "SELECT hospital_pk, week AS collection_week, feed_file, line_no, n AS valid_lines FROM v WHERE rn = 1")

DUPLICATE_SUBMISSIONS_SQL = (
    WEEKLY_LINES_SQL + " SELECT hospital_pk, week AS collection_week, count(*) AS lines, "
    "count(DISTINCT feed_file) AS files, count(DISTINCT ("
    + ", ".join(f"v_{i}" for i in range(len(MEASURES)))
    + ")) AS versions FROM lines WHERE row_reason IS NULL GROUP BY hospital_pk, week "
    "HAVING count(*) >= 2")

FACILITY_ID_VARIANTS_SQL = (
    "SELECT facility_id, i.hospital_pk AS matched_pk, count(*) AS lines FROM quality_feed q "
    "JOIN hospital_info i ON i.hospital_pk = CASE WHEN length(facility_id) < 6 "
    "THEN lpad(facility_id, 6, '0') ELSE facility_id END "
    "WHERE facility_id IS NOT NULL AND i.hospital_pk <> facility_id "
    "AND NOT EXISTS (SELECT 1 FROM hospital_info j WHERE j.hospital_pk = q.facility_id) "
    "GROUP BY facility_id, i.hospital_pk")
