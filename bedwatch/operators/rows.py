"""Per-line cleaning and row rules for both feeds.

``prepare_weekly_lines`` and ``prepare_quality_lines`` are single narrow
projections (no shuffle): every line keeps its origin (file, line number,
arrival time), its text after the missing-value rule, its typed values and the
first row rule it breaks. Downstream jobs select only what they need and
Catalyst drops the rest of the expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from bedwatch.functions.cleaning import (
    null_missing, parse_decimal, parse_feed_date, parse_flag, point_parts)
from bedwatch.schemas import (
    LINE_COLUMNS, MEASURES, QUALITY_FEED_COLUMNS, WEEKLY_FEED_COLUMNS)

TEXT_SUFFIX = "_text"


def text_name(column: str) -> str:
    """Name of the cleaned source text of a converted column."""
    return column + TEXT_SUFFIX


def first_broken_rule(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose violation is true, else null."""
    out = None
    for name, broken in rules:
        out = (F.when(broken, F.lit(name)) if out is None
               else out.when(broken, F.lit(name)))
    return out


def _state_too_long(state: Column) -> Column:
    return F.length(F.rtrim(state)) > 2


def prepare_weekly_lines(feed: DataFrame) -> DataFrame:
    """Clean, type and check every weekly feed line.

    Output columns: the line columns; ``hospital_pk``, ``state``,
    ``hospital_name``, ``address``, ``city``, ``zip`` and ``fips_code`` as
    cleaned text; ``collection_week`` (date) with its text in
    ``collection_week_text``; ``geocoded_hospital_address`` (text),
    ``longitude`` and ``latitude``; each measure as decimal(18,6) with its text
    in ``<measure>_text``; and ``row_reason``.
    """
    # Three projections: clean the text once, parse each value once, then
    # check the rules on the parsed columns. Keeping them apart keeps every
    # parse out of the rule expressions and the generated code small.
    cleaned = feed.select(*LINE_COLUMNS,
                          *[null_missing(F.col(c)).alias(c) for c in WEEKLY_FEED_COLUMNS])
    lon, lat = point_parts(F.col("geocoded_hospital_address"))
    typed = cleaned.select(
        *LINE_COLUMNS,
        "hospital_pk",
        parse_feed_date(F.col("collection_week")).alias("collection_week"),
        F.col("collection_week").alias(text_name("collection_week")),
        "state", "hospital_name", "address", "city", "zip", "fips_code",
        "geocoded_hospital_address",
        lon.alias("longitude"), lat.alias("latitude"),
        *[parse_decimal(F.col(m)).alias(m) for m in MEASURES],
        *[F.col(m).alias(text_name(m)) for m in MEASURES],
    )
    bad_number = F.lit(False)
    negative = F.lit(False)
    for m in MEASURES:
        bad_number = bad_number | (F.col(text_name(m)).isNotNull() & F.col(m).isNull())
        negative = negative | F.coalesce(F.col(m) < 0, F.lit(False))
    reason = first_broken_rule([
        ("null_key", F.col("hospital_pk").isNull()
         | F.col(text_name("collection_week")).isNull()),
        ("bad_date", F.col("collection_week").isNull()),
        ("state_too_long", F.coalesce(_state_too_long(F.col("state")), F.lit(False))),
        ("bad_point", F.col("geocoded_hospital_address").isNotNull() & F.col("longitude").isNull()),
        ("bad_number", bad_number),
        ("negative_measure", negative),
    ])
    return typed.withColumn("row_reason", reason)


def prepare_quality_lines(feed: DataFrame, today: Column | None = None) -> DataFrame:
    """Clean, type and check every quality feed line.

    Output columns: the line columns; the ten source columns as cleaned text
    under their feed names (``hospital_overall_rating`` also loses
    ``Not Available``); the stored columns ``hospital_pk``, ``update_time``,
    ``hospital_name``, ``zip``, ``type_of_hospital``, ``ownership``,
    ``emergency`` and ``overall_quality_rating``; and ``row_reason``.
    ``today`` bounds the snapshot date (default: the current date).
    """
    today = F.current_date() if today is None else today
    cleaned_cols = [null_missing(F.col(c)).alias(c) for c in QUALITY_FEED_COLUMNS]
    cleaned = feed.select(*LINE_COLUMNS, null_missing(F.col("snapshot_date")).alias("snapshot_date"),
                          *cleaned_cols)
    rating_text = F.when(F.col("hospital_overall_rating") != "Not Available",
                         F.col("hospital_overall_rating"))
    cleaned = cleaned.withColumn("hospital_overall_rating", rating_text)

    day = parse_feed_date(F.col("snapshot_date"))
    rating = parse_decimal(F.col("hospital_overall_rating"))
    flag = parse_flag(F.col("emergency_services"))
    reason = first_broken_rule([
        ("null_key", F.col("facility_id").isNull() | F.col("snapshot_date").isNull()),
        ("bad_date", day.isNull()),
        ("state_too_long", F.coalesce(_state_too_long(F.col("state")), F.lit(False))),
        ("bad_number", F.col("hospital_overall_rating").isNotNull() & rating.isNull()),
        ("bad_boolean", F.col("emergency_services").isNotNull() & flag.isNull()),
        ("nonpositive_rating", F.coalesce(rating <= 0, F.lit(False))),
        ("future_date", F.coalesce(day > today, F.lit(False))),
    ])
    return cleaned.select(
        "*",
        F.col("facility_id").alias("hospital_pk"),
        day.alias("update_time"),
        F.col("facility_name").alias("hospital_name"),
        F.col("zip_code").alias("zip"),
        F.col("hospital_type").alias("type_of_hospital"),
        F.col("hospital_ownership").alias("ownership"),
        flag.alias("emergency"),
        rating.alias("overall_quality_rating"),
        reason.alias("row_reason"),
    )
