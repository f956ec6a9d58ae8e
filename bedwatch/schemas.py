"""Table layouts: stored tables, feed columns and reject files."""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(18, 6)
SUM_DEC = T.DecimalType(38, 6)

# The eight weekly measures, in stored order: adult beds, pediatric beds,
# adult beds occupied (a coverage column in the source), pediatric beds
# occupied, ICU beds, ICU beds used, inpatient beds used by COVID patients,
# and staffed adult ICU patients with confirmed COVID.
MEASURES = (
    "all_adult_hospital_beds_7_day_avg",
    "all_pediatric_inpatient_beds_7_day_avg",
    "all_adult_hospital_inpatient_bed_occupied_7_day_coverage",
    "all_pediatric_inpatient_bed_occupied_7_day_avg",
    "total_icu_beds_7_day_avg",
    "icu_beds_used_7_day_avg",
    "inpatient_beds_used_covid_7_day_avg",
    "staffed_icu_adult_patients_confirmed_covid_7_day_avg",
)
ADULT_BEDS, PED_BEDS, ADULT_OCC, PED_OCC, ICU_BEDS, ICU_USED, COVID, ICU_COVID = MEASURES

# The five descriptive attributes every accepted line overwrites.
INFO_ATTRIBUTES = ("state", "hospital_name", "address", "city", "zip")
# Location attributes, set only when a hospital is first inserted.
INFO_LOCATION = ("fips_code", "longitude", "latitude")
INFO_COLUMNS = ("hospital_pk",) + INFO_ATTRIBUTES + INFO_LOCATION

INFO_SCHEMA = T.StructType(
    [T.StructField("hospital_pk", T.StringType(), False)]
    + [T.StructField(c, T.StringType()) for c in INFO_ATTRIBUTES + ("fips_code",)]
    + [T.StructField("longitude", DEC), T.StructField("latitude", DEC)])

WEEKLY_SCHEMA = T.StructType(
    [T.StructField("hospital_pk", T.StringType(), False),
     T.StructField("collection_week", T.DateType(), False)]
    + [T.StructField(m, DEC) for m in MEASURES])

QUALITY_SCHEMA = T.StructType([
    T.StructField("hospital_pk", T.StringType(), False),
    T.StructField("update_time", T.DateType(), False),
    T.StructField("type_of_hospital", T.StringType()),
    T.StructField("ownership", T.StringType()),
    T.StructField("emergency", T.BooleanType()),
    T.StructField("overall_quality_rating", DEC),
])

# Columns of a line's origin, present on every feed line.
LINE_COLUMNS = ("feed_file", "line_no", "received_at")

# The 17 weekly feed columns the loader reads, in reject-file order.
WEEKLY_TEXT_COLUMNS = ("hospital_pk", "collection_week", "state", "hospital_name",
                       "address", "city", "zip", "fips_code",
                       "geocoded_hospital_address")
WEEKLY_FEED_COLUMNS = WEEKLY_TEXT_COLUMNS + MEASURES

# Quality feed: CSV header -> column name in the feed table, in reject order.
QUALITY_CSV_HEADERS = {
    "Facility ID": "facility_id",
    "Facility Name": "facility_name",
    "Address": "address",
    "City": "city",
    "State": "state",
    "ZIP Code": "zip_code",
    "Hospital Type": "hospital_type",
    "Hospital Ownership": "hospital_ownership",
    "Emergency Services": "emergency_services",
    "Hospital overall rating": "hospital_overall_rating",
}
QUALITY_FEED_COLUMNS = tuple(QUALITY_CSV_HEADERS.values())

# Reject reasons, in the order rules are checked.
WEEKLY_RULES = ("null_key", "bad_date", "state_too_long", "bad_point",
                "bad_number", "negative_measure")
QUALITY_RULES = ("null_key", "bad_date", "state_too_long", "bad_number",
                 "bad_boolean", "nonpositive_rating", "future_date")
DUPLICATE_EXISTING = "duplicate_existing"
DUPLICATE_IN_BATCH = "duplicate_in_batch"
