"""Hospital dimension upserts (overwrite five attributes, insert new keys).

An accepted line overwrites a hospital's state, name, address, city and ZIP,
nulls included; the last accepted line in load order wins whatever its week.
FIPS code and coordinates are written only when a hospital is inserted, from
its first accepted line. Both rules are per-key aggregates (``max_by`` and
``min_by`` over the load order), which combine map-side, followed by one full
outer join of two one-row-per-key inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from bedwatch.schemas import INFO_ATTRIBUTES, INFO_COLUMNS, INFO_LOCATION


def dimension_rows(lines: DataFrame, order: Column, location: bool = True) -> DataFrame:
    """Project accepted lines onto dimension columns plus ``_order``.

    ``state`` loses trailing spaces. Lines without location columns (the
    quality feed) get typed nulls.
    """
    loc = ([F.col(c) for c in INFO_LOCATION] if location else
           [F.lit(None).cast("string").alias("fips_code"),
            F.lit(None).cast("decimal(18,6)").alias("longitude"),
            F.lit(None).cast("decimal(18,6)").alias("latitude")])
    return lines.select(
        "hospital_pk", F.rtrim("state").alias("state"),
        *[c for c in INFO_ATTRIBUTES if c != "state"], *loc, order.alias("_order"))


def per_hospital_changes(rows: DataFrame) -> DataFrame:
    """Per hospital: the last attributes and the first location, by ``_order``."""
    return rows.groupBy("hospital_pk").agg(
        F.max_by(F.struct(*INFO_ATTRIBUTES), F.col("_order")).alias("last"),
        F.min_by(F.struct(*INFO_LOCATION), F.col("_order")).alias("first"),
        F.min("_order").alias("first_order"))


def upsert_dimension(info: DataFrame, rows: DataFrame) -> DataFrame:
    """The dimension after applying accepted ``rows`` (see ``dimension_rows``)."""
    changes = per_hospital_changes(rows)
    stored = info.select(*INFO_COLUMNS).withColumn("_stored", F.lit(True))
    joined = stored.join(changes, "hospital_pk", "full")
    changed = F.col("last").isNotNull()
    is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    attrs = [F.when(changed, F.col("last." + c)).otherwise(F.col(c)).alias(c)
             for c in INFO_ATTRIBUTES]
    locs = [F.when(is_stored, F.col(c)).otherwise(F.col("first." + c)).alias(c)
            for c in INFO_LOCATION]
    return joined.select("hospital_pk", *attrs, *locs)
