"""The nearest hospitals with free intensive care beds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from bedwatch.operators.periods import WEEK, current_week
from bedwatch.operators.topk import top_k_per_group
from bedwatch.schemas import ICU_BEDS, ICU_USED

EARTH_KM = 6371.0
#: Width of the cells of the first search, on a sphere of radius 1 (50 km), and
#: how much wider they get from one search to the next.
FIRST_CELL, GROWTH = 0.008, 4
#: Cells of this width and their neighbours hold the whole sphere.
WHOLE_SPHERE = 2.0


def _on_sphere(hospitals: DataFrame) -> DataFrame:
    """Adds ``x``, ``y`` and ``z`` on a sphere of radius 1. Distances through
    space know neither date line nor poles."""
    lon, lat = (F.radians(F.col(c).cast("double")) for c in ("longitude", "latitude"))
    return hospitals.select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"),
                            F.sin(lat).alias("z"))


def _half_chord(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Half the straight distance between two places on the sphere."""
    a, b, c, d = (F.radians(F.col(x).cast("double")) for x in (lat_a, lat_b, lon_a, lon_b))
    return F.sqrt(F.least(F.lit(1.0), F.pow(F.sin((a - b) / 2), 2)
                          + F.cos(a) * F.cos(b) * F.pow(F.sin((c - d) / 2), 2)))


def _cell(axis: str, width: float) -> Column:
    return F.floor(F.col(axis) / width)


def nearest(seekers: DataFrame, options: DataFrame, k: int, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``k`` nearest ``options`` of each seeker: ``pk``, ``option_pk``,
    ``option_rank`` and ``distance_km``.

    Both have ``pk``, ``longitude`` and ``latitude``. Places meet in cells: a
    seeker looks into its own and the 26 around it, which hold all that is
    closer than a cell is wide. If they hold too few options that close, it
    looks again in wider cells. ``keep`` stores what a search has found.
    """
    options = _on_sphere(options.select(F.col("pk").alias("option_pk"), F.col("longitude").alias("option_lon"),
                                        F.col("latitude").alias("option_lat"), "longitude", "latitude"))
    options = options.drop("longitude", "latitude")
    left, found, width = _on_sphere(seekers.select("pk", "longitude", "latitude")), None, FIRST_CELL
    while True:
        around = left
        for axis in "xyz":
            cells = F.sequence(_cell(axis, width) - 1, _cell(axis, width) + 1)
            around = around.withColumn(f"cell_{axis}", F.explode(cells))
        placed = options.select("option_pk", "option_lon", "option_lat",
                                *[_cell(axis, width).alias(f"cell_{axis}") for axis in "xyz"])
        half = _half_chord("longitude", "latitude", "option_lon", "option_lat")
        pairs = (around.join(placed, [f"cell_{axis}" for axis in "xyz"])
                 .select("pk", "option_pk", half.alias("half"))
                 .withColumn("distance_km", 2 * EARTH_KM * F.asin("half")))
        if width < WHOLE_SPHERE:
            pairs = pairs.where(2 * F.col("half") < width * (1 - 1e-9))
        best = top_k_per_group(pairs, ["pk"], [F.col("distance_km"), F.col("option_pk")], k, rank_col="option_rank")
        if width < WHOLE_SPHERE:
            enough = best.where(F.col("option_rank") == k).select("pk")
            best = best.join(enough, "pk", "left_semi")
        best = keep(best.select("pk", "option_pk", "option_rank", "distance_km"))
        found = best if found is None else found.unionByName(best)
        left = left.join(best.select("pk").distinct(), "pk", "left_anti")
        if width >= WHOLE_SPHERE or left.isEmpty():
            return found
        width = min(width * GROWTH, WHOLE_SPHERE)


def icu_transfer_options(weekly: DataFrame, info: DataFrame, as_of, k: int,
                         keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """For each hospital with less than one free ICU bed in the current week,
    the ``k`` nearest that have one, at any distance. Hospitals without both
    bed figures or without coordinates play no part."""
    free = (weekly.where(F.col(WEEK) == current_week(weekly, as_of)).dropDuplicates(["hospital_pk"])
            .select(F.col("hospital_pk").alias("pk"), (F.col(ICU_BEDS) - F.col(ICU_USED)).alias("free_beds")))
    places = info.select(F.col("hospital_pk").alias("pk"), "longitude", "latitude").dropDuplicates(["pk"])
    hospitals = keep(free.join(places, "pk").dropna())
    options = hospitals.where(F.col("free_beds") >= 1)
    found = nearest(hospitals.where(F.col("free_beds") < 1), options, k, keep)
    return (found.join(options.select(F.col("pk").alias("option_pk"), "free_beds"), "option_pk")
            .select(F.col("pk").alias("hospital_pk"), "option_rank", "option_pk", "free_beds", "distance_km"))
