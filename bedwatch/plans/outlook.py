"""Recent weeks seen ahead of their late reports, and lasting changes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from bedwatch.operators.periods import WEEK
from bedwatch.plans.revisions import SECONDS_A_DAY
from bedwatch.schemas import COVID

#: Shortest run of weeks that counts as a level, and what a cut must save, in
#: variances of a single value times the logarithm of the number of values.
LEAST_RUN, PENALTY = 4, 3


def _weeks_between(later: Column, earlier: Column) -> Column:
    return F.floor(F.datediff(later, earlier) / 7).cast("int")


def arrival_day(received_at: str = "received_at") -> Column:
    """The UTC date of a time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(received_at) / SECONDS_A_DAY).cast("int"))


def estimate_final_totals(outcomes: DataFrame, stored: DataFrame, last: Column,
                          keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Lines and COVID beds of each week after the stored history, and what
    they will be once all late reports are in.

    ``outcomes`` has the weekly lines with their reject reason. Older weeks show
    by which factor the lines of a week grow from one week after it to the next;
    a recent week is multiplied by all factors still ahead of it. Files that
    arrive after ``last`` play no part. Only one aggregate reads lines; ``keep``
    stores its result, a row for each week and delay.
    """
    newest = F.coalesce(stored.agg(F.max(WEEK)).scalar(), F.lit("0001-01-01").cast("date"))
    sums = keep(outcomes.where(F.col("reject_reason").isNull() & (arrival_day() <= last))
                .groupBy(WEEK, _weeks_between(arrival_day(), F.col(WEEK)).alias("delay"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum(COVID).alias("covid"))).where(F.col(WEEK) > newest)
    weeks = sums.groupBy(WEEK).agg(F.sum("n").alias("lines_so_far"),
                                   F.sum("covid").cast("decimal(38,6)").alias("covid_so_far"))
    weeks = weeks.withColumn("age", _weeks_between(last, F.col(WEEK)))

    first = F.least(sums.agg(F.min("delay")).scalar(), weeks.agg(F.min("age")).scalar())
    steps = weeks.where(F.col("age") > first).select(WEEK, F.explode(F.sequence(first, F.col("age") - 1)).alias("step"))
    grown = (steps.join(sums.select(WEEK, "delay", "n"), WEEK).groupBy("step")
             .agg(F.sum(F.when(F.col("delay") <= F.col("step"), F.col("n"))).alias("now"),
                  F.sum(F.when(F.col("delay") <= F.col("step") + 1, F.col("n"))).alias("next"))
             .where(F.col("now") > 0).select("step", (F.col("next") / F.col("now")).alias("growth")))
    last_step = weeks.agg(F.max("age") - 1).scalar()
    ahead = (weeks.where(F.col("age") <= last_step)
             .select(WEEK, F.explode(F.sequence("age", last_step)).alias("step")).join(grown, "step").groupBy(WEEK).agg(F.product("growth").alias("factor")))
    factor = F.coalesce("factor", F.lit(1.0))
    return weeks.join(ahead, WEEK, "left").select(
        WEEK, "lines_so_far", "covid_so_far", (F.col("lines_so_far") * factor).alias("expected_lines"),
        (F.col("covid_so_far").cast("double") * factor).alias("expected_covid"))


def best_cuts(values: np.ndarray) -> list[int]:
    """Where to cut a series into levels: the first place of each run but the
    first. The sum of squared distances from the runs' means plus a penalty for
    each cut is smallest; of equally good ways, one with fewest cuts is taken."""
    n = len(values)
    values = values - values[0]
    noise = np.mean(np.diff(values) ** 2) / 2
    penalty = PENALTY * noise * np.log(n)
    sums, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (values, values ** 2))
    cost, cuts, before = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = -penalty
    close = 1e-9 * max(squares[-1], 1e-9)
    for end in range(LEAST_RUN, n + 1):
        start = np.arange(end - LEAST_RUN + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + np.maximum(spread, 0) + penalty
        good = np.flatnonzero(total <= total.min() + close)
        before[end] = good[np.argmin(cuts[good])]
        cost[end], cuts[end] = total[before[end]], cuts[before[end]] + (before[end] > 0)
    found, at = [], int(before[n])
    while at:
        found.append(at)
        at = int(before[at])
    return found[::-1]


def _shifts(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values(WEEK)
    values = series["value"].to_numpy()
    cuts = best_cuts(values)
    means = [run.mean() for run in np.split(values, cuts)]
    return pd.DataFrame({"hospital_pk": series["hospital_pk"].iloc[0], "shift_week": series[WEEK].to_numpy()[cuts],
                         "mean_before": means[:-1], "mean_after": means[1:]})


def lasting_shifts(weekly: DataFrame) -> DataFrame:
    """Weeks in which a hospital's COVID bed use moved to a lasting new level.

    Hospitals with fewer than two shortest runs of values have none. A group is
    one hospital's values, at most one for each week.
    """
    series = (weekly.where(F.col(COVID).isNotNull()).dropDuplicates(["hospital_pk", WEEK])
              .select("hospital_pk", WEEK, F.col(COVID).cast("double").alias("value")))
    long = series.groupBy("hospital_pk").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2 * LEAST_RUN)
    return series.join(long.select("hospital_pk"), "hospital_pk", "left_semi").groupBy("hospital_pk").applyInPandas(
        _shifts, "hospital_pk string, shift_week date, mean_before double, mean_after double")
