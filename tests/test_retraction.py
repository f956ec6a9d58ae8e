"""Taking back a weekly file, against two backfills: with and without it."""

from __future__ import annotations

from pyspark.sql import functions as F

from bedwatch import jobs
from bedwatch.plans.loads import accepted, weekly_outcomes
from bedwatch.plans.revisions import first_resent_file
from bedwatch.sources.tables import Warehouse, capacity_feed


def accepted_lines(feed, stored):
    rows = accepted(weekly_outcomes(feed, stored)).select("hospital_pk", "collection_week", "feed_file", "line_no")
    return {(r.hospital_pk, r.collection_week): (r.feed_file, r.line_no) for r in rows.collect()}


def test_retraction_equals_a_backfill_without_the_file(spark, data_root):
    folder = f"{data_root}/sf0.001"
    feed, stored = capacity_feed(spark, folder), Warehouse.read(spark, folder).weekly
    name = first_resent_file(feed)
    before = accepted_lines(feed, stored)
    after = accepted_lines(feed.where(F.col("feed_file") != name), stored)
    want = {(*key, line, *after.get(key, (None, None))) for key, (file, line) in before.items() if file == name}
    found = jobs.retract_weekly_file(spark, folder).collect()
    assert want and len(found) == len(want) and set(map(tuple, found)) == want
    assert {key: line for key, line in before.items() if line[0] != name}.items() <= after.items()


def test_retraction_of_an_unknown_file_changes_nothing(spark, data_root):
    assert jobs.retract_weekly_file(spark, f"{data_root}/sf0.001", "no-such-file.csv").isEmpty()
