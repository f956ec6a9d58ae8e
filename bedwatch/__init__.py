"""bedwatch: hospital capacity and quality analytics on Spark.

The package loads two raw feeds (weekly bed capacity lines and periodic
quality snapshots), validates every line, sets bad lines aside with a reason,
maintains a hospital dimension and two fact histories, and answers reports
about bed use for any cutoff date. Every job is a DataFrame plan: Catalyst
prunes, pushes filters to the Parquet scans and plans the shuffles.

Layout:

- ``functions``: column expressions (missing values, numbers, dates, points,
  flags, rounding).
- ``sources``: readers for stored tables, feed tables and raw CSV files.
- ``operators``: reusable DataFrame operators (row rules, load-order key
  outcomes, dimension upserts, periods, top-k per group).
- ``plans``: the jobs a user runs (reports, audits, history, loads, models).
- ``streaming``: file-stream loads built on ``foreachBatch``.
"""

from bedwatch.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
