"""Ride-hailing analytics on Spark.

The library turns landed ride and driver files into typed, cleaned tables,
profiles and checks them, derives ride measures, builds a validated star
schema with one wide dashboard view, and produces the summaries, rankings,
histograms and trend lines of the exploratory report.  Every step is a
DataFrame transformation, so Catalyst plans it and the same code runs on a
laptop or a cluster.

Layout:

* ``sources``    reading landed tables, CSV exports, the versioned table store
* ``functions``  column expressions: text cleaning, dates, measures, rules
* ``operators``  reusable DataFrame operators: profiles, checks, quantiles,
                 histograms, trends, rankings, latest-version selection
* ``plans``      the jobs: cleaning, exploration, warehouse, dashboard panels
* ``streaming``  continuous ingest of landed ride files
* ``jobs``       one entry point per report, taking ``(spark, data_dir)``
"""

__all__ = ["session", "jobs"]
