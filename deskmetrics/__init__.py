"""deskmetrics: help-desk ticket cleaning and SLA reporting on Apache Spark.

The package turns dirty ticket exports into one typed, validated row per
ticket, quarantines invalid rows with their reasons, measures every ticket
against per-priority response and resolution targets, and reports on
compliance, resolution time, satisfaction, reopenings and volume.

Layout:

* ``functions`` - column expressions (label clean-up, time and number
  parsing, rounding, period labels).
* ``sources`` - readers for ticket exports, SLA targets, the message feed
  and CSV files, plus the file sinks.
* ``operators`` - DataFrame-to-DataFrame steps (copy removal, validation,
  keep-latest, SLA derivation, percentiles).
* ``plans`` - whole jobs: cleaning, reports, SQL reports, quality checks,
  analytics, models and the end-to-end run.
* ``streaming`` - Structured Streaming versions of the cleaning and reports.
"""
