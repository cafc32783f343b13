"""Workforce analytics on Spark.

Absenteeism, turnover and skills-matrix reports computed as DataFrame jobs
over attendance lines, employment spells and an append-only skill-rating log,
plus the batch and streaming jobs that load, audit and maintain those tables.

Subpackages:

* ``functions``  - column expressions: parsing raw text, rates, display text.
* ``operators``  - DataFrame -> DataFrame building blocks for each analysis.
* ``sources``    - table readers and writers: typed ingest, quarantine,
  partition replacement.
* ``plans``      - whole jobs: read tables from a folder, run, return a
  DataFrame (and, for jobs, write their outputs).
* ``streaming``  - Structured Streaming versions of the incremental reports.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
