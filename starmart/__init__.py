"""starmart: build and query an air-quality star schema with Spark.

The package turns raw measurement, tree-census, population, neighborhood,
station and geocoder tables into a Kimball-style warehouse (three dimensions
and one periodic-snapshot fact) and answers the KPI and data-quality
questions asked of it.

Layout:

* ``sources``   - declared schemas, raw-table readers, CSV and catalog I/O.
* ``functions`` - column expressions (date parsing, postcode shapes, distance).
* ``operators`` - reusable DataFrame -> DataFrame steps (dedupe, dense keys,
  carry-forward, unpivot, nearest-neighbour join, per-group regression).
* ``plans``     - the warehouse jobs: ingest, staging, dimensions, fact,
  publishing, KPIs, analyses and quality reports.
* ``streaming`` - Structured Streaming versions of the staging jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
