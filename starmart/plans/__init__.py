"""The warehouse jobs: staging, dimensions, fact, publishing, KPIs, analyses and reports.

``jobs`` and ``write_jobs`` hold the runnable (spark, raw_folder) functions;
the other modules hold the DataFrame-level steps they compose.
"""
