"""Named jobs: each takes ``(spark, tables_dir)`` and returns a lazy DataFrame.

``tables_dir`` is the folder holding the stored tables (``reservation_imports``,
``reservation_stay_dates``, ``rejected_imports``), the raw deliveries
(``inventory_rows``, ``reservation_files``) and the report requests
(``kpi_requests``), one Parquet dataset each.

* :mod:`roomledger.jobs.stored` -- nightly facts and KPIs over stored history.
* :mod:`roomledger.jobs.deliveries` -- validation of raw reservation files.
* :mod:`roomledger.jobs.ingest` -- ingest runs, replays, streams.
* :mod:`roomledger.jobs.analytics` -- booking-behaviour reports.
"""
