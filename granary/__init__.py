"""granary: a PySpark engine for incremental ingestion of satellite-product catalogues.

It filters catalogue listings by product type, ingestion window and map tile, joins them to a
granule ledger to plan downloads, retries and backfills, moves payloads across executors, and
keeps the granule, job and job_log ledger tables as DataFrames that can be queried and changed
in batch or with Structured Streaming.

Layout:

- ``sources``: readers for ledger tables, saved catalogue pages, CSV uploads, staged payloads
  and the remote catalogue service.
- ``functions``: column expressions (tile rules, links, checksums, run calendars, ledger filters).
- ``operators``: DataFrame-to-DataFrame steps (selection, table changes, run lifecycle, reports,
  transfers).
- ``plans``: whole jobs built from the operators (the download plan, a daily run, catch-up runs,
  the ledger inspection queries).
- ``streaming``: the incremental forms of catalogue intake, transfer status, job progress and logs.
"""

__all__ = ["schemas"]
