"""stockroom: a retail data warehouse built on Spark DataFrames.

The package loads extracts, files and change streams, lays tables out,
builds an incremental Data Vault, produces sales marts and dashboard
datasets, checks data quality and keeps streaming aggregates.

Layout:

- ``functions``: column expressions (hash keys, text, dates, sizes).
- ``operators``: reusable DataFrame operators (joins, aggregates, windows,
  layout and quality checks, vault loaders, change-data-capture merges).
- ``sources``: readers and writers for tables, files and databases.
- ``streaming``: Structured Streaming sources, decoders and sinks.
- ``plans``: the named jobs that compose the above over the retail,
  order and topic tables.
"""

from stockroom.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
