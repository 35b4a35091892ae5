"""brickyard: sales, stock and forecasting analytics for a building-materials distributor, on Spark.

Subpackages:

- ``sources``: Parquet tables, strict CSV exports and named tables.
- ``functions``: calendar and display-format expressions.
- ``operators``: audits, cleaning, reports, forecasts, the stock ledger,
  dashboard tables and catalogue flattening, all DataFrame to DataFrame.
- ``plans``: end-to-end runs that store tables (report export, dashboard
  build, nightly loads and merges, the monthly stock refresh).
- ``streaming``: the same cleaning and reports over a stream of raw lines.
- ``jobs``: ready-to-run jobs over a folder of the input tables.
"""

__version__ = "0.1.0"
