"""Domain jobs: traffic, clicks, tenders, staff records, log alerts and word counts.

Each module holds DataFrame-to-DataFrame jobs, a ``run_<name>(spark, folder)``
function that runs a job over the Parquet tables of a data folder, and the
reference SQL (DuckDB dialect) that states what the job returns.
"""
