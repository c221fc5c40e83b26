"""tallyflow: log, clickstream and business-record analytics on Spark DataFrames.

The package is a set of plain functions from DataFrames to DataFrames. Parsing
rules for dirty text live in :mod:`tallyflow.functions` as native column
expressions, readers and writers in :mod:`tallyflow.sources` and
:mod:`tallyflow.sinks`, generic relational building blocks in
:mod:`tallyflow.operators`, the domain jobs in :mod:`tallyflow.plans` and the
micro-batch jobs in :mod:`tallyflow.streaming`.
"""

__version__ = "0.1.0"
