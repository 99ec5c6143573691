"""shoplake: a Spark-native lake, warehouse and analytics toolkit for multi-tenant shop data.

The package lands key-value table exports as a JSON Lines lake, decodes stringified
catalog rows into typed warehouse tables with a record of every rejected row, and
answers sales, stock, payment and product questions as Spark DataFrames.

Layout:
  sources/    readers and writers: lake tables, key-value exports, catalog dumps, warehouse targets
  functions/  column expressions: timestamp, number and payload-text parsing
  operators/  DataFrame -> DataFrame transformations (reports, normalisation, analytics, graphs, models)
  plans/      whole jobs that read inputs, run operators and write outputs
  streaming/  Structured Streaming versions of the landing, reporting and warehouse jobs
"""

__version__ = "0.1.0"
