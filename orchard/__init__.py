"""orchard: recommendation, modelling and time-series jobs on Spark DataFrames.

Sub-packages:

- ``sources``   typed readers and writers (tables, JSON logs, profile stores)
- ``functions`` reusable column expressions (text normalisation, tokenising, metrics)
- ``operators`` DataFrame -> DataFrame building blocks (ranking, similarity, models)
- ``plans``     end-to-end jobs that read a folder of tables and return a result
- ``streaming`` Structured Streaming jobs
"""

__all__ = ["session"]
