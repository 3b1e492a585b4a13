"""indicus: a Spark-native warehouse for yearly country indicators and their documents.

Operators are plain functions from DataFrames to a DataFrame. ``indicus.plans``
wires them into jobs that read a folder of Parquet tables; ``indicus.streaming``
runs the incremental variants as Structured Streaming queries.
"""

__version__ = "0.1.0"
