"""Jobs over a data folder: each function takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the input tables as ``<name>.parquet``. Jobs that write (bronze,
gold, reports, vector store versions) write under the session's checkpoint folder and return
what they wrote, read back.
"""
