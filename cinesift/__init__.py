"""cinesift: film-rating, text, graph, log and message-log analytics on Spark.

Every job is a function over DataFrames.  Building blocks live in
``functions`` (column expressions), ``operators`` (relational steps),
``sources`` (scans, stores and sinks) and ``streaming`` (Structured
Streaming jobs); ``plans`` holds the complete reports, each taking a
``SparkSession`` and the folder that holds the input tables.
"""

__version__ = "0.1.0"
