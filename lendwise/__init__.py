"""lendwise: consumer-loan data preparation and analytics on Spark.

The package turns a raw loan extract into clean, feature-rich and encoded
tables, profiles it, answers portfolio questions, and ingests newly arriving
loan messages with Structured Streaming using the rules fitted in batch.

Layout:
    functions/  Column -> Column expressions (text tidying, parsing, features)
    operators/  DataFrame -> DataFrame building blocks (fill, encode, profile, ...)
    sources/    readers and writers (Parquet, CSV, JDBC, HTML pages)
    plans/      the loan jobs built from the operators (stages, reports, views)
    streaming/  message decoding and the streaming ingest
"""

__version__ = "0.1.0"
