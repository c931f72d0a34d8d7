"""inkflow: incremental ingestion of an organisation's members and signed documents on Spark.

The library is a set of DataFrame -> DataFrame operators (``operators``), column
expressions (``functions``), readers and writers at the edges (``sources``), the
batch jobs composed from them (``plans``) and their Structured Streaming forms
(``streaming``).  Every job takes its table locations, run date and load instant
as arguments, so a rerun of the same date computes the same result.
"""

__version__ = "0.1.0"
