"""Production-line analytics on Apache Spark.

Lots pass through stages and terminals report each start and finish. This package stores those
events, keeps cycle, throughput and duration summaries up to date, and reports on them.
"""

__version__ = "0.1.0"
