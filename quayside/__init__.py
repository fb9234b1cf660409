"""quayside: ingest, clean, deduplicate and load vessel report files and text
feeds with Spark, and run parameterised SQL jobs.

Everything is expressed with the DataFrame / Spark SQL / Structured Streaming
APIs, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
