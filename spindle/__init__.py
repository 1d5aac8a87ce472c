"""spindle: Spark-native machine-telemetry processing.

Readings arrive as JSON messages on a topic. The library decodes and parses
them, grades each one against speed and bearing-temperature limits, writes a
maintenance log, compares machines with their registry baselines and
operating ranges, scores data quality and reports on the log. Every operator
is a ``DataFrame -> DataFrame`` function built from Spark column expressions,
so the same code runs in batch jobs and inside Structured Streaming queries.

Importing the package starts no Spark session.
"""

__version__ = "0.1.0"
