"""Console output of a stream, for operators watching the graded readings."""

from __future__ import annotations

from pyspark.sql import DataFrame


def console_sink(stream: DataFrame, num_rows: int = 100, truncate: bool = False):
    """A stream writer that prints up to ``num_rows`` untruncated rows per micro-batch."""
    return (
        stream.writeStream.format("console")
        .outputMode("append")
        .option("numRows", str(num_rows))
        .option("truncate", str(truncate).lower())
    )
