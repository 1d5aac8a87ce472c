"""The maintenance log in a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns the writer appends; the table generates ``id`` itself.
LOG_WRITE_COLUMNS = (
    "machine_id",
    "rpm",
    "bearing_temperature",
    "timestamp",
    "processed_at",
    "anomaly_level",
    "alert_message",
)


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batchsize: int = 1000,
    columns=LOG_WRITE_COLUMNS,
) -> None:
    """Append the graded columns to a table in write batches of ``batchsize`` rows.

    Connection properties (user, password, driver) come from the caller.
    Columns the table generates or defaults are left out of the insert.
    """
    writer = df.select(*columns).write.format("jdbc").mode("append")
    for k, v in jdbc_write_options(url, table, properties, batchsize).items():
        writer = writer.option(k, v)
    writer.save()


def jdbc_write_options(url: str, table: str, properties: dict[str, str] | None = None, batchsize: int = 1000) -> dict[str, str]:
    """Writer options: target table, rows per JDBC batch, and the caller's connection properties."""
    return {"url": url, "dbtable": table, "batchsize": str(batchsize), **(properties or {})}


def log_scan(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    properties: dict[str, str] | None = None,
    partition_column: str | None = "id",
    num_partitions: int = 8,
) -> DataFrame:
    """Read the maintenance log back: a Parquet folder, or a JDBC table.

    A JDBC read is split into ``num_partitions`` parallel range reads on
    ``partition_column`` (bounds taken from the table) instead of one cursor.
    """
    if fmt != "jdbc":
        return spark.read.format(fmt).load(location)
    props = dict(properties or {})
    url = props.pop("url")
    if partition_column:
        bounds = (
            spark.read.format("jdbc")
            .options(url=url, query=f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {location}", **props)
            .load()
            .first()
        )
        if bounds is not None and bounds[0] is not None:
            return (
                spark.read.format("jdbc")
                .options(
                    url=url,
                    dbtable=location,
                    partitionColumn=partition_column,
                    lowerBound=str(bounds[0]),
                    upperBound=str(bounds[1]),
                    numPartitions=str(num_partitions),
                    **props,
                )
                .load()
            )
    return spark.read.format("jdbc").options(url=url, dbtable=location, **props).load()
