"""Size-checked broadcast, conditional spreading, fan-out failure handling, blocked windows' bounds."""

import pytest
from spindle.session import stream_partitions
from spindle.sources.files import spread
from tests.test_streaming import build_messages, land
from spindle.sources.files import message_file_stream


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spread_only_when_splits_are_too_few(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(10_000).repartition(16).write.parquet(path)
    many = spark.read.parquet(path)
    assert spread(many, "id") is many
    one = spark.read.parquet(path).coalesce(1)
    spread_out = spread(one, "id", min_partitions=8)
    assert spread_out.rdd.getNumPartitions() == 8
    assert spread_out.count() == 10_000


def test_stream_state_partitions_capped_at_cores(spark, tmp_path):
    from spindle.operators.readings import graded_readings
    from spindle.streaming.state import status_updates

    land(str(tmp_path / "topic"), build_messages(), 2)
    graded = graded_readings(message_file_stream(spark, str(tmp_path / "topic")), strict=False)
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        counts = status_updates(graded).select("machine_id", "readings")
        writer = counts.writeStream.outputMode("update").option("checkpointLocation", str(tmp_path / "cp")).format("noop").trigger(availableNow=True)
        with stream_partitions(spark):
            query = writer.start()
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
        states = query.lastProgress["stateOperators"]
        assert states and states[0]["numShufflePartitions"] <= spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
