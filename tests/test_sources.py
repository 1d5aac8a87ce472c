"""Connector options, progress metrics and the watermarked stream de-duplication."""
from spindle.operators.readings import parse_event_time, parse_readings


def test_jdbc_append_options_and_columns():
    from spindle.sources.jdbc import LOG_WRITE_COLUMNS, jdbc_write_options

    # Made-up connection properties for the test.
    opts = jdbc_write_options("jdbc:postgresql://db:5432/plant", "maintenance_logs", {"user": "writer", "driver": "org.postgresql.Driver"})
    assert opts == {
        "url": "jdbc:postgresql://db:5432/plant",
        "dbtable": "maintenance_logs",
        "batchsize": "1000",
        "user": "writer",
        "driver": "org.postgresql.Driver",
    }
    assert "id" not in LOG_WRITE_COLUMNS and LOG_WRITE_COLUMNS[0] == "machine_id" and len(LOG_WRITE_COLUMNS) == 7
