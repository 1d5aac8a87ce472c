"""DataFrame operators: readings, registry joins, ordered windows, quality, log, reports."""
