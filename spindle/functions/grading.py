"""Grading rules, alert texts and operator status lines as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spindle.config import (
    ALERT_SEPARATOR,
    DEFAULT_PREFIXES,
    DEFAULT_RULES,
    STATUS_ICONS,
    UNKNOWN_ICON,
    AlertPrefixes,
    GradingRules,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def anomaly_level(
    rpm: Column | str = "rpm",
    temperature: Column | str = "bearing_temperature",
    rules: GradingRules = DEFAULT_RULES,
) -> Column:
    """CRITICAL, WARNING or NORMAL; the first level whose limit is met wins.

    Limits are inclusive with no upper end. A NULL metric meets no limit, so
    the other decides, and a reading with both metrics NULL is NORMAL.
    """
    r, t = _col(rpm), _col(temperature)
    critical = F.coalesce((r >= rules.rpm_critical) | (t >= rules.temp_critical), F.lit(False))
    warning = F.coalesce((r >= rules.rpm_warning) | (t >= rules.temp_warning), F.lit(False))
    return F.when(critical, F.lit("CRITICAL")).when(warning, F.lit("WARNING")).otherwise(F.lit("NORMAL"))


def alert_text(
    level: Column | str = "anomaly_level",
    machine_id: Column | str = "machine_id",
    prefixes: AlertPrefixes = DEFAULT_PREFIXES,
) -> Column:
    """Level prefix and machine id joined by ' | '; a NULL id gives the bare prefix."""
    lv = _col(level)
    prefix = (
        F.when(lv == "CRITICAL", F.lit(prefixes.critical))
        .when(lv == "WARNING", F.lit(prefixes.warning))
        .otherwise(F.lit(prefixes.normal))
    )
    return F.concat_ws(ALERT_SEPARATOR, prefix, _col(machine_id))


def level_icon(level: Column | str = "anomaly_level") -> Column:
    lv = _col(level)
    expr = None
    for name, icon in STATUS_ICONS.items():
        expr = (F.when(lv == name, F.lit(icon)) if expr is None else expr.when(lv == name, F.lit(icon)))
    return expr.otherwise(F.lit(UNKNOWN_ICON))


def status_text(
    counter: Column | str = "seq",
    machine_id: Column | str = "machine_id",
    rpm: Column | str = "rpm",
    temperature: Column | str = "bearing_temperature",
    level: Column | str = "anomaly_level",
) -> Column:
    """'<icon> [<counter:05d>] <machine> | RPM: <rpm:4d> | Bearing: <temp:3d>°C | Status: <level>'.

    NULL arguments print as the text ``null``.
    """
    return F.format_string(
        "%s [%05d] %s | RPM: %4d | Bearing: %3d°C | Status: %s",
        level_icon(level),
        _col(counter),
        _col(machine_id),
        _col(rpm),
        _col(temperature),
        _col(level),
    )
