"""Parameters of the grading rules, alert texts, bounds and the load model.

The defaults are the fleet's standard limits, alert texts and bounds; every
operator takes them as parameters, so a site with other limits passes its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class GradingRules:
    """Inclusive lower limits of the two abnormal levels; there is no upper end."""

    rpm_warning: int = 3000
    rpm_critical: int = 3500
    temp_warning: int = 85
    temp_critical: int = 90


@dataclass(frozen=True)
class AlertPrefixes:
    """Alert text prefixes per level; any level but the first two takes ``normal``.

    The dotted capitals in the critical text are U+0130 and the warning icon is
    U+26A0 U+FE0F.
    """

    critical: str = "🚨 KRİTİK UYARI"
    warning: str = "⚠️ UYARI: Bakım Yaklaşıyor"
    normal: str = "✅ NORMAL"


# Level icons of the operator status line, and the icon for any other level.
STATUS_ICONS = {"NORMAL": "✅", "WARNING": "⚠️", "CRITICAL": "🚨"}
UNKNOWN_ICON = "❓"

# Separator between the alert prefix and the machine id.
ALERT_SEPARATOR = " | "

LEVELS = ("NORMAL", "WARNING", "CRITICAL")
ALERT_LEVELS = ("WARNING", "CRITICAL")


@dataclass(frozen=True)
class Bounds:
    """Inclusive physical bounds of the two metrics."""

    rpm: tuple[int, int] = (0, 5000)
    bearing_temperature: tuple[int, int] = (55, 120)

    def as_dict(self) -> dict[str, tuple[int, int]]:
        return {"rpm": self.rpm, "bearing_temperature": self.bearing_temperature}


@dataclass(frozen=True)
class LoadModel:
    """Fleet load model: temperature rises 10 degrees per 3000 rpm.

    ``rpm_sigma`` and ``temp_sigma`` are the spreads used to standardise a
    reading's distance from its machine's baselines.
    """

    degrees_per_step: float = 10.0
    rpm_step: float = 3000.0
    rpm_sigma: float = 150.0
    temp_sigma: float = 3.0


@dataclass(frozen=True)
class LogContract:
    """Constraints of the maintenance-log table."""

    machine_id_max: int = 50
    level_max: int = 20
    default_level: str = "NORMAL"
    required: tuple[str, ...] = field(
        default=("machine_id", "rpm", "bearing_temperature", "timestamp")
    )


# Wire format of event times: naive, whole seconds, read as UTC.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

DEFAULT_RULES = GradingRules()
DEFAULT_PREFIXES = AlertPrefixes()
DEFAULT_BOUNDS = Bounds()
DEFAULT_LOAD_MODEL = LoadModel()
DEFAULT_CONTRACT = LogContract()

# The four fields of a reading; two readings are the same when all four are equal.
READING_FIELDS = ("machine_id", "rpm", "bearing_temperature", "timestamp")
