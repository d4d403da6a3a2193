"""Correction thresholds, grouped by pipeline stage. Speeds are in mph."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any


@dataclass(frozen=True)
class ScreeningThresholds:
    """Thresholds for marking a segment's profile as suspect. Exceeding either one is sufficient.

    `sd_limit` applies to the standard deviation of a time slot across Monday to Friday. `ratio_limit`
    applies to each speed divided by the segment's reference speed. A time slot with a speed on only one
    workday has no standard deviation; set `lone_speed_is_variable` to treat it as suspect anyway.
    """

    sd_limit: float = 10.0
    ratio_limit: float = 1.25
    lone_speed_is_variable: bool = False


@dataclass(frozen=True)
class SmoothingWindow:
    """Adaptive window that expands around a bin until it has `min_points` observations, up to `max_radius` bins."""

    min_points: int = 24
    max_radius: int = 44

    def __post_init__(self) -> None:
        if self.min_points < 1 or self.max_radius < 0:
            raise ValueError(
                "min_points must be positive and max_radius must not be negative"
            )


@dataclass(frozen=True)
class FlaggingRules:
    """Thresholds for flagging individual bins of a suspect profile for replacement.

    Rule 1 flags a speed above `spike_ratio` times the reference speed. Rules 2 (noisy) and 3 (very noisy)
    flag a standard deviation above their `*_sd` threshold when the observation count is below `*_points`.
    """

    spike_ratio: float = 1.25
    noisy_sd: float = 10.0
    noisy_points: int = 24
    very_noisy_sd: float = 20.0
    very_noisy_points: int = 36


@dataclass(frozen=True)
class Settings:
    """All parameters that affect the result of a correction.

    `trim_ratio` drops observations above that multiple of their segment's observed reference speed.
    `holiday_years` filters the holiday calendar; None includes all years. Each bin uses the maximum standard
    deviation within `noise_rows` rows, and replacements are blended over `blend_rows` rows on each side.
    Bins with no observations after filtering are skipped unless `assess_unobserved` is set.

    `slow_road_trims` holds (speed threshold, trim ratio) pairs. A segment uses the ratio of the lowest threshold
    above its observed reference speed, if any. `road_classes` holds (`frc`, settings) pairs, where `frc` may be None.
    These override all settings for that road class except `holiday_years` and `assess_unobserved`.
    """

    screen: ScreeningThresholds = ScreeningThresholds()
    trim_ratio: float = 1.25
    holiday_years: tuple[int, ...] | None = None
    window: SmoothingWindow = SmoothingWindow()
    rules: FlaggingRules = FlaggingRules()
    noise_rows: int = 1
    blend_rows: int = 3
    assess_unobserved: bool = False
    slow_road_trims: tuple[tuple[float, float], ...] = ()
    road_classes: tuple[tuple[int | None, "Settings"], ...] = ()

    def __post_init__(self) -> None:
        if self.noise_rows < 0 or self.blend_rows < 0:
            raise ValueError("noise_rows and blend_rows must not be negative")

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> "Settings":
        """Build settings from nested dictionaries, such as parsed JSON. Missing keys use their defaults."""
        sections = {
            "screen": ScreeningThresholds,
            "window": SmoothingWindow,
            "rules": FlaggingRules,
        }
        kwargs = {
            name: sections[name](**value) if name in sections else value
            for name, value in config.items()
        }
        if kwargs.get("holiday_years") is not None:
            kwargs["holiday_years"] = tuple(map(int, kwargs["holiday_years"]))
        kwargs["slow_road_trims"] = tuple(map(tuple, kwargs.get("slow_road_trims", ())))
        kwargs["road_classes"] = tuple(
            (frc, cls.from_dict(cfg)) for frc, cfg in kwargs.get("road_classes", ())
        )
        return cls(**kwargs)

    def variants(self) -> list["Settings"]:
        """Return these settings followed by the road class overrides."""
        return [self, *[override for _, override in self.road_classes]]


DEFAULTS = Settings()

# Tilegroups in the published map. The range changes between map releases.
MAP_TILEGROUPS = range(1, 154 + 1)
