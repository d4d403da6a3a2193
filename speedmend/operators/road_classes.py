"""Per-road-class setting overrides, applied as expressions on the `road_class` column."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from speedmend.settings import Settings

_UNKNOWN = "unknown"


def road_class_key() -> Column:
    """Return `frc` as a non-null join key, mapping unclassified roads to a separate "unknown" class."""
    return F.coalesce(F.col("frc").cast("string"), F.lit(_UNKNOWN))


def by_road_class(
    settings: Settings, build_expr: Callable[[Settings], Column]
) -> Column:
    """Build an expression using each row's class settings. `road_class` is only required if overrides exist."""
    expr = build_expr(settings)
    for frc, class_settings in settings.road_classes:
        matches_class = F.col("road_class") == (_UNKNOWN if frc is None else str(frc))
        expr = F.when(matches_class, build_expr(class_settings)).otherwise(expr)
    return expr
