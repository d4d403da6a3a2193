"""Remove speed spikes using only the profile, so segments without observations can also be corrected."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedmend.functions import week
from speedmend.functions.rows import prevent_inlining
from speedmend.functions.speeds import REFERENCE_QUANTILE, ratio_exceeds
from speedmend.keys import SEGMENT
from speedmend.settings import DEFAULTS, Settings


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _p85(ordered: Column) -> Column:
    position = REFERENCE_QUANTILE * (F.size(ordered) - 1)
    lower = ordered[F.floor(position)]
    upper = ordered[F.ceil(position)]
    return lower + position % 1 * (upper - lower)


def _despike_segment(raw_speeds: Column, settings: Settings, max_rounds: int) -> Column:
    """Return a struct of the final `speeds`, `replaced` indices, `rounds` run and `settled` convergence flag."""
    ratio = settings.rules.spike_ratio
    radius = settings.blend_rows

    def build_state(speeds: Column, replaced: Column, rounds: Column) -> Column:
        def build_struct(p85: Column) -> Column:
            converged = ~ratio_exceeds(F.array_max(speeds), p85, ratio)
            fields = {
                "speeds": speeds,
                "p85": p85,
                "replaced": replaced,
                "rounds": rounds,
                "settled": converged,
            }
            return F.struct(*[field.alias(name) for name, field in fields.items()])

        return _let(_let(F.sort_array(speeds), _p85), build_struct)

    def replace_spikes(state: Column, _: Column) -> Column:
        def is_spike(speed: Column) -> Column:
            return ratio_exceeds(speed, state.p85, ratio)

        def smooth(speed: Column, index: Column) -> Column:
            start = F.greatest(index - radius, F.lit(0))
            window = F.slice(state.speeds, start + 1, index + radius + 1 - start)
            mean = F.aggregate(window, F.lit(0.0), lambda acc, x: acc + x) / F.size(
                window
            )
            return F.when(is_spike(speed), mean).otherwise(speed)

        indices = F.array_compact(
            F.transform(
                state.speeds, lambda speed, index: F.when(is_spike(speed), index)
            )
        )
        replaced = F.concat(state.replaced, indices)
        next_state = _let(
            F.transform(state.speeds, smooth),
            lambda x: build_state(x, replaced, state.rounds + 1),
        )
        return F.when(state.settled, state).otherwise(next_state)

    initial = _let(
        raw_speeds.cast("array<double>"),
        lambda x: build_state(x, F.array().cast("array<int>"), F.lit(0)),
    )
    return F.aggregate(F.array_repeat(F.lit(0), max_rounds), initial, replace_spikes)


def despike(
    profiles: DataFrame, settings: Settings = DEFAULTS, max_rounds: int = 20
) -> DataFrame:
    """Iteratively replace spikes with a moving average and return the replaced bins.

    The reference speed is recomputed each round, until no spikes remain or `max_rounds` is reached. Iteration runs
    on the positive weekly speeds in one row per segment, so a task processes at most 672 values at a time.
    """
    return (
        profiles.where(week.in_bins(week.WEEK) & (F.col("mph") > 0))
        .groupBy(SEGMENT)
        .agg(F.sort_array(F.collect_list(F.struct("binid", "mph"))).alias("bins"))
        .withColumn(
            "flat",
            prevent_inlining(_despike_segment(F.col("bins.mph"), settings, max_rounds)),
        )
        .withColumn("place", F.explode(F.array_distinct("flat.replaced")))
        .selectExpr(
            *SEGMENT,
            "bins[place].binid AS binid",
            "bins[place].mph AS mph",
            "flat.speeds[place] AS final_mph",
            "size(flat.replaced) - size(array_remove(flat.replaced, place)) AS times_replaced",
            "flat.rounds",
            "flat.settled",
        )
    )
