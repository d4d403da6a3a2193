"""Reports on step 2 flags: where, when and why the rules fired."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedmend.functions import week
from speedmend.functions.speeds import DECIMALS
from speedmend.keys import BIN, SEGMENT
from speedmend.operators.blending import pre_blend_speed
from speedmend.operators.rules import FLAGS, NEIGHBOUR, SOUND, rule_conditions
from speedmend.settings import DEFAULTS, FlaggingRules


def _flag_counts(flags: range) -> list[Column]:
    return [F.count_if(F.col("flags") == flag).alias(f"flag_{flag}") for flag in flags]


def explain_replacements(
    bins_with_peers: DataFrame, rules: FlaggingRules = DEFAULTS.rules
) -> DataFrame:
    """Return each rule-flagged bin with all matching rules, both candidate replacements and the selected one."""
    return bins_with_peers.where(F.col("rule") != SOUND).select(
        *BIN,
        F.col("rule").alias("flags"),
        "profile_speed",
        *[
            condition.alias(f"rule_{flag}")
            for flag, condition in rule_conditions(rules).items()
        ],
        "speed_sm",
        "speed_epc",
        pre_blend_speed().alias("replacement"),
    )


def rates_by_road_class(corrections: DataFrame) -> DataFrame:
    """Roll up flag counts and mean speed change by country and road class (`level` 0), country (1) and overall (2)."""
    flag_cols = [f"flag_{flag}" for flag in FLAGS[1:]]
    abs_change = F.expr(
        f"IF(flags > 0, round(abs(merged_speed - profile_speed), {DECIMALS}), NULL)"
    )
    segment_stats = corrections.groupBy(*SEGMENT, "country_code", "frc").agg(
        F.count("*").alias("bins"),
        *_flag_counts(FLAGS[1:]),
        F.sum(abs_change).alias("change"),
        F.count(abs_change).alias("changes"),
    )
    totals = segment_stats.rollup("country_code", "frc").agg(
        F.bit_count(F.grouping_id()).alias("level"),
        F.count("*").alias("segments"),
        *[F.sum(col_name).alias(col_name) for col_name in ["bins", *flag_cols]],
        F.try_divide(F.sum("change"), F.sum("changes")).alias("mean_change"),
    )
    share_expr = f"({' + '.join(flag_cols)}) / bins AS flagged_share"
    return totals.selectExpr(
        "level",
        "country_code",
        "frc",
        "segments",
        "bins",
        *flag_cols,
        share_expr,
        "mean_change",
    )


def flag_rates_by_week_bin(targets: DataFrame, flagged: DataFrame) -> DataFrame:
    """Compute candidate, unassessed and per-flag counts and the flagged share for each of the 672 week bins."""
    all_bins = targets.sparkSession.range(week.WEEK_BINS, numPartitions=1).selectExpr(
        "int(id) AS binid"
    )
    candidates = targets.where(week.in_bins(week.WEEK)).selectExpr(
        "binid", "true AS is_target"
    )
    assessed_count = F.count("flags")
    return (
        all_bins.unionByName(candidates, allowMissingColumns=True)
        .unionByName(flagged.select("binid", "flags"), allowMissingColumns=True)
        .groupBy("binid")
        .agg(
            week.iso_weekday().alias("weekday"),
            week.slot().alias("epoch"),
            F.count("is_target").alias("candidate_bins"),
            (F.count("is_target") - assessed_count).alias("unassessed"),
            *_flag_counts(FLAGS),
            F.try_divide(F.count_if(F.col("flags") != SOUND), assessed_count).alias(
                "flagged_share"
            ),
        )
    )


def find_repair_episodes(corrections: DataFrame) -> DataFrame:
    """Return one row per run of flagged bins in a segment. Runs are separated by unflagged bins."""
    flags = F.col("flags")
    rule = F.when(flags != NEIGHBOUR, flags)
    episode_id = F.count_if(flags == SOUND).over(
        Window.partitionBy(SEGMENT).orderBy("binid")
    )
    return (
        corrections.withColumn("episode", episode_id)
        .where(flags != SOUND)
        .groupBy(*SEGMENT, "episode")
        .agg(
            F.min("binid").alias("first_bin"),
            F.max("binid").alias("last_bin"),
            F.count("*").cast("int").alias("bins"),
            F.count(rule).cast("int").alias("rule_bins"),
            F.max(rule).alias("top_rule"),
            F.avg("profile_speed").alias("mean_before"),
            F.avg("merged_speed").alias("mean_after"),
        )
        .drop("episode")
    )


def stratified_sample(
    corrections: DataFrame, sample_size: int = 100, seed: int = 1
) -> DataFrame:
    """Sample up to `sample_size` bins per country and flag, and include each stratum's row count.

    Bins are ordered by a hash of their key, so the sample is independent of row order and partitioning.
    Spark applies the limit within each task first, so a large stratum is never shuffled in full.
    """
    stratum_cols = ["country_code", "flags"]
    sample_rank = F.row_number().over(
        Window.partitionBy(stratum_cols).orderBy(F.xxhash64(F.lit(seed), *BIN), *BIN)
    )
    sampled = corrections.withColumn("draw_no", sample_rank).where(
        F.col("draw_no") <= sample_size
    )
    # A struct key makes the join null-safe, so strata with a null country code still match.
    join_key = F.struct(*stratum_cols)
    stratum_sizes = corrections.groupBy(stratum_cols).agg(
        join_key.alias("stratum"), F.count("*").alias("stratum_rows")
    )
    return (
        sampled.withColumn("stratum", join_key)
        .join(stratum_sizes.select("stratum", "stratum_rows"), "stratum")
        .select(
            *stratum_cols,
            "draw_no",
            "stratum_rows",
            *BIN,
            "profile_speed",
            "merged_speed",
        )
    )
