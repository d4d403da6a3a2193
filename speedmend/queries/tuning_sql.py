"""DuckDB reference SQL for the queries in `tuning` that have exact expected results."""

from speedmend.queries.shared_sql import adaptive_windows_sql, with_stages

SCREEN_SWEEP = with_stages("""
WITH tried AS (
    SELECT sd_limit, ratio_pct, n,
        coalesce(round(max_sd, 9) > sd_limit, false) AS varies,
        coalesce(round(max_ratio, 9) > ratio_pct / 100, false) AS spiky
    FROM (
        SELECT *, unnest([115, 125, 135, 150, 200]) AS ratio_pct
        FROM (SELECT *, unnest([6, 8, 10, 12, 15]) AS sd_limit FROM (FROM scores UNION ALL BY NAME SELECT 0 AS bins))
    )
    LEFT JOIN (SELECT tilegroup, segid, count(*) AS n FROM observations GROUP BY ALL) USING (tilegroup, segid)
)
SELECT sd_limit, ratio_pct,
    count(*) FILTER (varies AND NOT spiky) AS variable_only, count(*) FILTER (spiky AND NOT varies) AS spiky_only,
    count(*) FILTER (varies AND spiky) AS both_screens, count(*) FILTER (varies OR spiky) AS candidates,
    coalesce(sum(n) FILTER (varies OR spiky), 0)::BIGINT AS observations
FROM tried GROUP BY ALL
""")

TRIM_SWEEP = with_stages("""
WITH tried AS (
    SELECT *, unnest([110, 125, 150, 175, 200]) AS ratio_pct
    FROM (
        SELECT *, quantile_cont(v, 0.85) OVER (PARTITION BY tilegroup, segid) AS p85
        FROM observations WHERE segid IS NOT NULL AND kph > 0
    )
)
SELECT (floor(p85 / 10) * 10)::INT AS speed_band, ratio_pct, count(DISTINCT (tilegroup, segid)) AS segments,
    count(*) AS observations, count(*) FILTER (stays) AS kept,
    count(*) FILTER (stays) / sum(1 / (v + 0.1)) FILTER (stays) AS harmonic_mph
FROM (SELECT *, round(v / p85, 9) <= ratio_pct / 100 AS stays FROM tried)
GROUP BY ALL
""")

STABLE_TRIMS = with_stages("""
WITH RECURSIVE start AS (
    SELECT tilegroup, segid, list(kph) AS speeds, quantile_cont(kph::DOUBLE, 0.85) AS p85
    FROM observations WHERE segid IS NOT NULL AND kph > 0 GROUP BY ALL
),
trims AS (
    SELECT *, 0 AS rounds FROM start
    UNION ALL
    SELECT tilegroup, segid, slower, list_aggregate(slower::DOUBLE[], 'quantile_cont', 0.85), rounds + 1
    FROM (SELECT *, list_filter(speeds, lambda kph: round(kph / p85, 9) <= 1.25) AS slower FROM trims)
    WHERE len(slower) < len(speeds)
)
SELECT tilegroup, segid, max(len(speeds)) AS observations, min(len(speeds)) AS kept, max(rounds) AS rounds,
    arg_min(p85, rounds) AS first_p85, arg_max(p85, rounds) AS final_p85, min(list_max(speeds)) AS max_kph
FROM trims GROUP BY ALL
""")

_WINDOW_SCORES = " UNION ALL ".join(f"""
    SELECT {min_points} AS min_points, {max_radius} AS max_radius, count(*) AS bins, count(speed_sm) AS predicted,
        avg(radius) FILTER (speed_sm IS NOT NULL) AS mean_radius,
        sum(cnts * abs(speed_sm - cnts / speed)) / sum(cnts) FILTER (speed_sm IS NOT NULL) AS mae
    FROM ({adaptive_windows_sql("summaries", min_points, max_radius, first_radius=1)}) WHERE speed > 0
    """ for min_points in (12, 24, 48) for max_radius in (8, 44))

WINDOW_SWEEP = with_stages(_WINDOW_SCORES)

LATEST_REVIEWS = """
SELECT tilegroup, segmentid AS segid, binid, is_faulty, reviewed_at FROM bin_reviews WHERE is_faulty IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tilegroup, segmentid, binid ORDER BY reviewed_at DESC, review_id DESC) = 1
"""

RULE_SWEEP = with_stages(f"""
WITH reviewed AS (
    SELECT is_faulty, stdev_smooth, cnts, ratio
    FROM ({LATEST_REVIEWS}) SEMI JOIN profiles USING (tilegroup, segid, binid)
    LEFT JOIN corrections USING (tilegroup, segid, binid)
    UNION ALL BY NAME SELECT NULL AS is_faulty
),
tried AS (
    SELECT *, coalesce(
        (stdev_smooth > 2 * sd_limit AND cnts < 36) OR (stdev_smooth > sd_limit AND cnts < 24)
        OR round(ratio, 9) > ratio_pct / 100, false) AS hit
    FROM (
        SELECT *, unnest([115, 125, 150]) AS ratio_pct
        FROM (SELECT *, unnest([6, 8, 10, 12, 15]) AS sd_limit FROM reviewed)
    )
)
SELECT sd_limit, ratio_pct,
    count(*) FILTER (hit AND is_faulty) AS true_pos, count(*) FILTER (hit AND NOT is_faulty) AS false_pos,
    count(*) FILTER (NOT hit AND is_faulty) AS false_neg, count(*) FILTER (NOT hit AND NOT is_faulty) AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS rule_precision,
    true_pos / nullif(true_pos + false_neg, 0) AS rule_recall
FROM tried GROUP BY sd_limit, ratio_pct
""")

ROAD_CLASS_CORRECTIONS = with_stages("""
SELECT tilegroup, segid, binid, frc, flags, profile_speed, merged_speed,
    avg(IF(flags = 3, class_peer, chosen))
        OVER (PARTITION BY tilegroup, segid ORDER BY binid ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS class_speed
FROM (
    SELECT *, avg(speed_sm) OVER (PARTITION BY tilegroup, dws, epoch, frc) AS class_peer
    FROM corrections JOIN segments USING (segid)
)
QUALIFY flags > 0
""")

CORRECTIONS_OF_ALL_BINS = with_stages(
    "SELECT tilegroup, segid, binid, cnts, flags, profile_speed, merged_speed FROM corrections WHERE flags > 0",
    assess_unobserved=True,
)

_TEST_START_MINUTE = "epoch(TIMESTAMP '2024-03-03 00:00') / 60"

BACKTEST_ERRORS = f"""
SELECT flags, count(DISTINCT (tilegroup, segid, binid)) AS bins, count(*) AS observations,
    avg(abs(v - stored_mph)) AS mae_before, avg(abs(v - mph)) AS mae_after,
    count(*) FILTER (abs(v - mph) < abs(v - stored_mph)) AS improved
FROM ({with_stages("FROM final_profiles", observed=f"minute < {_TEST_START_MINUTE}")})
JOIN ({with_stages("FROM localized", observed=f"minute >= {_TEST_START_MINUTE}")}) USING (tilegroup, segid, binid)
WHERE kph > 0 AND NOT on_holiday AND stored_mph IS NOT NULL
GROUP BY flags
"""
