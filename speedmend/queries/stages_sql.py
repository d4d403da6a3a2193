"""DuckDB reference SQL for the queries in `stages`."""

from speedmend.queries.shared_sql import adaptive_windows_sql, with_stages

VARIABLE_SLOTS = """
SELECT tilegroup, segmentid AS segid, binid % 96 AS epoch, stddev_samp(mph) AS sd_mph, count(mph)::INT AS day_count
FROM weekly_profiles WHERE binid BETWEEN 96 AND 575
GROUP BY ALL HAVING round(sd_mph, 9) > 10
"""

SPIKY_SEGMENTS = """
SELECT tilegroup, segmentid AS segid, thresh, max(mph / thresh) AS max_thresh,
    first(binid ORDER BY mph / thresh DESC, binid) AS peak_bin, count(*)::INT AS spike_bins
FROM (
    SELECT *, quantile_cont(mph::DOUBLE, 0.85) OVER (PARTITION BY tilegroup, segmentid) AS thresh
    FROM weekly_profiles
)
WHERE round(mph / nullif(thresh, 0), 9) > 1.25
GROUP BY ALL
"""

CANDIDATE_SEGMENTS = with_stages("""
SELECT tilegroup, segid, by_variability, by_ratio, pg_id IS NOT NULL AS linked,
    frc, time_zone_info, country_code, holiday_region_id
FROM scores LEFT JOIN places USING (segid) WHERE suspect
""")

LOCALIZED_OBSERVATIONS = with_stages("""
SELECT tilegroup, segid, minute::BIGINT * 60 AS unix_seconds, v AS speed_mph, local_time, local_date,
    weekday, dws, epoch, binid, country_code
FROM localized
""")

OBSERVATIONS_OFF_HOLIDAYS = with_stages("""
SELECT tilegroup, segid, minute, kph, local_date FROM localized WHERE NOT (on_holiday AND year(local_date) = 2024)
""")

TRIMMED_OBSERVATIONS = with_stages("""
SELECT tilegroup, segid, minute, v AS speed_mph,
    quantile_cont(v, 0.85) OVER (PARTITION BY tilegroup, segid) AS thresh
FROM observations WHERE segid IS NOT NULL
QUALIFY round(v / nullif(thresh, 0), 9) <= 1.25
""")

ADAPTIVE_MOVING_AVERAGE = with_stages(f"""
WITH sums AS (
    SELECT tilegroup, segid, binid, count(*) AS cnts, sum(1 / (v + 0.1)) AS speed
    FROM localized WHERE kph IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (speed) FROM ({adaptive_windows_sql("sums")})
""")

FLAGGED_BINS = with_stages("""
SELECT tilegroup, segid, binid, cnts, profile_speed, ratio, stdev, stdev_smooth, rule, flags FROM corrections
""")

PEER_AVERAGES = with_stages("""
SELECT tilegroup, dws, epoch, count(*) AS bins, count(DISTINCT segid) AS segments, avg(speed_sm) AS speed_epc
FROM aligned GROUP BY ALL
""")

REPLACEMENT_VALUES = with_stages("""
SELECT tilegroup, segid, binid, flags, profile_speed, rule_1, rule_2, rule_3, speed_sm, speed_epc,
    chosen AS replacement
FROM corrections WHERE flags IN (1, 2, 3)
""")

BLENDED_BINS = with_stages("""
SELECT tilegroup, segid, country_code, binid, epoch, stdev, stdev_smooth, weekday, dws, speed, profile_speed,
    cnts, speed_smooth, merged_speed, flags
FROM corrections
""")
