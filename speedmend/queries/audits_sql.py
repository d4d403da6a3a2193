"""DuckDB SQL reference implementations of the exact (non-approximate) queries in `audits`."""

from speedmend.queries.loading_sql import parsed_lines_sql
from speedmend.queries.shared_sql import with_stages

LINE_LAYOUT_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source, file_name, field_count, {expected_fields} AS expected_fields, count(*) AS line_count,
        count(*) FILTER (NOT well_formed) AS malformed, min(line_id) FILTER (NOT well_formed) AS first_bad_line
    FROM ({parsed_lines_sql(table)}) GROUP BY ALL
    """
    for table, expected_fields in {
        "segment_lines": 9,
        "process_group_lines": 9,
        "holiday_lines": 3,
    }.items()
)

PROFILE_HEALTH = with_stages("""
WITH known AS (
    SELECT tilegroup, segid, binid FROM profiles WHERE binid BETWEEN 0 AND 671 AND mph IS NOT NULL
    UNION SELECT tilegroup, segid, 672 FROM profiles
),
gaps AS (
    SELECT tilegroup, segid, max(gap) AS longest_gap
    FROM (SELECT *, binid - lag(binid, 1, -1) OVER (PARTITION BY tilegroup, segid ORDER BY binid) - 1 AS gap FROM known)
    GROUP BY ALL
),
counts AS (
    SELECT tilegroup, segid,
        count(*) FILTER (in_week)::INT AS week_bins,
        count(*) FILTER (NOT in_week)::INT AS extra_bins,
        count(*) FILTER (in_week AND mph IS NULL)::INT AS null_speeds,
        count(*) FILTER (in_week AND mph <= 0)::INT AS bad_speeds,
        count(*) FILTER (in_week AND (points < 0 OR weekcount < 0 OR weekcount > points))::INT AS bad_counts
    FROM (SELECT *, binid BETWEEN 0 AND 671 AS in_week FROM profiles)
    GROUP BY ALL
)
SELECT *, longest_gap + bad_speeds + bad_counts = 0 AS sound FROM counts JOIN gaps USING (tilegroup, segid)
""")

SEGMENT_LINKS = with_stages("""
SELECT tilegroup, segid, coalesce(profiled.n, 0) AS profile_rows, coalesce(observed.n, 0) AS observations,
    (count(*) OVER (PARTITION BY segid))::INT AS id_tilegroups,
    CASE WHEN profiled.n IS NULL THEN 'no_profile'
        WHEN segid NOT IN (SELECT segid FROM segments) THEN 'unlisted'
        WHEN pg_id IS NULL THEN 'no_group'
        WHEN zone IS NULL THEN 'no_zone'
        WHEN observed.n IS NULL THEN 'no_observations'
        ELSE 'ok' END AS status
FROM (SELECT tilegroup, segid, count(*) AS n FROM profiles GROUP BY ALL) profiled
FULL JOIN (SELECT tilegroup, segid, count(*) AS n FROM observations WHERE segid IS NOT NULL GROUP BY ALL) observed
    USING (tilegroup, segid)
LEFT JOIN places USING (segid)
""")

DELIVERY_HEALTH = """
SELECT tilegroup, delivery_date, count(*) AS observations,
    count(*) FILTER (NOT complete) AS incomplete,
    count(*) FILTER (delay > 1) AS late,
    count(*) FILTER (delay < 0) AS premature,
    count(*) FILTER (complete AND copy_no > 1) AS repeats,
    (delivery_date - lag(delivery_date) OVER (PARTITION BY tilegroup ORDER BY delivery_date) - 1)::INT
        AS silent_days
FROM (
    SELECT *, segmentid + minute + kph IS NOT NULL AS complete,
        delivery_date - epoch_ms(minute::BIGINT * 60000)::DATE AS delay,
        row_number() OVER (PARTITION BY tilegroup, segmentid, minute, kph ORDER BY delivery_date) AS copy_no
    FROM speed_observations
)
GROUP BY tilegroup, delivery_date
"""

HOLIDAY_COVERAGE = with_stages("""
SELECT pg_id, local_year, holiday_region_id, observations, coalesce(listed, 0)::INT AS listed_dates, on_holidays,
    listed_dates > 0 AS covered
FROM (
    SELECT pg_id, year(local_date)::INT AS local_year, holiday_region_id, count(*) AS observations,
        count(*) FILTER (on_holiday) AS on_holidays
    FROM localized GROUP BY ALL
)
LEFT JOIN (SELECT holiday_region_id, year(local_date) AS local_year, count(*) AS listed FROM calendar GROUP BY ALL)
    USING (holiday_region_id, local_year)
""")

SPEEDS_OVER_LIMIT = with_stages("""
SELECT *, bins_over > bins / 2 AS mostly_over
FROM (
    SELECT tilegroup, segid, frc, speed_limit, count(*)::INT AS bins,
        count(*) FILTER (round(mph / speed_limit, 9) > 1.25)::INT AS bins_over,
        max(mph) AS max_mph, quantile_cont(mph::DOUBLE, 0.85) AS p85
    FROM profiles JOIN segments USING (segid)
    WHERE binid BETWEEN 0 AND 671 AND mph IS NOT NULL AND speed_limit > 0 AND isfinite(speed_limit)
    GROUP BY ALL
)
WHERE bins_over > 0
""")

TILEGROUP_FLOWS = """
SELECT before.tilegroup AS old_tilegroup, after.tilegroup AS new_tilegroup,
    CASE WHEN new_tilegroup IS NULL THEN 'retired' WHEN new_tilegroup = old_tilegroup THEN 'stayed' ELSE 'moved' END
        AS kind,
    count(DISTINCT segmentid) AS segments,
    segments / (SELECT count(DISTINCT segmentid) FROM previous_profiles WHERE tilegroup = before.tilegroup) AS share
FROM (SELECT DISTINCT tilegroup, segmentid FROM previous_profiles) before
LEFT JOIN (SELECT DISTINCT tilegroup, segmentid FROM weekly_profiles) after USING (segmentid)
GROUP BY before.tilegroup, after.tilegroup
"""

_USED_BINS = """
SELECT *, round(mph / quantile_cont(mph::DOUBLE, 0.85) OVER (PARTITION BY segmentid), 9) > 1.25 AS spike
FROM (
    FROM {} WHERE binid BETWEEN 0 AND 671 AND mph > 0
    QUALIFY tilegroup = min(tilegroup) OVER (PARTITION BY segmentid)
)
"""

PROFILE_DRIFT = f"""
SELECT segmentid AS segid, count(*)::INT AS shared_bins, avg(before.mph) AS old_mph, avg(after.mph) AS new_mph,
    avg(abs(after.mph - before.mph)) AS mean_change, max(abs(after.mph - before.mph)) AS max_change,
    count(*) FILTER (before.spike AND after.spike)::INT AS lasting_spikes,
    count(*) FILTER (NOT before.spike AND after.spike)::INT AS new_spikes,
    count(*) FILTER (before.spike AND NOT after.spike)::INT AS gone_spikes
FROM ({_USED_BINS.format("previous_profiles")}) before
JOIN ({_USED_BINS.format("weekly_profiles")}) after USING (segmentid, binid)
GROUP BY ALL
"""

HOLIDAY_EFFECT = with_stages("""
SELECT holiday_region_id, dws, hour(local_time)::INT AS local_hour, count(*) AS observations,
    count(DISTINCT local_date)::INT AS holiday_dates, avg(v) AS holiday_mph, avg(usual) AS usual_mph,
    avg(v) / avg(usual) AS speed_index
FROM localized
JOIN (SELECT tilegroup, segid, binid, avg(v) AS usual FROM localized WHERE kph > 0 AND NOT on_holiday GROUP BY ALL)
    USING (tilegroup, segid, binid)
WHERE kph > 0 AND on_holiday
GROUP BY ALL
""")

DAILY_SPEED_INDEX = with_stages("""
SELECT * EXCLUDE (listed), median(speed_index) OVER (PARTITION BY holiday_region_id) AS usual_index,
    round(speed_index / usual_index, 9) NOT BETWEEN 0.9 AND 1.1 AS unusual, listed
FROM (
    SELECT holiday_region_id, local_date, count(*) AS observations, sum(v) / sum(mph) AS speed_index,
        on_holiday AS listed
    FROM localized JOIN profiles USING (tilegroup, segid, binid)
    WHERE kph > 0 AND mph > 0 AND holiday_region_id IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 20
)
""")

PATH_OUTLIER_BINS = with_stages("""
SELECT tilegroup, segid, binid, projected_travel_path, (count(*) OVER stretch)::INT AS members, mph,
    median(mph / p85) OVER stretch * p85 AS expected_mph,
    CASE WHEN round(mph / expected_mph, 9) > 1.25 THEN 'high' WHEN round(expected_mph / mph, 9) > 1.25 THEN 'low' END
        AS direction
FROM (
    SELECT *, quantile_cont(mph::DOUBLE, 0.85) OVER (PARTITION BY tilegroup, segid) AS p85
    FROM profiles JOIN segments USING (segid)
    WHERE binid BETWEEN 0 AND 671 AND mph > 0 AND projected_travel_path IS NOT NULL
    QUALIFY tilegroup = min(tilegroup) OVER (PARTITION BY segid)
)
WINDOW stretch AS (PARTITION BY projected_travel_path, binid)
QUALIFY members >= 3 AND direction IS NOT NULL
""")
