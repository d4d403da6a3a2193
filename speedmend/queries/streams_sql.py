"""DuckDB reference SQL for the results of the queries in `streams` after all input has been processed."""

from speedmend.queries.shared_sql import with_stages

_ON_TIME_CONDITION = (
    "delivery_date - epoch_ms(minute::BIGINT * 60000)::DATE BETWEEN 0 AND 7"
)

RUNNING_BIN_SUMMARIES = with_stages("""
SELECT tilegroup, segid, binid, count(*) AS cnts, sum(1 / (v + 0.1)) AS speed, max(minute) AS last_minute
FROM localized WHERE kph IS NOT NULL AND NOT on_holiday
GROUP BY ALL
""")

SUSPECT_SCORES = with_stages(
    "SELECT tilegroup, segid, bins, max_sd, max_ratio FROM scores WHERE suspect"
)

DISTINCT_OBSERVATIONS = f"""
SELECT DISTINCT tilegroup, segmentid AS segid, minute, kph, epoch_ms(minute::BIGINT * 60000) AS observed_at
FROM speed_observations WHERE segmentid IS NOT NULL AND kph IS NOT NULL AND {_ON_TIME_CONDITION}
"""

DEVIATION_ALERTS = with_stages(f"""
WITH quarters AS (
    SELECT tilegroup, segid, zone, floor(minute / 15)::BIGINT * 900 AS start, count(*) AS cnts,
        count(*) / sum(1 / (v + 0.1)) AS observed_mph
    FROM localized WHERE kph > 0 AND {_ON_TIME_CONDITION}
    GROUP BY ALL
),
binned AS (
    SELECT *, timezone(zone, to_timestamp(start)) AS wall,
        (dayofweek(wall) * 96 + hour(wall) * 4 + minute(wall) // 15)::INT AS binid
    FROM quarters WHERE cnts >= 3
)
SELECT tilegroup, segid, epoch_ms(start * 1000) AS window_start, binid, cnts, observed_mph, mph AS profile_mph,
    CASE WHEN round(mph / observed_mph, 9) > 1.25 THEN 'slower'
        WHEN round(observed_mph / mph, 9) > 1.25 THEN 'faster' END AS direction
FROM binned JOIN profiles USING (tilegroup, segid, binid)
WHERE mph > 0 AND direction IS NOT NULL
""")

SLOWDOWN_EPISODES = with_stages(f"""
WITH slow AS (
    SELECT *, minute - lag(minute) OVER (PARTITION BY tilegroup, segid ORDER BY minute) > 10 AS after_gap
    FROM observations JOIN segments USING (segid)
    WHERE {_ON_TIME_CONDITION} AND avg_speed > 0 AND isfinite(avg_speed) AND kph >= 0 AND v < avg_speed / 2
)
SELECT tilegroup, segid, min(minute) AS start_minute, max(minute) AS end_minute, count(*) AS observations,
    min(kph) AS min_kph, avg(kph) AS mean_kph
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY tilegroup, segid ORDER BY minute) AS run FROM slow)
GROUP BY tilegroup, segid, run HAVING count(*) >= 3
""")
