"""A simple DuckDB reference implementation of the correction pipeline, shared by the other `*_sql` modules."""

from string import Template

_OBSERVATIONS = """
profiles AS (SELECT * RENAME (segmentid AS segid) FROM weekly_profiles),
observations AS (
    SELECT * RENAME (segmentid AS segid), kph * 0.621371::DOUBLE AS v FROM speed_observations WHERE $observed
),
segments AS (SELECT DISTINCT * RENAME (roadsegmentid AS segid) FROM road_segments),
zones AS (
    -- DuckDB knows more three-letter names than these, which are the ones that IANA lists.
    SELECT name FROM pg_timezone_names()
    WHERE (length(name) != 3 AND name NOT LIKE 'SystemV/%')
        OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET')
),
places AS (
    SELECT segid, frc, pg_id, country_code, holiday_region_id, time_zone_info, zones.name AS zone
    FROM segments
    LEFT JOIN process_groups ON pg_id = process_group_id
    LEFT JOIN zones ON zones.name = time_zone_info
),
calendar AS (
    SELECT DISTINCT holidayregionid AS holiday_region_id, try_cast(left(holidaydate, 10) AS DATE) AS local_date
    FROM holidays
    WHERE holidaytypeid IS NOT NULL AND holidayregionid IS NOT NULL AND local_date IS NOT NULL
        AND regexp_matches(holidaydate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND $holidays
),
timed AS (
    SELECT *,
        timezone(zone, to_timestamp(minute::BIGINT * 60)) AS local_time,
        local_time::DATE AS local_date,
        isodow(local_time)::VARCHAR AS weekday,
        IF(isodow(local_time) >= 6, 'weekend', 'weekday') AS dws,
        (hour(local_time) * 4 + minute(local_time) // 15)::INT AS epoch,
        (dayofweek(local_time) * 96 + epoch)::INT AS binid,
        quantile_cont(kph::DOUBLE, 0.85) OVER (PARTITION BY tilegroup, segid) AS p85
    FROM observations LEFT JOIN places USING (segid)
),
judged AS (
    SELECT timed.*,
        calendar.local_date IS NOT NULL AS on_holiday,
        coalesce(round(kph / nullif(p85, 0), 9) <= $trim_ratio, false) AS passes_trim
    FROM timed LEFT JOIN calendar USING (holiday_region_id, local_date)
),
localized AS (SELECT * FROM judged WHERE local_time IS NOT NULL)
"""


def screening_scores_sql(profiles: str) -> str:
    """Build a query that computes screening scores for each segment in a profile table."""
    return f"""
    SELECT *,
        coalesce(round(max_sd, 9) > 10, false) AS by_variability,
        coalesce(round(max_ratio, 9) > 1.25, false) AS by_ratio,
        by_variability OR by_ratio AS suspect
    FROM (
        SELECT tilegroup, segid, count(*)::INT AS bins, max(sd) AS max_sd, max(mph / nullif(p85, 0)) AS max_ratio
        FROM (
            SELECT *,
                quantile_cont(mph::DOUBLE, 0.85) OVER (PARTITION BY tilegroup, segid) AS p85,
                stddev_samp(mph) FILTER (binid BETWEEN 96 AND 575)
                    OVER (PARTITION BY tilegroup, segid, binid % 96) AS sd
            FROM {profiles}
        )
        GROUP BY ALL
    )
    """


def adaptive_windows_sql(
    sums_table: str, min_points: int = 24, max_radius: int = 44, first_radius: int = 0
) -> str:
    """Build a query that finds each bin's adaptive window in a harmonic sums table by trying every radius."""
    return f"""
    WITH rings AS (
        SELECT own.tilegroup, own.segid, own.binid, abs(other.binid - own.binid) AS distance,
            sum(other.cnts) AS cnts, sum(other.speed) AS speed
        FROM {sums_table} own JOIN {sums_table} other
            ON own.tilegroup = other.tilegroup AND own.segid = other.segid
            AND other.binid BETWEEN own.binid - {max_radius} AND own.binid + {max_radius}
        WHERE other.speed > 0 AND distance >= {first_radius}
        GROUP BY ALL
    ),
    discs AS (
        SELECT tilegroup, segid, binid, distance, sum(cnts) OVER inside AS n, sum(speed) OVER inside AS paces
        FROM rings
        WINDOW inside AS (PARTITION BY tilegroup, segid, binid ORDER BY distance)
        QUALIFY n - cnts < {min_points}
    ),
    widest AS (
        SELECT tilegroup, segid, binid, max(distance) AS distance, max(n) AS n, max(paces) AS paces
        FROM discs GROUP BY ALL
    )
    SELECT own.*, IF(n >= {min_points}, distance, {max_radius})::INT AS radius,
        coalesce(n, 0)::BIGINT AS window_cnts, n / paces AS speed_sm
    FROM {sums_table} own LEFT JOIN widest USING (tilegroup, segid, binid)
    """


_CORRECTION = f"""
scores AS ({screening_scores_sql("profiles")}),
candidates AS (SELECT tilegroup, segid FROM scores WHERE suspect),
targets AS (
    SELECT tilegroup, segid, binid, mph AS speedmph, points, stddev AS stdev, weekcount,
        quantile_cont(mph::DOUBLE, 0.85) OVER (PARTITION BY tilegroup, segid) AS limz
    FROM profiles JOIN candidates USING (tilegroup, segid)
    WHERE binid < 672
),
summaries AS (
    SELECT tilegroup, segid, country_code, weekday, dws, epoch, binid,
        sum(1 / (v + 0.1)) AS speed, count(*) AS cnts
    FROM localized JOIN candidates USING (tilegroup, segid)
    WHERE passes_trim AND NOT on_holiday
    GROUP BY ALL
),
assessable AS (
    FROM summaries
    UNION ALL BY NAME
    SELECT tilegroup, segid, binid, IF(binid BETWEEN 96 AND 575, 'weekday', 'weekend') AS dws, binid % 96 AS epoch,
        0 AS cnts
    FROM targets ANTI JOIN summaries USING (tilegroup, segid, binid)
    WHERE binid >= 0 AND $assess_unobserved
),
smoothed AS ({adaptive_windows_sql("assessable")}),
aligned AS (
    SELECT smoothed.*, speedmph AS profile_speed, stdev, speedmph / nullif(limz, 0) AS ratio,
        max(stdev) OVER (PARTITION BY tilegroup, segid ORDER BY binid ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
            AS stdev_smooth,
        avg(speed_sm) FILTER (cnts > 0) OVER (PARTITION BY tilegroup, dws, epoch) AS speed_epc
    FROM smoothed JOIN targets USING (tilegroup, segid, binid)
),
ruled AS (
    SELECT *,
        coalesce(round(ratio, 9) > 1.25, false) AS rule_1,
        coalesce(stdev_smooth > 10 AND cnts < 24, false) AS rule_2,
        coalesce(stdev_smooth > 20 AND cnts < 36, false) AS rule_3,
        CASE WHEN rule_3 THEN 3 WHEN rule_2 THEN 2 WHEN rule_1 THEN 1 ELSE 0 END AS rule,
        CASE rule WHEN 3 THEN speed_epc WHEN 0 THEN profile_speed ELSE speed_sm END AS chosen
    FROM aligned
),
corrections AS (
    SELECT * REPLACE (speed / cnts AS speed),
        avg(chosen) OVER near AS speed_smooth,
        IF(max(rule) OVER near > 0, avg(chosen) OVER near, profile_speed) AS merged_speed,
        IF(rule = 0 AND max(rule) OVER near > 0, 4, rule) AS flags
    FROM ruled
    WINDOW near AS (PARTITION BY tilegroup, segid ORDER BY binid ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
),
final_profiles AS (
    SELECT tilegroup, segid, binid, profiles.mph AS stored_mph,
        coalesce(round(round(merged_speed, 9))::INT, profiles.mph) AS mph,
        points, stddev, weekcount, coalesce(flags, 0) AS flags
    FROM profiles LEFT JOIN corrections USING (tilegroup, segid, binid)
)
"""


def with_stages(
    query: str,
    observed: str = "true",
    assess_unobserved: bool = False,
    holidays: str = "true",
    trim_ratio: str = "1.25",
) -> str:
    """Prepend the pipeline CTEs to `query`, filtering the inputs by the `observed` and `holidays` predicates."""
    template = Template(f"WITH {_OBSERVATIONS}, {_CORRECTION}")
    ctes = template.substitute(
        observed=observed,
        assess_unobserved=assess_unobserved,
        holidays=holidays,
        trim_ratio=trim_ratio,
    )
    return f"{ctes} SELECT * FROM ({query})"
