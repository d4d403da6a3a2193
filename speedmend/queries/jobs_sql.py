"""DuckDB SQL reference implementations of the queries in `jobs`."""

from speedmend.queries.shared_sql import with_stages

CANDIDATE_PROFILES = with_stages("SELECT * FROM targets")

CANDIDATE_SUMMARIES = with_stages("""
SELECT * EXCLUDE (cnts), speed AS speed_sm, cnts::INT AS cnts, 0 AS flags FROM summaries
""")

CORRECTED_CANDIDATES = with_stages("""
SELECT tilegroup, segid, country_code, binid, epoch, stdev, stdev_smooth, weekday, dws, speed, profile_speed,
    cnts::INT AS cnts, speed_smooth, merged_speed, flags
FROM corrections
""")

FINAL_PROFILES = with_stages(
    "SELECT * EXCLUDE (stored_mph) RENAME (segid AS segmentid) FROM final_profiles"
)

STORED_TOTALS = with_stages("""
SELECT tilegroup, printf('tilegroup=%05d', tilegroup) AS folder,
    (SELECT count(*) FROM candidates WHERE tilegroup = published.tilegroup) AS candidates,
    (SELECT count(*) FROM targets WHERE tilegroup = published.tilegroup) AS target_rows,
    (SELECT count(*) FROM summaries WHERE tilegroup = published.tilegroup) AS source_rows,
    (SELECT count(*) FROM corrections WHERE tilegroup = published.tilegroup) AS verbose_rows,
    count(*) AS final_rows, count(*) FILTER (flags > 0) AS flagged_rows, sum(mph)::BIGINT AS mph_sum
FROM final_profiles published
WHERE tilegroup BETWEEN 1 AND 154
GROUP BY tilegroup
""")

RECORRECTED_BINS = f"""
SELECT tilegroup, segid, binid, early.mph AS first_mph, early.flags AS first_flags, late.mph, late.flags,
    tilegroup IN (SELECT tilegroup FROM speed_observations WHERE delivery_date > '2024-04-14') AS affected
FROM ({with_stages("FROM final_profiles", observed="delivery_date <= '2024-04-14'")}) early
JOIN ({with_stages("FROM final_profiles")}) late USING (tilegroup, segid, binid)
WHERE early.flags > 0 OR late.flags > 0
"""

_PUBLISHED_CORRECTIONS = """
SELECT tilegroup, segid, binid, cnts, profile_speed, merged_speed, corrections.flags, mph
FROM corrections JOIN final_profiles USING (tilegroup, segid, binid)
"""

PARTLY_RERUN_BINS = f"""
SELECT * EXCLUDE (profile_speed), 1 AS run_no
FROM ({with_stages(_PUBLISHED_CORRECTIONS, holidays="year(local_date) = 2023")})
WHERE tilegroup NOT BETWEEN 1 AND 154
UNION ALL
SELECT * EXCLUDE (profile_speed), 2 AS run_no
FROM ({with_stages(_PUBLISHED_CORRECTIONS)})
WHERE tilegroup BETWEEN 1 AND 154
"""

_TRIM_PCT = "CASE WHEN p85 * 0.621371 < 30 THEN 175 WHEN p85 * 0.621371 < 45 THEN 150 ELSE 125 END"

SLOW_ROAD_CORRECTIONS = with_stages(
    f"""
    SELECT * EXCLUDE (p85), p85 * 0.621371 AS ref_mph, {_TRIM_PCT} AS trim_pct
    FROM ({_PUBLISHED_CORRECTIONS}) JOIN (SELECT DISTINCT tilegroup, segid, p85 FROM timed) USING (tilegroup, segid)
    """,
    trim_ratio=f"{_TRIM_PCT} / 100",
)
