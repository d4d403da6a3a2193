"""DuckDB reference SQL for the queries in `profiles`."""

from speedmend.queries.shared_sql import with_stages

_FULL_WEEKS = """
SELECT * FROM (
    SELECT *, unnest(range(672))::INT AS binid
    FROM (SELECT DISTINCT tilegroup, segid FROM profiles WHERE binid BETWEEN 0 AND 671)
) LEFT JOIN profiles USING (tilegroup, segid, binid)
"""

PACKED_WEEKS = with_stages(f"""
SELECT tilegroup, segid, list(mph ORDER BY binid) AS speeds, count(mph)::INT AS known_bins,
    coalesce(sum(points), 0)::BIGINT AS total_points
FROM ({_FULL_WEEKS}) GROUP BY ALL
""")

FILLED_PROFILES = with_stages(f"""
WITH bounded AS (
    SELECT *,
        last_value(IF(mph IS NULL, NULL, {{binid: binid, mph: mph::DOUBLE}}) IGNORE NULLS)
            OVER (PARTITION BY tilegroup, segid ORDER BY binid) AS a,
        last_value(IF(mph IS NULL, NULL, {{binid: binid, mph: mph::DOUBLE}}) IGNORE NULLS)
            OVER (PARTITION BY tilegroup, segid ORDER BY binid DESC) AS b
    FROM ({_FULL_WEEKS})
)
SELECT tilegroup, segid, binid,
    coalesce(mph, a.mph + (b.mph - a.mph) * (binid - a.binid) / (b.binid - a.binid), a.mph, b.mph) AS mph,
    CASE WHEN mph IS NOT NULL THEN 'stored' WHEN a IS NULL OR b IS NULL THEN 'extended' ELSE 'interpolated' END
        AS origin
FROM bounded WHERE a IS NOT NULL OR b IS NOT NULL
""")

REBUILT_PROFILES = with_stages("""
SELECT tilegroup, segid, binid, count(*) / sum(1 / v) AS mph, count(*) AS points, stddev_samp(v) AS stddev,
    count(DISTINCT local_date)::INT AS weekcount
FROM localized WHERE kph > 0 AND passes_trim AND NOT on_holiday
GROUP BY ALL
""")
