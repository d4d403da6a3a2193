"""DuckDB reference SQL for the queries in `loading`."""

from speedmend.queries.shared_sql import with_stages
from speedmend.sources.schemas import LINE_LAYOUTS

_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": " *[+-]?([0-9]+[.]?|[0-9]*[.][0-9]+)([eE][+-]?[0-9]+)? *",
}


def parsed_lines_sql(table_name: str) -> str:
    """Build a query that parses a table of raw lines into typed fields and a `well_formed` flag."""
    checks = [f"field_count = {len(LINE_LAYOUTS[table_name])}"]
    columns = []
    for position, field in enumerate(LINE_LAYOUTS[table_name], start=1):
        data_type = field.dataType.simpleString()
        raw_value = f"fields[{position}]"
        columns.append(
            f"try_cast(nullif({raw_value}, '') AS {data_type}) AS {field.name}"
        )
        if data_type in _TYPE_PATTERNS:
            format_check = (
                f"regexp_full_match({raw_value}, '{_TYPE_PATTERNS[data_type]}')"
            )
            checks.append(
                f"({raw_value} = '' OR ({format_check} AND {field.name} IS NOT NULL))"
            )
    return f"""
    SELECT *, coalesce(len(fields), 0)::INT AS field_count, {", ".join(columns)},
        {" AND ".join(checks)} AS well_formed
    FROM (SELECT *, string_split(nullif(raw_line, ''), chr(9)) AS fields FROM {table_name})
    """


def _well_formed_sql(table_name: str) -> str:
    return f"SELECT {', '.join(LINE_LAYOUTS[table_name].names)} FROM ({parsed_lines_sql(table_name)}) WHERE well_formed"


LOADED_PROCESS_GROUPS = _well_formed_sql("process_group_lines")

LOADED_ROAD_SEGMENTS = _well_formed_sql("segment_lines")

LOADED_HOLIDAYS = f"""
SELECT *, IF(left(holidaydate, 10) GLOB '????-??-??', try_strptime(left(holidaydate, 10), '%Y-%m-%d')::DATE, NULL)
    AS calendar_date
FROM ({_well_formed_sql("holiday_lines")})
"""

PROFILES_IN_RANGE = """
SELECT tilegroup, segmentid, binid, mph, points, stddev, weekcount
FROM weekly_profiles WHERE tilegroup BETWEEN 1 AND 154
"""

LANDED_OBSERVATIONS = """
SELECT tilegroup,
    CASE WHEN segmentid IS NULL THEN 'no_segment'
        WHEN minute IS NULL THEN 'no_minute'
        WHEN kph IS NULL OR kph < 0 THEN 'no_speed'
        WHEN delivery_date - epoch_ms(minute::BIGINT * 60000)::DATE NOT BETWEEN 0 AND 365 THEN 'bad_clock'
        ELSE 'accepted' END AS status,
    printf('tilegroup=%05d', tilegroup) AS folder,
    count(*) AS observations, count(DISTINCT segmentid) AS segments,
    min(minute) AS first_minute, max(minute) AS last_minute, sum(kph)::BIGINT AS kph_sum
FROM speed_observations
GROUP BY ALL
"""

MERGED_SEGMENTS = f"""
WITH stored AS (SELECT DISTINCT {", ".join(LINE_LAYOUTS["segment_lines"].names)} FROM road_segments),
incoming AS (
    {_well_formed_sql("segment_lines")} AND roadsegmentid IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY roadsegmentid)
)
SELECT *, 'absent' AS action FROM stored ANTI JOIN incoming USING (roadsegmentid)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN stored USING (roadsegmentid)
UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM stored)
UNION ALL SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM stored) SEMI JOIN stored USING (roadsegmentid)
"""

TRIMMED_BIN_SUMMARIES = with_stages("""
SELECT tilegroup, segid, binid, count(*) AS cnts, sum(1 / (v + 0.1)) AS speed, max(p85) * 0.621371 AS thresh
FROM localized WHERE passes_trim AND NOT on_holiday
GROUP BY ALL
""")
