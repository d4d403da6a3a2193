"""DuckDB reference SQL for the queries in `outcomes` that have exact expected results."""

from speedmend.queries.shared_sql import screening_scores_sql, with_stages

_RAISED_FLAGS = ", ".join(
    f"count(*) FILTER (flags = {flag}) AS flag_{flag}" for flag in (1, 2, 3, 4)
)

FLAG_RATES_BY_ROAD_CLASS = with_stages(f"""
SELECT (grouping(country_code) + grouping(frc))::INT AS level, country_code, frc,
    count(DISTINCT (tilegroup, segid)) AS segments, count(*) AS bins, {_RAISED_FLAGS},
    avg((flags > 0)::INT) AS flagged_share,
    avg(round(abs(merged_speed - profile_speed), 9)) FILTER (flags > 0) AS mean_change
FROM corrections JOIN segments USING (segid)
GROUP BY ROLLUP (country_code, frc) HAVING count(*) > 0
""")

FLAGS_BY_WEEK_BIN = with_stages(f"""
SELECT binid, IF(binid < 96, 7, binid // 96)::VARCHAR AS weekday, binid % 96 AS epoch,
    count(segid) AS candidate_bins, count(segid) FILTER (flags IS NULL) AS unassessed,
    count(*) FILTER (flags = 0) AS flag_0, {_RAISED_FLAGS}, avg((flags > 0)::INT) AS flagged_share
FROM (SELECT range::INT AS binid FROM range(672))
LEFT JOIN (FROM targets LEFT JOIN corrections USING (tilegroup, segid, binid)) USING (binid)
GROUP BY binid
""")

REPAIR_EPISODES = with_stages("""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tilegroup, segid ORDER BY binid)
        - row_number() OVER (PARTITION BY tilegroup, segid, flags > 0 ORDER BY binid) AS run
    FROM corrections
)
SELECT tilegroup, segid, min(binid) AS first_bin, max(binid) AS last_bin, count(*)::INT AS bins,
    count(*) FILTER (flags < 4)::INT AS rule_bins, max(flags) FILTER (flags < 4) AS top_rule,
    avg(profile_speed) AS mean_before, avg(merged_speed) AS mean_after
FROM numbered WHERE flags > 0
GROUP BY tilegroup, segid, run
""")

MOST_CHANGED_SEGMENTS = with_stages("""
SELECT country_code,
    (row_number() OVER (PARTITION BY country_code ORDER BY total_change DESC, tilegroup, segid))::INT AS place,
    changed.*
FROM (
    SELECT tilegroup, segid, count(*)::INT AS changed_bins, sum(abs(change))::BIGINT AS total_change,
        first(binid ORDER BY abs(change) DESC, binid) AS worst_bin,
        first(change ORDER BY abs(change) DESC, binid) AS worst_change
    FROM (SELECT *, mph::BIGINT - stored_mph AS change FROM final_profiles WHERE change != 0)
    GROUP BY ALL
) changed
JOIN places USING (segid)
QUALIFY place <= 20
""")

RESCREENED_SEGMENTS = with_stages(f"""
SELECT tilegroup, segid, before.max_sd AS sd_before, after.max_sd AS sd_after,
    before.max_ratio AS ratio_before, after.max_ratio AS ratio_after,
    IF(after.suspect, 'remains', 'cleared') AS outcome
FROM scores before JOIN ({screening_scores_sql("final_profiles")}) after USING (tilegroup, segid)
WHERE before.suspect
""")

EDGE_JUMPS = with_stages("""
SELECT tilegroup, segid, count(*)::INT AS pairs, max(before) AS max_before, max(after) AS max_after,
    avg(before) AS mean_before, avg(after) AS mean_after, count(*) FILTER (after > before)::INT AS rougher_pairs
FROM (
    SELECT a.tilegroup, a.segid, abs(a.stored_mph::BIGINT - b.stored_mph) AS before,
        abs(a.mph::BIGINT - b.mph) AS after
    FROM final_profiles a
    JOIN final_profiles b ON a.tilegroup = b.tilegroup AND a.segid = b.segid AND a.binid + 1 = b.binid
    WHERE a.binid BETWEEN 0 AND 670 AND before IS NOT NULL AND a.flags + b.flags > 0
)
GROUP BY ALL
""")

PATH_TRAVEL_TIMES = with_stages("""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY projected_travel_path) AS path_size FROM segments
    WHERE projected_travel_path IS NOT NULL AND length_miles > 0 AND isfinite(length_miles)
),
covered AS (
    FROM final_profiles WHERE binid BETWEEN 0 AND 671 AND stored_mph > 0 AND mph > 0
    QUALIFY tilegroup = min(tilegroup) OVER (PARTITION BY segid, binid)
)
SELECT projected_travel_path, binid, count(*)::INT AS segments, sum(length_miles) AS miles,
    sum(60 * length_miles / stored_mph) AS minutes_before, sum(60 * length_miles / mph) AS minutes_after,
    count(*) = max(path_size) AS complete
FROM covered JOIN members USING (segid)
GROUP BY ALL
""")

_OUTCOMES = (
    "not_candidate",
    "no_local_time",
    "no_speed",
    "on_holiday",
    "trimmed",
    "kept",
)

OBSERVATION_OUTCOMES = with_stages(f"""
SELECT tilegroup, count(*) AS observations,
    {", ".join(f"count(*) FILTER (fate = '{outcome}') AS {outcome}" for outcome in _OUTCOMES)}
FROM (
    SELECT tilegroup,
        CASE WHEN candidates.segid IS NULL THEN 'not_candidate'
            WHEN local_time IS NULL THEN 'no_local_time'
            WHEN kph IS NULL THEN 'no_speed'
            WHEN on_holiday THEN 'on_holiday'
            WHEN NOT passes_trim THEN 'trimmed'
            ELSE 'kept' END AS fate
    FROM judged LEFT JOIN candidates USING (tilegroup, segid)
)
GROUP BY tilegroup
""")

UNOBSERVED_SPIKES = with_stages("""
SELECT tilegroup, segid, spikes.binid, speedmph, speedmph / limz AS ratio,
    usable.binid AS nearest_bin, cnts / speed AS nearest_mph
FROM (
    FROM targets ANTI JOIN summaries USING (tilegroup, segid, binid)
    WHERE round(speedmph / nullif(limz, 0), 9) > 1.25
) spikes
LEFT JOIN (FROM summaries WHERE speed > 0) usable USING (tilegroup, segid)
QUALIFY row_number() OVER (
    PARTITION BY tilegroup, segid, spikes.binid ORDER BY abs(usable.binid - spikes.binid), usable.binid
) = 1
""")

CONTRADICTED_BINS = with_stages("""
SELECT tilegroup, segid, binid, mph, flags, suspect AS candidate, direction, days, count(*)::INT AS days_against,
    observed_mph
FROM (
    SELECT *,
        CASE WHEN round(speed / mph, 9) > 1.25 THEN 'faster' WHEN round(mph / speed, 9) > 1.25 THEN 'slower' END
            AS direction,
        (count(*) OVER bin)::INT AS days, median(speed) OVER bin AS observed_mph
    FROM (
        SELECT tilegroup, segid, binid, local_date, count(*) / sum(1 / v) AS speed
        FROM localized WHERE kph > 0 AND NOT on_holiday GROUP BY ALL
    )
    JOIN final_profiles USING (tilegroup, segid, binid)
    JOIN scores USING (tilegroup, segid)
    WHERE mph > 0
    WINDOW bin AS (PARTITION BY tilegroup, segid, binid)
)
WHERE direction IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 3 AND 2 * count(*) > days
""")
