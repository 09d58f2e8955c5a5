-- The gaps in each column of the hourly series.
-- uses: hourly_series
WITH per_stay AS (
    SELECT count(*) AS length, count(COLUMNS(* EXCLUDE (patientunitstayid, itemoffset)))
    FROM hourly_series
    GROUP BY patientunitstayid
    -- A blank row names the columns even if there is no series.
    UNION ALL BY NAME SELECT 0 AS length
)
SELECT column_name, sum(length)::BIGINT AS total_rows,
    coalesce(sum(length - present), 0)::BIGINT AS missing_rows,
    count(*) FILTER (present = 0) AS missing_stays
FROM per_stay UNPIVOT INCLUDE NULLS (present FOR column_name IN (COLUMNS(* EXCLUDE (length))))
GROUP BY column_name
