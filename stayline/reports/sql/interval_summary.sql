-- The minutes between consecutive values of each variable.
-- uses: resolved_events, measures
WITH gaps AS (
    SELECT itemname, itemoffset - lag(itemoffset) OVER course AS gap
    FROM resolved_events SEMI JOIN measures USING (itemname)
    WHERE itemvalue IS NOT NULL
    WINDOW course AS (PARTITION BY patientunitstayid, itemname ORDER BY itemoffset)
)
SELECT itemname, count(*) AS intervals, count(*) FILTER (gap <= 60) AS within_hour,
    avg(gap) AS mean_minutes,
    list(gap ORDER BY gap)[(count(*) * 50 + 99) // 100] AS median_minutes,
    list(gap ORDER BY gap)[(count(*) * 90 + 99) // 100] AS p90_minutes,
    max(gap) AS max_minutes
FROM gaps
WHERE gap IS NOT NULL
GROUP BY itemname
