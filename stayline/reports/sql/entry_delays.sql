-- How long after an observation each hospital enters it.
WITH delays AS (
    SELECT DISTINCT nursingchartid, hospitalid,
        nursingchartentryoffset - nursingchartoffset AS delay
    FROM nursecharting JOIN patient USING (patientunitstayid)
    WHERE delay IS NOT NULL
)
SELECT hospitalid, count(*) AS entries, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 60) AS over_hour, count(*) FILTER (delay > 1440) AS over_day,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_delay,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay
FROM delays
GROUP BY hospitalid
