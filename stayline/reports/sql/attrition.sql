-- The stays and people that remain after each selection rule.
-- uses: encoded_stays, series_lengths
WITH progress AS (
    SELECT patientunitstayid, uniquepid,
        CASE WHEN age NOT BETWEEN 18 AND 89 THEN 1 WHEN uniquepid IS NULL THEN 2
            WHEN verdict IS NULL THEN 3 WHEN verdict = 'none' THEN 4 WHEN verdict = 'short' THEN 5
            WHEN verdict = 'long' THEN 6 ELSE 7 END AS last_step
    FROM encoded_stays LEFT JOIN series_lengths USING (patientunitstayid)
), steps(step, rule_name) AS (
    VALUES (1, 'all'), (2, 'age'), (3, 'person_known'), (4, 'single_stay'), (5, 'has_series'),
        (6, 'long_enough'), (7, 'short_enough')
)
SELECT step, rule_name,
    count(*) FILTER (last_step >= step) AS stays,
    count(DISTINCT uniquepid) FILTER (last_step >= step) AS persons,
    count(*) FILTER (last_step = step - 1) AS removed
FROM steps LEFT JOIN progress ON last_step >= step - 1
GROUP BY ALL
