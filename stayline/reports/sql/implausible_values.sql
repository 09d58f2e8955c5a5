-- Each hospital's values outside the bounds.
-- uses: resolved_events, measures
SELECT hospitalid, itemname, count(*) AS readings, count(*) FILTER (itemvalue < low) AS too_low,
    count(*) FILTER (itemvalue > high) AS too_high,
    count(DISTINCT patientunitstayid) FILTER (itemvalue NOT BETWEEN low AND high) AS stays_affected,
    min(itemvalue) AS lowest, max(itemvalue) AS highest
FROM resolved_events JOIN measures USING (itemname) JOIN patient USING (patientunitstayid)
WHERE itemvalue IS NOT NULL
GROUP BY ALL
