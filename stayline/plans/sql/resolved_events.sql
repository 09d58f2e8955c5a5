-- One value per stay, minute and item: the last when sorted upward with nulls at the end.
-- uses: cohort_events
SELECT patientunitstayid, itemoffset, itemname,
    last(itemvalue ORDER BY itemvalue NULLS LAST) AS itemvalue, count(*) AS copies
FROM cohort_events
GROUP BY ALL
