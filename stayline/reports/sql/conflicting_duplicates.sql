-- The duplicates that disagree, or that mix null with a value.
-- uses: cohort_events, measures
SELECT patientunitstayid, itemoffset, itemname, count(*) AS copies,
    count(*) - count(itemvalue) AS null_copies, min(itemvalue) AS lowest, max(itemvalue) AS highest,
    null_copies > 0 AS erased
FROM cohort_events SEMI JOIN measures USING (itemname)
GROUP BY patientunitstayid, itemoffset, itemname
HAVING highest > lowest + 0.001 OR null_copies BETWEEN 1 AND copies - 1
