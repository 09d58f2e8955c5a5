-- Each cohort stay's number of occupied hours, and what follows from it.
-- uses: hourly_values, single_stays
SELECT patientunitstayid, count(itemoffset) AS bins,
    CASE WHEN bins = 0 THEN 'none' WHEN bins < 15 THEN 'short' WHEN bins > 200 THEN 'long'
        ELSE 'kept' END AS verdict
FROM single_stays LEFT JOIN hourly_values USING (patientunitstayid)
GROUP BY patientunitstayid
