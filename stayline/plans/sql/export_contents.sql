-- What the per-stay exports hold for each cohort stay.
-- uses: cohort_events, single_stays
SELECT patientunitstayid, 1::BIGINT AS demographic_rows,
    count(*) FILTER (source = 'lab') AS lab_rows, count(*) FILTER (source = 'nurse') AS nurse_rows,
    min(itemoffset) AS first_offset, max(itemoffset) AS last_offset
FROM single_stays LEFT JOIN cohort_events USING (patientunitstayid)
GROUP BY patientunitstayid
