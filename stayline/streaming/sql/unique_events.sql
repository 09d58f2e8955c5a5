-- The cohort's events, with rows that were sent twice kept once.
-- uses: annotated_events, single_stays
SELECT DISTINCT source, row_id, patientunitstayid, itemoffset, itemname, itemvalue
FROM annotated_events SEMI JOIN single_stays USING (patientunitstayid)
WHERE selected AND itemoffset IS NOT NULL
