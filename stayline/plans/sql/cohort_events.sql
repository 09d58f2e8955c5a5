-- The cohort's selected events that have an offset.
-- uses: annotated_events, single_stays
SELECT patientunitstayid, itemoffset, itemname, itemvalue, source
FROM annotated_events SEMI JOIN single_stays USING (patientunitstayid)
WHERE selected AND itemoffset IS NOT NULL
