-- The selected lab events of all stays.
-- uses: annotated_events
SELECT patientunitstayid, itemoffset, itemname, itemvalue
FROM annotated_events
WHERE selected AND source = 'lab'
