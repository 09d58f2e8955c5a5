-- The cohort's resolved values that lie within their variable's bounds.
-- uses: resolved_events, measures
SELECT patientunitstayid, itemoffset, itemname, itemvalue
FROM resolved_events JOIN measures USING (itemname)
WHERE itemvalue BETWEEN low AND high
