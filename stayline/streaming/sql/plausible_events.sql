-- The largest plausible value per stay, minute and variable, for all stays.
-- uses: annotated_events, measures
SELECT source, patientunitstayid, itemname, itemoffset, max(itemvalue) AS itemvalue
FROM annotated_events JOIN measures USING (itemname)
WHERE selected AND patientunitstayid IS NOT NULL AND itemoffset IS NOT NULL
    AND itemvalue BETWEEN low AND high
GROUP BY ALL
