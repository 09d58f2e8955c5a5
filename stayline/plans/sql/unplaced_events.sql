-- The selected events that fit no known stay's time line.
-- uses: annotated_events
SELECT source, row_id, patientunitstayid, itemoffset, itemname, raw_value,
    CASE
        WHEN patientunitstayid IS NULL THEN 'no_stay'
        WHEN itemoffset IS NULL THEN 'no_offset'
        ELSE 'unknown_stay'
    END AS reason
FROM annotated_events LEFT JOIN patient USING (patientunitstayid)
WHERE selected AND (itemoffset IS NULL OR patient.patientunitstayid IS NULL)
