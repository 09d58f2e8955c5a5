-- Each FiO2 result with the nearest saturation within half an hour.
-- uses: plausible_events
SELECT patientunitstayid, given.itemoffset, given.itemvalue AS fio2,
    reached.itemoffset AS saturation_offset, reached.itemvalue AS saturation
FROM plausible_events AS given JOIN plausible_events AS reached USING (patientunitstayid)
WHERE given.source = 'lab' AND given.itemname = 'FiO2'
    AND reached.source = 'nurse' AND reached.itemname = 'O2 Saturation'
    AND abs(reached.itemoffset - given.itemoffset) <= 30
QUALIFY row_number() OVER (
    PARTITION BY patientunitstayid, given.itemoffset
    ORDER BY abs(reached.itemoffset - given.itemoffset), reached.itemoffset
) = 1
