-- The hours in the unit of stays with a known outcome, and whether death follows within a day.
-- uses: remaining_hours
SELECT patientunitstayid, itemoffset, held_out,
    unitdischargestatus = 1 AND hours.remaining_hours <= 24 AS dies_soon
FROM remaining_hours AS hours JOIN cohort USING (patientunitstayid)
WHERE unitdischargestatus IN (0, 1)
