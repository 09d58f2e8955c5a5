-- The cohort stays with a known hospital outcome.
-- uses: cohort
SELECT patientunitstayid, coalesce(hospitaldischargeyear >= 2024, false) AS held_out,
    hospitaldischargestatus = 1 AS died
FROM cohort
WHERE hospitaldischargestatus IN (0, 1)
