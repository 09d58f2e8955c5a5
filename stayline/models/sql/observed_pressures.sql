-- The clipped mean arterial pressure of every cohort hour, where there is one.
-- uses: clipped_series
SELECT patientunitstayid, itemoffset, coalesce(hospitaldischargeyear >= 2024, false) AS held_out,
    map_mmhg AS observed
FROM clipped_series JOIN cohort USING (patientunitstayid)
