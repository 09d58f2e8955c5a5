-- The dataset's hours that end before discharge from the unit, and the time left after each.
-- uses: hourly_dataset
SELECT patientunitstayid, itemoffset, coalesce(hospitaldischargeyear >= 2024, false) AS held_out,
    (cohort.unitdischargeoffset - 60 * (itemoffset + 1)) / 60 AS remaining_hours
FROM hourly_dataset JOIN cohort USING (patientunitstayid)
WHERE itemoffset >= 0 AND cohort.unitdischargeoffset > 60 * (itemoffset + 1)
