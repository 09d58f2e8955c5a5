-- Each stay's latest plausible value of every variable.
-- uses: plausible_events
SELECT DISTINCT ON (patientunitstayid, itemname) * EXCLUDE (source)
FROM plausible_events
ORDER BY itemoffset DESC, itemvalue DESC
