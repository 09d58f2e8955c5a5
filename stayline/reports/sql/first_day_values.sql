-- Each variable over a stay's first 24 hours.
-- uses: plausible_readings
SELECT patientunitstayid, itemname, count(*) AS readings, arg_min(itemvalue, itemoffset) AS earliest,
    arg_max(itemvalue, itemoffset) AS latest, min(itemvalue) AS lowest, max(itemvalue) AS highest,
    avg(itemvalue) AS mean_value
FROM plausible_readings
WHERE itemoffset BETWEEN 0 AND 1439
GROUP BY ALL
