-- How much of each hospital's series holds each variable.
-- uses: clipped_cells
SELECT hospitalid, itemname, count(DISTINCT patientunitstayid) AS stays, count(*) AS bins,
    count(DISTINCT patientunitstayid) FILTER (itemvalue IS NOT NULL) AS measured_stays,
    count(itemvalue) AS measured_bins, measured_bins / bins AS coverage
FROM clipped_cells JOIN patient USING (patientunitstayid)
GROUP BY hospitalid, itemname
