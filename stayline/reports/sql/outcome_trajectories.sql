-- Each variable by hour and hospital outcome, over the kept stays.
-- uses: clipped_cells, kept_values, cohort
SELECT hospitaldischargestatus, itemoffset, itemname, count(*) AS stays,
    avg(itemvalue) AS mean_value, median(itemvalue) AS median_value,
    min(itemvalue) AS lowest, max(itemvalue) AS highest
FROM clipped_cells
SEMI JOIN kept_values USING (patientunitstayid)
JOIN cohort USING (patientunitstayid)
WHERE itemvalue IS NOT NULL
GROUP BY ALL
