-- How many cells of each kept stay and variable were the last value, a mean, or filled.
-- uses: clipped_cells, kept_values
WITH last_rows AS (
    SELECT * REPLACE (itemoffset // 60 AS itemoffset)
    FROM shifted_observations AS minutes
    QUALIFY minutes.itemoffset
        = max(minutes.itemoffset) OVER (PARTITION BY patientunitstayid, minutes.itemoffset // 60)
), last_cells AS (
    FROM last_rows
    UNPIVOT (latest FOR column_name IN (COLUMNS(* EXCLUDE (patientunitstayid, itemoffset))))
)
SELECT patientunitstayid, itemname, count(latest) AS last_bins,
    count(itemvalue) FILTER (latest IS NULL) AS mean_bins,
    count(*) FILTER (itemvalue IS NULL) AS filled_bins
FROM clipped_cells
SEMI JOIN kept_values USING (patientunitstayid)
JOIN measures USING (itemname)
LEFT JOIN last_cells USING (patientunitstayid, itemoffset, column_name)
GROUP BY ALL
