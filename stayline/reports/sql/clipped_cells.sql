-- The clipped hourly series with one row per cell, empty ones too.
-- uses: hourly_values, measures
SELECT patientunitstayid, itemoffset, itemname,
    if(cell IS NULL, NULL, least(greatest(cell, low), high)) AS itemvalue
FROM (
    FROM hourly_values
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (patientunitstayid, itemoffset)))
    )
)
JOIN measures USING (column_name)
