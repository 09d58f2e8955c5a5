-- The wide series by hour: gaps take the hour's mean, then the hour's last row is kept.
-- uses: shifted_observations
SELECT patientunitstayid, itemoffset // 60 AS itemoffset,
    coalesce(
        COLUMNS(* EXCLUDE (patientunitstayid, itemoffset)),
        nullif(avg(COLUMNS(* EXCLUDE (patientunitstayid, itemoffset))) OVER same_hour, 'NaN'::DOUBLE)
    )
FROM shifted_observations AS minutes
WINDOW same_hour AS (PARTITION BY patientunitstayid, minutes.itemoffset // 60)
QUALIFY minutes.itemoffset = max(minutes.itemoffset) OVER same_hour
