-- The coma scores whose total is absent or is not the sum of their parts.
-- uses: observations
SELECT patientunitstayid, itemoffset, eyes + motor + verbal AS parts_sum,
    gcs_total AS charted_total, if(gcs_total IS NULL, 'no_total', 'mismatch') AS problem
FROM observations
WHERE isfinite(eyes) AND isfinite(motor) AND isfinite(verbal)
    AND (gcs_total IS NULL OR abs(gcs_total - parts_sum) > 0.001)
