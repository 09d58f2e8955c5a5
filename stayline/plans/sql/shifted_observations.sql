-- The wide series with glucose moved one row earlier and empty rows dropped.
-- uses: observations
FROM (
    SELECT * REPLACE (
        lead(glucose) OVER (PARTITION BY patientunitstayid ORDER BY itemoffset) AS glucose
    )
    FROM observations
)
WHERE coalesce(
    glucose, invasive_bp_diastolic, invasive_bp_systolic, o2_saturation, respiratory_rate, motor,
    eyes, map_mmhg, heart_rate, gcs_total, verbal, ph, fio2, temperature_c
) IS NOT NULL
