-- The hourly series with normal values in its gaps.
-- uses: hourly_series
SELECT * REPLACE (
    coalesce(glucose, 128) AS glucose,
    coalesce(invasive_bp_diastolic, 56) AS invasive_bp_diastolic,
    coalesce(invasive_bp_systolic, 118) AS invasive_bp_systolic,
    coalesce(o2_saturation, 98) AS o2_saturation,
    coalesce(respiratory_rate, 19) AS respiratory_rate,
    coalesce(motor, 6) AS motor,
    coalesce(eyes, 4) AS eyes,
    coalesce(map_mmhg, 77) AS map_mmhg,
    coalesce(heart_rate, 86) AS heart_rate,
    coalesce(gcs_total, 15) AS gcs_total,
    coalesce(verbal, 5) AS verbal,
    coalesce(ph, 7.4) AS ph,
    coalesce(fio2, 0.21) AS fio2,
    coalesce(temperature_c, 36) AS temperature_c,
    coalesce(admissionheight, 170) AS admissionheight,
    coalesce(admissionweight, 81) AS admissionweight
)
FROM hourly_series
