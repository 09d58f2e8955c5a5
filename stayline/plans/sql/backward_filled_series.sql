-- The hourly series with each gap holding the next known value, or else the normal one.
-- uses: hourly_series
SELECT * REPLACE (
    coalesce(last_value(glucose IGNORE NULLS) OVER stay, 128) AS glucose,
    coalesce(last_value(invasive_bp_diastolic IGNORE NULLS) OVER stay, 56) AS invasive_bp_diastolic,
    coalesce(last_value(invasive_bp_systolic IGNORE NULLS) OVER stay, 118) AS invasive_bp_systolic,
    coalesce(last_value(o2_saturation IGNORE NULLS) OVER stay, 98) AS o2_saturation,
    coalesce(last_value(respiratory_rate IGNORE NULLS) OVER stay, 19) AS respiratory_rate,
    coalesce(last_value(motor IGNORE NULLS) OVER stay, 6) AS motor,
    coalesce(last_value(eyes IGNORE NULLS) OVER stay, 4) AS eyes,
    coalesce(last_value(map_mmhg IGNORE NULLS) OVER stay, 77) AS map_mmhg,
    coalesce(last_value(heart_rate IGNORE NULLS) OVER stay, 86) AS heart_rate,
    coalesce(last_value(gcs_total IGNORE NULLS) OVER stay, 15) AS gcs_total,
    coalesce(last_value(verbal IGNORE NULLS) OVER stay, 5) AS verbal,
    coalesce(last_value(ph IGNORE NULLS) OVER stay, 7.4) AS ph,
    coalesce(last_value(fio2 IGNORE NULLS) OVER stay, 0.21) AS fio2,
    coalesce(last_value(temperature_c IGNORE NULLS) OVER stay, 36) AS temperature_c,
    coalesce(last_value(admissionheight IGNORE NULLS) OVER stay, 170) AS admissionheight,
    coalesce(last_value(admissionweight IGNORE NULLS) OVER stay, 81) AS admissionweight
)
FROM hourly_series
WINDOW stay AS (PARTITION BY patientunitstayid ORDER BY itemoffset DESC)
