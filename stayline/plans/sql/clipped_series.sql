-- The hourly series within its bounds. Gaps stay gaps.
-- uses: hourly_series
SELECT * REPLACE (
    if(glucose IS NULL, NULL, least(greatest(glucose, 33), 1200)) AS glucose,
    if(invasive_bp_diastolic IS NULL, NULL, least(greatest(invasive_bp_diastolic, 0), 375))
        AS invasive_bp_diastolic,
    if(invasive_bp_systolic IS NULL, NULL, least(greatest(invasive_bp_systolic, 0), 375))
        AS invasive_bp_systolic,
    if(o2_saturation IS NULL, NULL, least(greatest(o2_saturation, 0), 100)) AS o2_saturation,
    if(respiratory_rate IS NULL, NULL, least(greatest(respiratory_rate, 0), 100))
        AS respiratory_rate,
    if(motor IS NULL, NULL, least(greatest(motor, 0), 6)) AS motor,
    if(eyes IS NULL, NULL, least(greatest(eyes, 0), 5)) AS eyes,
    if(map_mmhg IS NULL, NULL, least(greatest(map_mmhg, 14), 330)) AS map_mmhg,
    if(heart_rate IS NULL, NULL, least(greatest(heart_rate, 0), 350)) AS heart_rate,
    if(gcs_total IS NULL, NULL, least(greatest(gcs_total, 2), 16)) AS gcs_total,
    if(verbal IS NULL, NULL, least(greatest(verbal, 1), 5)) AS verbal,
    if(ph IS NULL, NULL, least(greatest(ph, 6.3), 10)) AS ph,
    if(fio2 IS NULL, NULL, least(greatest(fio2, 15), 110)) AS fio2,
    if(temperature_c IS NULL, NULL, least(greatest(temperature_c, 26), 45)) AS temperature_c,
    if(admissionheight IS NULL, NULL, least(greatest(admissionheight, 100), 240))
        AS admissionheight,
    if(admissionweight IS NULL, NULL, least(greatest(admissionweight, 30), 250))
        AS admissionweight
)
FROM hourly_series
