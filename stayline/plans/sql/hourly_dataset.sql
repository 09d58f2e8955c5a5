-- The model-ready table: filled, of usable length, and clipped.
-- uses: normal_filled_series
SELECT * REPLACE (
    least(greatest(glucose, 33), 1200) AS glucose,
    least(greatest(invasive_bp_diastolic, 0), 375) AS invasive_bp_diastolic,
    least(greatest(invasive_bp_systolic, 0), 375) AS invasive_bp_systolic,
    least(greatest(o2_saturation, 0), 100) AS o2_saturation,
    least(greatest(respiratory_rate, 0), 100) AS respiratory_rate,
    least(greatest(motor, 0), 6) AS motor,
    least(greatest(eyes, 0), 5) AS eyes,
    least(greatest(map_mmhg, 14), 330) AS map_mmhg,
    least(greatest(heart_rate, 0), 350) AS heart_rate,
    least(greatest(gcs_total, 2), 16) AS gcs_total,
    least(greatest(verbal, 1), 5) AS verbal,
    least(greatest(ph, 6.3), 10) AS ph,
    least(greatest(fio2, 15), 110) AS fio2,
    least(greatest(temperature_c, 26), 45) AS temperature_c,
    least(greatest(admissionheight, 100), 240) AS admissionheight,
    least(greatest(admissionweight, 30), 250) AS admissionweight
)
FROM normal_filled_series
QUALIFY count(*) OVER (PARTITION BY patientunitstayid) BETWEEN 15 AND 200
