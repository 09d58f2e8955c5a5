-- The forward-filled, clipped variables, copied into gaps of up to 24 hours.
-- uses: forward_filled_series
WITH spaced AS (
    SELECT *,
        lead(itemoffset) OVER (PARTITION BY patientunitstayid ORDER BY itemoffset) - itemoffset AS gap
    FROM forward_filled_series
)
SELECT
    patientunitstayid,
    itemoffset + step AS itemoffset,
    step > 0 AS added,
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
    least(greatest(temperature_c, 26), 45) AS temperature_c
FROM (SELECT *, unnest(range(if(gap <= 24, gap, 1))) AS step FROM spaced)
