-- Each lab value with the latest vital signs of the four hours before it.
-- uses: plausible_readings
WITH candidates AS (
    SELECT result.*, vital.itemname AS sign, vital.itemvalue AS level,
        result.itemoffset - vital.itemoffset AS age
    FROM plausible_readings AS result
    LEFT JOIN plausible_readings AS vital
        ON vital.patientunitstayid = result.patientunitstayid
        AND vital.itemoffset BETWEEN result.itemoffset - 240 AND result.itemoffset
    WHERE result.itemname IN ('glucose', 'pH', 'FiO2')
)
SELECT patientunitstayid, itemoffset, itemname, itemvalue,
    arg_min(level, age) FILTER (sign = 'Heart Rate') AS heart_rate,
    min(age) FILTER (sign = 'Heart Rate') AS heart_rate_age,
    arg_min(level, age) FILTER (sign = 'MAP (mmHg)') AS mean_pressure,
    min(age) FILTER (sign = 'MAP (mmHg)') AS mean_pressure_age,
    arg_min(level, age) FILTER (sign = 'O2 Saturation') AS saturation,
    min(age) FILTER (sign = 'O2 Saturation') AS saturation_age
FROM candidates
GROUP BY ALL
