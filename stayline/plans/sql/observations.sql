-- The wide series by minute.
-- uses: resolved_events
SELECT
    patientunitstayid,
    itemoffset,
    max(itemvalue) FILTER (itemname = 'glucose') AS glucose,
    max(itemvalue) FILTER (itemname = 'Invasive BP Diastolic') AS invasive_bp_diastolic,
    max(itemvalue) FILTER (itemname = 'Invasive BP Systolic') AS invasive_bp_systolic,
    max(itemvalue) FILTER (itemname = 'O2 Saturation') AS o2_saturation,
    max(itemvalue) FILTER (itemname = 'Respiratory Rate') AS respiratory_rate,
    max(itemvalue) FILTER (itemname = 'Motor') AS motor,
    max(itemvalue) FILTER (itemname = 'Eyes') AS eyes,
    max(itemvalue) FILTER (itemname = 'MAP (mmHg)') AS map_mmhg,
    max(itemvalue) FILTER (itemname = 'Heart Rate') AS heart_rate,
    max(itemvalue) FILTER (itemname = 'GCS Total') AS gcs_total,
    max(itemvalue) FILTER (itemname = 'Verbal') AS verbal,
    max(itemvalue) FILTER (itemname = 'pH') AS ph,
    max(itemvalue) FILTER (itemname = 'FiO2') AS fio2,
    max(itemvalue) FILTER (itemname = 'Temperature (C)') AS temperature_c
FROM resolved_events
GROUP BY ALL
