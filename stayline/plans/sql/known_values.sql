-- Per row of the dataset, each variable's latest plausible value among those entered by the row's last minute.
-- uses: kept_values, annotated_events, measures
WITH entries AS (
    SELECT 'lab' AS source, labid AS row_id, labresultrevisedoffset AS entered FROM lab
    UNION
    SELECT 'nurse', nursingchartid, nursingchartentryoffset FROM nursecharting
), readings AS (
    SELECT patientunitstayid AS stay, itemname, [itemoffset::DOUBLE, itemvalue] AS reading,
        greatest(itemoffset, coalesce(entered, itemoffset)) AS known_at
    FROM annotated_events JOIN entries USING (source, row_id) JOIN measures USING (itemname)
    WHERE selected AND itemoffset IS NOT NULL AND itemvalue BETWEEN low AND high
), hours AS (
    SELECT patientunitstayid, itemoffset, 60 * itemoffset + if(itemoffset < 0, 0, 59) AS cutoff FROM kept_values
)
SELECT
    patientunitstayid,
    itemoffset,
    cutoff,
    (max(reading) FILTER (itemname = 'glucose'))[2] AS glucose,
    (max(reading) FILTER (itemname = 'Invasive BP Diastolic'))[2] AS invasive_bp_diastolic,
    (max(reading) FILTER (itemname = 'Invasive BP Systolic'))[2] AS invasive_bp_systolic,
    (max(reading) FILTER (itemname = 'O2 Saturation'))[2] AS o2_saturation,
    (max(reading) FILTER (itemname = 'Respiratory Rate'))[2] AS respiratory_rate,
    (max(reading) FILTER (itemname = 'Motor'))[2] AS motor,
    (max(reading) FILTER (itemname = 'Eyes'))[2] AS eyes,
    (max(reading) FILTER (itemname = 'MAP (mmHg)'))[2] AS map_mmhg,
    (max(reading) FILTER (itemname = 'Heart Rate'))[2] AS heart_rate,
    (max(reading) FILTER (itemname = 'GCS Total'))[2] AS gcs_total,
    (max(reading) FILTER (itemname = 'Verbal'))[2] AS verbal,
    (max(reading) FILTER (itemname = 'pH'))[2] AS ph,
    (max(reading) FILTER (itemname = 'FiO2'))[2] AS fio2,
    (max(reading) FILTER (itemname = 'Temperature (C)'))[2] AS temperature_c
FROM hours LEFT JOIN readings ON stay = patientunitstayid AND known_at <= cutoff
GROUP BY patientunitstayid, itemoffset, cutoff
