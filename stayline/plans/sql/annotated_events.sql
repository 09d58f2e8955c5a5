-- Every raw event, with whether it is selected and with its cleaned name and value.
-- uses: missing_tokens, numbers
WITH raw AS (
    SELECT 'lab' AS source, labid AS row_id, loadedat, patientunitstayid,
        labresultoffset AS itemoffset, NULL AS itemlabel, labname AS raw_name,
        labresult AS raw_value
    FROM lab
    UNION ALL
    SELECT 'nurse', nursingchartid, loadedat, patientunitstayid, nursingchartoffset,
        nursingchartcelltypevallabel, nursingchartcelltypevalname, nursingchartvalue
    FROM nursecharting
), known AS (
    SELECT * REPLACE (
        CASE WHEN itemlabel NOT IN (FROM missing_tokens) THEN itemlabel END AS itemlabel,
        CASE WHEN raw_name NOT IN (FROM missing_tokens) THEN raw_name END AS raw_name
    )
    FROM raw
)
SELECT
    known.*,
    coalesce(CASE source
        WHEN 'lab' THEN raw_name IN ('bedside glucose', 'glucose', 'pH', 'FiO2')
        ELSE itemlabel IN ('Glasgow coma score', 'Heart Rate', 'O2 Saturation', 'Respiratory Rate',
                'MAP (mmHg)', 'Arterial Line MAP (mmHg)')
            OR raw_name IN ('Non-Invasive BP Systolic', 'Invasive BP Systolic', 'Non-Invasive BP Diastolic',
                'Invasive BP Diastolic', 'Temperature (C)', 'Temperature (F)')
    END, false) AS selected,
    CASE
        WHEN source = 'lab' THEN if(raw_name = 'bedside glucose', 'glucose', raw_name)
        WHEN itemlabel = 'Arterial Line MAP (mmHg)' THEN 'MAP (mmHg)'
        ELSE if(raw_name = 'Value', itemlabel, raw_name)
            .regexp_replace('^Non-(Invasive BP (Systolic|Diastolic))$', '\1')
            .regexp_replace('^Temperature \(F\)$', 'Temperature (C)')
    END AS itemname,
    if(source = 'nurse' AND raw_name = 'Temperature (F)', (number - 32) * (5 / 9), number)
        AS itemvalue
FROM known LEFT JOIN numbers ON typed = raw_value
