-- The header of each expected file, and the required columns that it lacks.
-- uses: delivered_lines
WITH expected AS (
    SELECT csv_files.*, fields AS header,
        CASE filename
            WHEN 'patient.csv' THEN [
                'patientunitstayid', 'uniquepid', 'gender', 'age', 'ethnicity',
                'apacheadmissiondx', 'hospitaldischargeyear', 'hospitaldischargeoffset',
                'admissionheight', 'hospitaladmitoffset', 'admissionweight',
                'hospitaldischargestatus', 'unitdischargeoffset', 'unitdischargestatus'
            ]
            WHEN 'lab.csv' THEN [
                'patientunitstayid', 'labresultoffset', 'labname', 'labresult'
            ]
            WHEN 'nurseCharting.csv' THEN [
                'patientunitstayid', 'nursingchartoffset', 'nursingchartcelltypevallabel',
                'nursingchartcelltypevalname', 'nursingchartvalue'
            ]
        END AS required
    FROM csv_files JOIN delivered_lines USING (filepath)
    WHERE line_no = 1
)
SELECT filepath, deliveryid, filename, header, filetext IN ('', chr(65279)) AS is_empty,
    list_sort([name FOR name IN required IF NOT list_contains(header, name)]) AS lacking
FROM expected
WHERE required IS NOT NULL
