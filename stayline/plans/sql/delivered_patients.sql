-- The typed rows of every delivered patient.csv.
-- uses: delivered_cells
SELECT
    filepath,
    line_no,
    max(as_bigint) FILTER (name = 'patientunitstayid') AS patientunitstayid,
    max(as_text) FILTER (name = 'uniquepid') AS uniquepid,
    max(as_text) FILTER (name = 'gender') AS gender,
    max(as_text) FILTER (name = 'age') AS age,
    max(as_text) FILTER (name = 'ethnicity') AS ethnicity,
    max(as_text) FILTER (name = 'apacheadmissiondx') AS apacheadmissiondx,
    max(as_int) FILTER (name = 'hospitaldischargeyear') AS hospitaldischargeyear,
    max(as_bigint) FILTER (name = 'hospitaldischargeoffset') AS hospitaldischargeoffset,
    max(as_double) FILTER (name = 'admissionheight') AS admissionheight,
    max(as_bigint) FILTER (name = 'hospitaladmitoffset') AS hospitaladmitoffset,
    max(as_double) FILTER (name = 'admissionweight') AS admissionweight,
    max(as_text) FILTER (name = 'hospitaldischargestatus') AS hospitaldischargestatus,
    max(as_bigint) FILTER (name = 'unitdischargeoffset') AS unitdischargeoffset,
    max(as_text) FILTER (name = 'unitdischargestatus') AS unitdischargestatus
FROM delivered_cells
WHERE filename = 'patient.csv'
GROUP BY ALL
