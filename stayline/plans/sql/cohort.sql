-- The cohort table.
-- uses: single_stays, diagnosis_codes
SELECT patientunitstayid, gender, age, ethnicity, diagnosis_codes.apacheadmissiondx,
    hospitaldischargeyear, hospitaldischargeoffset, admissionheight, hospitaladmitoffset,
    admissionweight, hospitaldischargestatus, unitdischargeoffset, unitdischargestatus
FROM encoded_stays
SEMI JOIN single_stays USING (patientunitstayid)
JOIN diagnosis_codes ON diagnosis = encoded_stays.apacheadmissiondx
