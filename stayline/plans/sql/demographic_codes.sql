-- The coded columns of every stay.
-- uses: encoded_stays
SELECT patientunitstayid, age, gender, ethnicity, hospitaldischargestatus, unitdischargestatus
FROM encoded_stays
