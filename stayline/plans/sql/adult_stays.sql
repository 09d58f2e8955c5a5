-- The stays within the standard ages.
-- uses: encoded_stays
SELECT patientunitstayid, uniquepid, age FROM encoded_stays WHERE age BETWEEN 18 AND 89
