-- The cohort before 2024 and after all loads. Diagnoses of the earlier cohort are numbered first.
-- uses: single_stays
WITH early AS (
    SELECT patientunitstayid
    FROM encoded_stays
    WHERE age BETWEEN 18 AND 89 AND uniquepid IS NOT NULL AND loadedat < TIMESTAMP '2024-01-01'
    QUALIFY count(*) OVER (PARTITION BY uniquepid) = 1
), flagged AS (
    SELECT *, patientunitstayid IN (FROM early) AS was_member,
        patientunitstayid IN (SELECT patientunitstayid FROM single_stays) AS is_member
    FROM encoded_stays
), members AS (
    SELECT *, row_number() OVER (ORDER BY was_member DESC, filerow, patientunitstayid) AS turn
    FROM flagged
    WHERE was_member OR is_member
)
SELECT patientunitstayid, gender, age, ethnicity,
    (dense_rank() OVER (ORDER BY first_turn) - 1)::INT AS apacheadmissiondx,
    hospitaldischargeyear, hospitaldischargeoffset, admissionheight, hospitaladmitoffset,
    admissionweight, hospitaldischargestatus, unitdischargeoffset, unitdischargestatus,
    CASE WHEN NOT is_member THEN 'deleted' WHEN was_member THEN 'kept' ELSE 'inserted' END AS action
FROM (SELECT *, min(turn) OVER (PARTITION BY apacheadmissiondx) AS first_turn FROM members)
