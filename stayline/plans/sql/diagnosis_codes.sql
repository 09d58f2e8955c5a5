-- The cohort's diagnoses, numbered by first appearance.
-- uses: single_stays
WITH appearances AS (
    SELECT *, row_number() OVER (ORDER BY filerow, patientunitstayid) AS turn
    FROM encoded_stays SEMI JOIN single_stays USING (patientunitstayid)
), texts AS (
    SELECT apacheadmissiondx AS diagnosis, min(turn) AS first_turn,
        arg_min(patientunitstayid, turn) AS first_stay, count(*) AS stays
    FROM appearances
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY first_turn) - 1)::INT AS apacheadmissiondx,
    diagnosis, first_stay, stays
FROM texts
