-- The adult stays of known people who have no other.
-- uses: adult_stays
SELECT patientunitstayid, uniquepid
FROM adult_stays
WHERE uniquepid IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY uniquepid) = 1
