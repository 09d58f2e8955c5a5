-- Each known person's adult stays, and whether they are in the cohort.
-- uses: adult_stays
SELECT uniquepid, count(*) AS adult_stays, count(*) = 1 AS in_cohort,
    if(count(*) = 1, min(patientunitstayid), NULL) AS patientunitstayid
FROM adult_stays
WHERE uniquepid IS NOT NULL
GROUP BY uniquepid
