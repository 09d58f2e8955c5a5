-- How often each coma score is followed by each score, or by the outcome in the unit.
-- uses: resolved_events, cohort
SELECT score, target, count(*) AS moves
FROM (
    SELECT itemvalue::INT AS score,
        lead(itemvalue::INT, 1, unitdischargestatus)
            OVER (PARTITION BY patientunitstayid ORDER BY itemoffset) AS target
    FROM resolved_events JOIN cohort USING (patientunitstayid)
    WHERE itemname = 'GCS Total' AND itemvalue IN (FROM range(3, 16)) AND unitdischargestatus < 2
)
GROUP BY ALL
