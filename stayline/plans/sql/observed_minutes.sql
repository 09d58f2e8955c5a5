-- The minutes in which a cohort stay has any event.
-- uses: cohort_events
SELECT DISTINCT patientunitstayid, itemoffset FROM cohort_events
