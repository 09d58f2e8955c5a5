-- The cohort's lab events that have an offset.
-- uses: cohort_events
SELECT * EXCLUDE (source) FROM cohort_events WHERE source = 'lab'
