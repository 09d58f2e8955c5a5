-- The cohort's columns that accompany its series.
-- uses: cohort
SELECT * EXCLUDE (hospitaldischargeyear, hospitaldischargeoffset) FROM cohort
