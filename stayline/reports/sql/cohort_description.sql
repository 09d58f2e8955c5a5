-- The cohort by hospital outcome and by whether a stay reaches the dataset.
-- uses: cohort, series_lengths
SELECT verdict = 'kept' AS in_dataset, hospitaldischargestatus,
    count(*) AS stays, count(*) FILTER (gender = 1) AS women,
    quantile_cont(age::DOUBLE, 0.25) AS age_q1, quantile_cont(age::DOUBLE, 0.5) AS age_median,
    quantile_cont(age::DOUBLE, 0.75) AS age_q3,
    quantile_cont(unitdischargeoffset::DOUBLE, 0.5) AS median_unit_minutes,
    avg(least(greatest(admissionheight, 100), 240)) FILTER (admissionheight NOTNULL) AS mean_height,
    avg(least(greatest(admissionweight, 30), 250)) FILTER (admissionweight NOTNULL) AS mean_weight
FROM cohort JOIN series_lengths USING (patientunitstayid)
GROUP BY ALL
