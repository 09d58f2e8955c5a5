-- The hourly values with the stays' demographics.
-- uses: hourly_values, demographics
FROM hourly_values JOIN demographics USING (patientunitstayid)
