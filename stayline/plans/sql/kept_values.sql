-- The hourly values of the stays whose series has a usable length.
-- uses: hourly_values
FROM hourly_values
QUALIFY count(*) OVER (PARTITION BY patientunitstayid) BETWEEN 15 AND 200
