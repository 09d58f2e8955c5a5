-- The main vital signs over the last six clock hours.
-- uses: clipped_series
SELECT patientunitstayid, itemoffset, count(*) OVER recent AS window_bins,
    avg(heart_rate) OVER recent AS heart_rate_mean, max(heart_rate) OVER recent AS heart_rate_max,
    min(map_mmhg) OVER recent AS map_min, min(o2_saturation) OVER recent AS saturation_min,
    max(respiratory_rate) OVER recent AS respiratory_rate_max
FROM clipped_series
WINDOW recent AS (PARTITION BY patientunitstayid ORDER BY itemoffset RANGE 5 PRECEDING)
