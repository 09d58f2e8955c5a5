-- Where each glucose result lands when it is moved one row earlier.
-- uses: observations
SELECT patientunitstayid, itemoffset, glucose,
    lag(itemoffset) OVER (PARTITION BY patientunitstayid ORDER BY itemoffset) AS moved_to,
    itemoffset - moved_to AS minutes_early,
    CASE WHEN moved_to IS NULL THEN 'lost' WHEN moved_to // 60 = itemoffset // 60 THEN 'same_hour'
        ELSE 'earlier_hour' END AS fate
FROM observations
QUALIFY glucose IS NOT NULL
