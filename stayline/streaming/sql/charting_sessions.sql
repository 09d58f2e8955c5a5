-- Each stay's periods of charting without a pause of three hours.
-- uses: nurse_events
WITH minutes AS (
    SELECT patientunitstayid, itemoffset, count(*) AS charted,
        itemoffset - lag(itemoffset) OVER (PARTITION BY patientunitstayid ORDER BY itemoffset) AS gap
    FROM nurse_events
    WHERE patientunitstayid IS NOT NULL AND itemoffset IS NOT NULL
    GROUP BY patientunitstayid, itemoffset
), numbered AS (
    SELECT *, count(*) FILTER (gap >= 180)
        OVER (PARTITION BY patientunitstayid ORDER BY itemoffset) AS pauses
    FROM minutes
)
SELECT patientunitstayid, min(itemoffset) AS start_offset, max(itemoffset) AS end_offset,
    sum(charted)::BIGINT AS event_rows
FROM numbered
GROUP BY patientunitstayid, pauses
