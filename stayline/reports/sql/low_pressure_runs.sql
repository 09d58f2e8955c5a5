-- The runs of mean arterial pressure below 65.
-- uses: plausible_readings
WITH marked AS (
    SELECT *,
        lag(itemvalue) OVER course < 65 AND itemoffset - lag(itemoffset) OVER course <= 120
            AS continues
    FROM plausible_readings
    WHERE itemname = 'MAP (mmHg)'
    WINDOW course AS (PARTITION BY patientunitstayid ORDER BY itemoffset)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
        OVER (PARTITION BY patientunitstayid ORDER BY itemoffset) AS run
    FROM marked
    WHERE itemvalue < 65
)
SELECT patientunitstayid, run::INT AS episode, min(itemoffset) AS start_offset,
    max(itemoffset) AS end_offset, count(*) AS readings, min(itemvalue) AS lowest
FROM numbered
GROUP BY ALL
