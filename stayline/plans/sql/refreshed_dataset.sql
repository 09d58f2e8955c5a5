-- The dataset after all loads, with what the loads since 2024 did to each stay.
-- uses: hourly_dataset, merged_cohort, measures
WITH placed AS (
    SELECT *, loadedat < TIMESTAMP '2024-01-01' AS early
    FROM annotated_events
    WHERE selected AND itemoffset IS NOT NULL AND patientunitstayid IS NOT NULL
), early_items AS (
    SELECT patientunitstayid, itemoffset, itemname,
        count(itemvalue) = count(*) AND itemname IN (SELECT itemname FROM measures) AS valued
    FROM placed
    WHERE early
    GROUP BY patientunitstayid, itemoffset, itemname
), early_minutes AS (
    SELECT patientunitstayid, itemoffset,
        bool_or(valued AND itemname <> 'glucose') OR lead(bool_or(valued AND itemname = 'glucose'))
            OVER (PARTITION BY patientunitstayid ORDER BY itemoffset) AS survives
    FROM early_items
    GROUP BY patientunitstayid, itemoffset
), early_series AS (
    SELECT patientunitstayid
    FROM early_minutes
    WHERE survives
    GROUP BY patientunitstayid
    HAVING count(DISTINCT itemoffset // 60) BETWEEN 15 AND 200
)
SELECT hourly_dataset.* REPLACE (merged_cohort.apacheadmissiondx AS apacheadmissiondx),
    CASE
        WHEN merged_cohort.action = 'inserted' OR patientunitstayid NOT IN (FROM early_series)
            THEN 'inserted'
        WHEN patientunitstayid IN (SELECT patientunitstayid FROM placed WHERE NOT early)
            THEN 'replaced'
        ELSE 'untouched'
    END AS action
FROM hourly_dataset JOIN merged_cohort USING (patientunitstayid)
