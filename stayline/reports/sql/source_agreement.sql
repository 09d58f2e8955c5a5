-- The differences between the two sources of a merged variable in the same minute.
-- uses: annotated_events, single_stays, measures
WITH sides AS (
    SELECT patientunitstayid, itemoffset, itemname,
        coalesce(if(
            itemname = 'MAP (mmHg)',
            itemlabel = 'Arterial Line MAP (mmHg)',
            raw_name IN ('Non-Invasive BP Systolic', 'Non-Invasive BP Diastolic', 'Temperature (F)',
                'bedside glucose')
        ), false) AS is_a,
        max(itemvalue) AS largest
    FROM annotated_events
    SEMI JOIN single_stays USING (patientunitstayid)
    JOIN measures USING (itemname)
    WHERE selected AND itemvalue BETWEEN low AND high
    GROUP BY ALL
), paired AS (
    SELECT itemname, a.largest - b.largest AS difference
    FROM sides AS a JOIN sides AS b USING (patientunitstayid, itemoffset, itemname)
    WHERE a.is_a AND NOT b.is_a
)
SELECT itemname, count(*) AS pairs, avg(difference) AS mean_difference,
    avg(abs(difference)) AS mean_abs_difference, count(*) FILTER (difference > 0.001) AS a_higher,
    count(*) FILTER (difference < -0.001) AS b_higher
FROM paired
GROUP BY itemname
