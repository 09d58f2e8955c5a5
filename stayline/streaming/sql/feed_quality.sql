-- The daily volume and faults of each feed.
-- uses: annotated_events, measures
SELECT source, loadedat::DATE AS load_day, count(*) AS received,
    count(*) FILTER (raw.selected) AS selected,
    count(*) FILTER (raw.selected AND (patientunitstayid ISNULL OR itemoffset ISNULL)) AS unplaced,
    count(*) FILTER (raw.selected AND itemvalue IS NULL) AS no_value,
    count(*) FILTER (raw.selected AND itemvalue NOT BETWEEN low AND high) AS out_of_range
FROM annotated_events AS raw LEFT JOIN measures USING (itemname)
GROUP BY ALL
