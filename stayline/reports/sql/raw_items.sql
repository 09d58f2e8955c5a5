-- Every raw item, and what the extraction makes of it.
-- uses: annotated_events
SELECT source, itemlabel, raw_name, count(*) AS event_rows, count(itemvalue) AS numeric_rows,
    count(DISTINCT patientunitstayid) AS stays, bool_or(raw.selected) AS selected,
    max(raw.itemname) FILTER (raw.selected) AS itemname
FROM annotated_events AS raw
GROUP BY source, itemlabel, raw_name
