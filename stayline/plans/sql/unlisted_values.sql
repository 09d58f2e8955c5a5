-- The hourly values of items that are none of the variables.
-- uses: shifted_observations, measures
WITH minutes AS (
    SELECT patientunitstayid, itemoffset, itemoffset // 60 AS bin,
        itemoffset = max(itemoffset) OVER (PARTITION BY patientunitstayid, bin) AS is_last
    FROM shifted_observations
), binned AS (
    SELECT patientunitstayid, bin AS itemoffset, itemname,
        coalesce(any_value(itemvalue) FILTER (is_last), avg(itemvalue)) AS itemvalue
    FROM resolved_events JOIN minutes USING (patientunitstayid, itemoffset)
    WHERE itemname NOT IN (SELECT itemname FROM measures)
    GROUP BY patientunitstayid, bin, itemname
)
FROM binned WHERE NOT isnan(itemvalue)
