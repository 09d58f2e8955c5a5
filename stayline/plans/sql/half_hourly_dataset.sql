-- The dataset for ages 16 to 90 in half hours, filled forward, with glucose left in place.
-- uses: encoded_stays, annotated_events, measures
WITH members AS (
    FROM encoded_stays
    WHERE age BETWEEN 16 AND 90 AND uniquepid IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY uniquepid) = 1
), stays AS (
    SELECT patientunitstayid, gender, age, ethnicity,
        (dense_rank() OVER (ORDER BY first_seen) - 1)::INT AS apacheadmissiondx,
        least(greatest(coalesce(admissionheight, 170), 100), 240) AS admissionheight,
        hospitaladmitoffset,
        least(greatest(coalesce(admissionweight, 81), 30), 250) AS admissionweight,
        hospitaldischargestatus, unitdischargeoffset, unitdischargestatus
    FROM (
        SELECT *,
            min([filerow, patientunitstayid]) OVER (PARTITION BY apacheadmissiondx) AS first_seen
        FROM members
    )
), readings AS (
    SELECT patientunitstayid, itemoffset, itemoffset // 30 AS bin, itemname, max(itemvalue) AS reading
    FROM annotated_events SEMI JOIN measures USING (itemname)
    WHERE selected AND itemoffset IS NOT NULL
    GROUP BY ALL
    HAVING count(itemvalue) = count(*)
), bins AS (
    SELECT patientunitstayid, bin, max(itemoffset) AS last_minute
    FROM readings
    GROUP BY patientunitstayid, bin
    QUALIFY count(*) OVER (PARTITION BY patientunitstayid) BETWEEN 24 AND 400
), cells AS (
    SELECT patientunitstayid, bin, itemname, low, high, if(itemname = 'FiO2', 21, normal) AS fallback,
        coalesce(
            any_value(reading) FILTER (itemoffset = last_minute),
            nullif(avg(reading), 'NaN'::DOUBLE)
        ) AS binned
    FROM bins CROSS JOIN measures LEFT JOIN readings USING (patientunitstayid, bin, itemname)
    GROUP BY ALL
), filled AS (
    SELECT *,
        least(greatest(coalesce(last_value(binned IGNORE NULLS) OVER course, fallback), low), high)
            AS itemvalue
    FROM cells
    WINDOW course AS (PARTITION BY patientunitstayid, itemname ORDER BY bin)
), wide AS (
    SELECT patientunitstayid, bin AS itemoffset,
        max(itemvalue) FILTER (itemname = 'glucose') AS glucose,
        max(itemvalue) FILTER (itemname = 'Invasive BP Diastolic') AS invasive_bp_diastolic,
        max(itemvalue) FILTER (itemname = 'Invasive BP Systolic') AS invasive_bp_systolic,
        max(itemvalue) FILTER (itemname = 'O2 Saturation') AS o2_saturation,
        max(itemvalue) FILTER (itemname = 'Respiratory Rate') AS respiratory_rate,
        max(itemvalue) FILTER (itemname = 'Motor') AS motor,
        max(itemvalue) FILTER (itemname = 'Eyes') AS eyes,
        max(itemvalue) FILTER (itemname = 'MAP (mmHg)') AS map_mmhg,
        max(itemvalue) FILTER (itemname = 'Heart Rate') AS heart_rate,
        max(itemvalue) FILTER (itemname = 'GCS Total') AS gcs_total,
        max(itemvalue) FILTER (itemname = 'Verbal') AS verbal,
        max(itemvalue) FILTER (itemname = 'pH') AS ph,
        max(itemvalue) FILTER (itemname = 'FiO2') AS fio2,
        max(itemvalue) FILTER (itemname = 'Temperature (C)') AS temperature_c
    FROM filled
    GROUP BY ALL
)
FROM wide JOIN stays USING (patientunitstayid)
