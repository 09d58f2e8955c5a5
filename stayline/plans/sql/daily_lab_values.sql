-- Six further lab tests per stay and day.
-- uses: numbers
WITH resolved AS (
    SELECT patientunitstayid, labresultoffset AS itemoffset, labname,
        last(number ORDER BY number NULLS LAST) AS number
    FROM lab LEFT JOIN numbers ON typed = labresult
    WHERE patientunitstayid IS NOT NULL AND labresultoffset IS NOT NULL
    GROUP BY ALL
), minutes AS (
    SELECT patientunitstayid, itemoffset,
        max(number) FILTER (labname = 'sodium') AS sodium,
        max(number) FILTER (labname = 'potassium') AS potassium,
        max(number) FILTER (labname = 'creatinine') AS creatinine,
        max(number) FILTER (labname = 'lactate') AS lactate,
        max(number) FILTER (labname = 'platelets') AS platelets,
        max(number) FILTER (labname = 'albumin') AS albumin
    FROM resolved
    GROUP BY ALL
)
SELECT patientunitstayid, itemoffset // 1440 AS lab_day,
    coalesce(
        arg_max_null(COLUMNS(* EXCLUDE (patientunitstayid, itemoffset)), itemoffset),
        nullif(avg(COLUMNS(* EXCLUDE (patientunitstayid, itemoffset))), 'NaN'::DOUBLE)
    )
FROM minutes
WHERE coalesce(sodium, potassium, creatinine, lactate, platelets, albumin) IS NOT NULL
GROUP BY ALL
