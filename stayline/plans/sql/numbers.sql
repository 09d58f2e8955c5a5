-- Every typed value and age, with the number that it stands for, if any.
SELECT
    typed,
    try_cast(regexp_extract(
        typed,
        '^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?))[[:space:]]*$', 1, 'i'
    ) AS DOUBLE) AS number
FROM (
    SELECT labresult AS typed FROM lab
    UNION SELECT nursingchartvalue FROM nursecharting
    UNION SELECT age FROM patient
)
