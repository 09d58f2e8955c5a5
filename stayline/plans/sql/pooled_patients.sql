-- Stands in for `patient`: of the accepted deliveries' single adult lines, each stay's first.
-- uses: delivered_patients, accepted_files
WITH single_lines AS (
    SELECT *, row_number() OVER (ORDER BY filepath, line_no) AS filerow
    FROM delivered_patients SEMI JOIN accepted_files USING (filepath)
    WHERE patientunitstayid IS NOT NULL AND uniquepid IS NOT NULL
        AND trunc(try_cast(regexp_extract(
            age, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?)[[:space:]]*$', 1, 'i'
        ) AS DOUBLE)) BETWEEN 18 AND 89
    QUALIFY count(*) OVER (PARTITION BY uniquepid) = 1
)
FROM single_lines
QUALIFY filerow = min(filerow) OVER (PARTITION BY patientunitstayid)
