-- The typed rows of every delivered lab.csv.
-- uses: delivered_cells
SELECT
    filepath,
    line_no,
    max(as_bigint) FILTER (name = 'patientunitstayid') AS patientunitstayid,
    max(as_bigint) FILTER (name = 'labresultoffset') AS labresultoffset,
    max(as_text) FILTER (name = 'labname') AS labname,
    max(as_text) FILTER (name = 'labresult') AS labresult
FROM delivered_cells
WHERE filename = 'lab.csv'
GROUP BY ALL
