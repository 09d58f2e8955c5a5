-- The typed rows of every delivered nurseCharting.csv.
-- uses: delivered_cells
SELECT
    filepath,
    line_no,
    max(as_bigint) FILTER (name = 'patientunitstayid') AS patientunitstayid,
    max(as_bigint) FILTER (name = 'nursingchartoffset') AS nursingchartoffset,
    max(as_text) FILTER (name = 'nursingchartcelltypevallabel') AS nursingchartcelltypevallabel,
    max(as_text) FILTER (name = 'nursingchartcelltypevalname') AS nursingchartcelltypevalname,
    max(as_text) FILTER (name = 'nursingchartvalue') AS nursingchartvalue
FROM delivered_cells
WHERE filename = 'nurseCharting.csv'
GROUP BY ALL
