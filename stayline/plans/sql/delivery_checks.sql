-- The state of each delivery's three files.
-- uses: delivered_headers
WITH expected AS (
    SELECT DISTINCT deliveryid, unnest(['patient.csv', 'lab.csv', 'nurseCharting.csv']) AS filename
    FROM csv_files
), judged AS (
    SELECT *,
        CASE WHEN filepath IS NULL THEN 'absent' WHEN is_empty THEN 'empty'
            WHEN lacking <> [] THEN 'bad_header' ELSE 'ok' END AS status
    FROM expected LEFT JOIN delivered_headers USING (deliveryid, filename)
)
SELECT deliveryid, filename, status,
    if(status = 'bad_header', array_to_string(lacking, ','), NULL) AS missing_columns,
    if(status = 'ok', count(*) FILTER (line_no > 1), NULL) AS data_lines,
    if(status = 'ok', count(*) FILTER (len(fields) < len(header)), NULL) AS short_lines,
    if(status = 'ok', count(*) FILTER (len(fields) > len(header)), NULL) AS rejected_lines
FROM judged LEFT JOIN delivered_lines USING (filepath)
GROUP BY deliveryid, filename, status, lacking
