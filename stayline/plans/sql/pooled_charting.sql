-- Stands in for `nursecharting`: the rows of the accepted deliveries.
-- uses: delivered_charting, accepted_files
SELECT *, NULL::BIGINT AS nursingchartid, NULL::TIMESTAMP AS loadedat
FROM delivered_charting SEMI JOIN accepted_files USING (filepath)
