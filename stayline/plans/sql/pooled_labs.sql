-- Stands in for `lab`: the rows of the accepted deliveries.
-- uses: delivered_labs, accepted_files
SELECT *, NULL::BIGINT AS labid, NULL::TIMESTAMP AS loadedat
FROM delivered_labs SEMI JOIN accepted_files USING (filepath)
