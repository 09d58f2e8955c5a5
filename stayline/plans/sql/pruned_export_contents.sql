-- What the per-stay exports hold once the stays without a series are gone.
-- uses: export_contents, series_lengths
SELECT patientunitstayid, verdict <> 'kept' AS removed, if(verdict = 'kept', COLUMNS('_rows$'), 0)
FROM export_contents JOIN series_lengths USING (patientunitstayid)
