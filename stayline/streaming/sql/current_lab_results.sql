-- The last revision of every lab result.
SELECT patientunitstayid, labresultoffset, labname, labid, labresultrevisedoffset, labresult
FROM lab
WHERE patientunitstayid IS NOT NULL AND labresultoffset IS NOT NULL AND labname IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patientunitstayid, labresultoffset, labname
    ORDER BY labresultrevisedoffset DESC NULLS LAST, labid DESC
) = 1
