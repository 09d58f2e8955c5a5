-- Every stay with its age parsed, its categories coded and its missing values as null.
-- uses: missing_tokens, numbers
SELECT patient.* REPLACE (
    CASE WHEN uniquepid NOT IN (FROM missing_tokens) THEN uniquepid END AS uniquepid,
    CASE gender WHEN 'Female' THEN 1 WHEN 'Male' THEN 2 ELSE 0 END AS gender,
    CASE WHEN age = '> 89' THEN 90 ELSE coalesce(try_cast(trunc(number) AS INT), -1) END AS age,
    coalesce(list_position(
        ['Asian', 'African American', 'Caucasian', 'Hispanic', 'Native American'], ethnicity
    ), 0) AS ethnicity,
    CASE WHEN apacheadmissiondx NOT IN (FROM missing_tokens) THEN apacheadmissiondx ELSE 'nodx' END
        AS apacheadmissiondx,
    if(isnan(admissionheight), NULL, admissionheight) AS admissionheight,
    if(isnan(admissionweight), NULL, admissionweight) AS admissionweight,
    CASE hospitaldischargestatus WHEN 'Alive' THEN 0 WHEN 'Expired' THEN 1 ELSE 2 END
        AS hospitaldischargestatus,
    CASE unitdischargestatus WHEN 'Alive' THEN 0 WHEN 'Expired' THEN 1 ELSE 2 END
        AS unitdischargestatus
)
FROM patient LEFT JOIN numbers ON typed = age
