-- Each hospital's observed and expected deaths.
-- uses: encoded_stays, single_stays
SELECT hospitalid, count(*) AS stays, sum(died)::BIGINT AS deaths, sum(rate) AS expected_deaths,
    deaths / nullif(expected_deaths, 0) AS death_ratio
FROM (
    SELECT hospitalid, hospitaldischargestatus AS died,
        avg(hospitaldischargestatus) OVER (PARTITION BY apacheadmissiondx, age // 10) AS rate
    FROM encoded_stays SEMI JOIN single_stays USING (patientunitstayid)
    WHERE hospitaldischargestatus IN (0, 1)
)
GROUP BY hospitalid
