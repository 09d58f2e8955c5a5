-- The error of each fill strategy on the measured cells.
-- uses: clipped_cells
WITH guesses AS (
    SELECT itemname, itemvalue, low, high, 0::DOUBLE AS zero, normal,
        coalesce(lag(itemvalue) OVER course, normal) AS forward,
        coalesce(lead(itemvalue) OVER course, normal) AS back
    FROM clipped_cells JOIN measures USING (itemname)
    WHERE itemvalue IS NOT NULL
    WINDOW course AS (PARTITION BY patientunitstayid, itemname ORDER BY itemoffset)
), misses AS (
    SELECT itemname, strategy, least(greatest(guess, low), high) - itemvalue AS miss
    FROM guesses UNPIVOT (guess FOR strategy IN (zero, normal, forward, back))
)
SELECT itemname, strategy, count(*) AS cells, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse
FROM misses
GROUP BY ALL
