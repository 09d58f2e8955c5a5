-- The correlation of every two variables.
-- uses: clipped_cells
WITH measured AS (
    SELECT a.itemname AS item_a, b.itemname AS item_b, a.itemvalue AS x, b.itemvalue AS y
    FROM clipped_cells AS a JOIN clipped_cells AS b USING (patientunitstayid, itemoffset)
    WHERE x IS NOT NULL AND y IS NOT NULL AND item_a < item_b
), expected AS (
    SELECT a.itemname AS item_a, b.itemname AS item_b
    FROM measures AS a JOIN measures AS b ON a.itemname < b.itemname
)
SELECT item_a, item_b, count(x) AS bins,
    if(max(x) - min(x) >= 1e-6 AND max(y) - min(y) >= 1e-6, corr(x, y), NULL) AS correlation
FROM expected LEFT JOIN measured USING (item_a, item_b)
GROUP BY ALL
