-- Each variable's ten commonest texts that are no number.
-- uses: annotated_events, measures
SELECT itemname,
    row_number() OVER (PARTITION BY itemname ORDER BY count(*) DESC, raw_value)::INT AS place,
    raw_value, count(*) AS occurrences
FROM annotated_events SEMI JOIN measures USING (itemname)
WHERE selected AND itemvalue IS NULL AND raw_value NOT IN (FROM missing_tokens)
GROUP BY itemname, raw_value
QUALIFY place <= 10
