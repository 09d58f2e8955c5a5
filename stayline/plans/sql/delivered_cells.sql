-- Every field of the accepted lines, under its column's name, read as each possible type.
-- uses: delivered_headers, missing_tokens
SELECT filepath, filename, line_no, name,
    CASE WHEN field NOT IN (FROM missing_tokens) THEN field END AS as_text,
    CASE WHEN field SIMILAR TO '[+-]?[0-9]+' THEN try_cast(field AS BIGINT) END AS as_bigint,
    try_cast(as_bigint AS INT) AS as_int,
    try_cast(regexp_extract(
        field,
        '^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?))[[:space:]]*$', 1, 'i'
    ) AS DOUBLE) AS as_double
FROM (
    SELECT filepath, filename, line_no, unnest(header) AS name, unnest(fields) AS field
    FROM delivered_lines JOIN delivered_headers USING (filepath)
    WHERE line_no > 1 AND lacking = [] AND len(fields) <= len(header)
)
