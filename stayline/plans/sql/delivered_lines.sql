-- The non-empty lines of the delivered files, and each first line, split into fields.
WITH numbered AS (
    SELECT filepath, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT filepath,
            string_split_regex(regexp_replace(filetext, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM csv_files
    )
)
SELECT filepath, line_no,
    [
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^,]*)', 1)
    ] AS fields
FROM numbered
WHERE line <> '' OR line_no = 1
