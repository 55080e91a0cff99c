-- The lines that are transactions, with their place in the files.
-- uses: parsed_lines
SELECT
    fields[1] AS trans_id,
    try_cast(fields[2] AS TIMESTAMP) AS trans_date,
    nullif(fields[4], '') AS card_num,
    nullif(fields[5], '') AS oper_type,
    try_cast(replace(fields[3], ',', '.') AS DECIMAL(18, 2)) AS amt,
    nullif(fields[6], '') AS oper_result,
    nullif(fields[7], '') AS terminal,
    file_date, file_name, line_no
FROM parsed_lines
WHERE reason IS NULL
