-- Every line past a header, split into its fields, with the first fault that it has.
SELECT *,
    CASE
        WHEN coalesce(line_text, '') = '' THEN 'blank'
        WHEN len(fields) <> 7 THEN 'field_count'
        WHEN fields[1] = '' THEN 'missing_id'
        WHEN fields[2] LIKE '0000%'
            OR strftime(try_strptime(fields[2], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                IS DISTINCT FROM fields[2] THEN 'bad_date'
        WHEN NOT regexp_full_match(fields[3], '(-?[0-9]{1,16}(,[0-9]{1,2})?)?') THEN 'bad_amount'
    END AS reason
FROM (SELECT *, string_split(line_text, ';') AS fields FROM transaction_lines WHERE line_no > 1)
