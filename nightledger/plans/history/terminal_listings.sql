-- One row per terminal and day that lists it: the last of that day.
SELECT DISTINCT ON (terminal_id, file_date) * EXCLUDE (file_name, row_no)
FROM terminal_sheets
WHERE terminal_id IS NOT NULL
ORDER BY terminal_id, file_date, file_name DESC, row_no DESC
