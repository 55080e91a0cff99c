-- The malformed lines.
-- uses: parsed_lines
SELECT file_name, line_no, file_date, reason, line_text FROM parsed_lines WHERE reason IS NOT NULL
