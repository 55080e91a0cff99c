-- The lines that bring a new id.
-- uses: unseen_lines
SELECT * EXCLUDE (file_date) FROM unseen_lines
