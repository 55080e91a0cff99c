-- The first well-formed line of each id that the fact does not hold.
-- uses: well_formed_lines
SELECT DISTINCT ON (trans_id) *
FROM well_formed_lines ANTI JOIN fct_transactions USING (trans_id)
ORDER BY trans_id, file_date, file_name, line_no
