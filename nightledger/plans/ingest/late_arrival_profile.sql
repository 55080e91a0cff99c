-- Lines by the days between their own date and their file's.
-- uses: well_formed_lines
SELECT (file_date - trans_date::DATE)::INT AS delay_days, count(*) AS lines,
    coalesce(sum(amt), 0)::DECIMAL(28, 2) AS total_amt,
    sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS share_arrived
FROM well_formed_lines
GROUP BY delay_days
