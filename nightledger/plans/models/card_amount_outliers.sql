-- Lines whose amount exceeds their card's median by more than ten median deviations.
-- uses: well_formed_lines
WITH amounts AS (
    SELECT card_num, amt, quantile_disc(amt, 0.5) OVER (PARTITION BY card_num) AS median_amt
    FROM (SELECT DISTINCT * FROM fct_transactions WHERE oper_result = 'SUCCESS' AND amt > 0)
),
profiles AS (
    SELECT card_num, median_amt,
        quantile_disc(abs(amt - median_amt), 0.5)::DECIMAL(18, 2) AS mad_amt
    FROM amounts
    GROUP BY card_num, median_amt
    HAVING count(*) >= 10
)
SELECT file_name, line_no, trans_id, card_num, amt, median_amt, mad_amt,
    (amt::DECIMAL(28, 2) - median_amt)::DOUBLE / mad_amt::DOUBLE AS score
FROM well_formed_lines JOIN profiles USING (card_num)
WHERE mad_amt > 0 AND amt > median_amt + 10 * mad_amt::DECIMAL(28, 2)
