-- The account history with the live rows of vanished accounts ended, and one tombstone for each.
-- uses: account_versions
WITH marked AS (
    SELECT *, id NOT IN (SELECT account FROM src_accounts) AS gone FROM account_versions
)
SELECT * REPLACE (strftime(effective_to, '%Y-%m-%d %H:%M:%S') AS effective_to)
FROM (
    SELECT account_num, valid_to, client, effective_from,
        CASE WHEN gone AND is_live
            THEN $run_time - INTERVAL 1 DAY ELSE effective_to END AS effective_to,
        deleted_flg
    FROM marked
    UNION ALL
    SELECT account_num, valid_to, client, $run_time, $open_end, 1
    FROM marked WHERE gone AND is_current
)
