-- Passports that only the newest list, or only the warehouse, has.
-- uses: client_versions
WITH newest AS (
    SELECT * FROM blacklist_sheets WHERE file_date = (SELECT max(file_date) FROM blacklist_sheets)
),
findings AS (
    SELECT passport_num, 'lifted' AS finding, min(entry_dt) AS entry_dt
    FROM fct_blacklist ANTI JOIN newest USING (passport_num)
    GROUP BY passport_num
    UNION ALL
    SELECT passport_num, CASE WHEN max(entry_dt) > $watermark THEN 'pending' ELSE 'missed' END,
        min(entry_dt)
    FROM newest ANTI JOIN fct_blacklist USING (passport_num)
    GROUP BY passport_num
)
SELECT *,
    (SELECT count(*) FROM client_versions AS v WHERE is_current AND v.passport_num = f.passport_num)
        AS holders
FROM findings AS f
WHERE passport_num IS NOT NULL
