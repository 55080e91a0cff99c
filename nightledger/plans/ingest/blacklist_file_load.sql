-- The stored entries, and those newer than everything on the lists of earlier days.
SELECT passport_num, entry_dt FROM fct_blacklist
UNION ALL
SELECT passport_num, entry_dt
FROM blacklist_sheets
QUALIFY entry_dt > greatest(
    $watermark,
    max(entry_dt) OVER (ORDER BY file_date GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
