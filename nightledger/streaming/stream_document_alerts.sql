-- Lines whose current holder's passport or contract was void at their time.
-- uses: well_formed_lines, holders_now
SELECT *
FROM (
    SELECT file_name, line_no, trans_id, trans_date AS event_dt, card_num,
        CASE
            WHEN passport_valid_to < trans_date OR EXISTS (
                FROM fct_blacklist AS entry
                WHERE entry.passport_num = holder.passport_num AND entry_dt <= trans_date
            ) THEN 1
            WHEN valid_to < trans_date THEN 2
        END AS rule_no,
        passport_num AS passport, phone
    FROM well_formed_lines JOIN holders_now AS holder USING (card_num)
)
WHERE rule_no IS NOT NULL
