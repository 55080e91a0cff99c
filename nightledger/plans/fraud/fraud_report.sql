-- The nightly report without its wall-clock column, from the wide join actually built and sorted.
-- uses: rule_labels
WITH wide AS (
    SELECT t.*, card.card_num AS stored_card, account.valid_to, place.terminal_city AS city,
        client.passport_num, client.passport_valid_to, client.phone, entry.entry_dt,
        concat(client.last_name, ' ', client.first_name, ' ', client.patronymic) AS fio,
        row_number() OVER (
            ORDER BY t.trans_date, t,
                card.effective_from, card.deleted_flg, card.effective_to, card,
                account.effective_from, account.deleted_flg, account.effective_to, account,
                client.effective_from, client.deleted_flg, client.effective_to,
                client.last_name, client.first_name, client.patronymic, client.date_of_birth,
                client.passport_num, client.passport_valid_to, client.phone,
                place.effective_from, place.deleted_flg, place.effective_to, place
        ) AS row_no
    FROM fct_transactions AS t
    LEFT JOIN dim_terminals_hist AS place ON place.terminal_id = t.terminal
    LEFT JOIN dim_cards_hist AS card ON rtrim(card.card_num, ' ') = t.card_num
    LEFT JOIN dim_accounts_hist AS account ON account.account_num = card.account_num
    LEFT JOIN dim_clients_hist AS client ON client.client_id = account.client
    LEFT JOIN fct_blacklist AS entry ON entry.passport_num = client.passport_num
),
pointing AS MATERIALIZED (
    SELECT *,
        lag(row_no) OVER (PARTITION BY card_num ORDER BY row_no) AS previous_no,
        lag(row_no) OVER same_stored_card AS preceding_no,
        lead(row_no) OVER same_stored_card AS next_no
    FROM wide
    WINDOW same_stored_card AS (PARTITION BY stored_card ORDER BY row_no)
),
flagged AS (
    SELECT this.*,
        list_position([
            this.entry_dt IS NOT NULL OR this.passport_valid_to < $run_time,
            this.valid_to < $run_time,
            this.city <> coalesce(later.city, 'нет данных')
                AND coalesce(later.trans_date, '5999-12-31') < this.trans_date + INTERVAL 1 HOUR,
            [one.oper_result, two.oper_result, this.oper_result] = ['REJECT', 'REJECT', 'SUCCESS']
                AND coalesce(one.amt, 0) > coalesce(two.amt, 0) AND coalesce(two.amt, 0) > this.amt
                AND this.trans_date < one.trans_date + INTERVAL 20 MINUTE
        ], true) AS rule_no
    FROM pointing AS this
    LEFT JOIN pointing AS later ON later.row_no = this.next_no
    LEFT JOIN pointing AS two ON two.row_no = this.previous_no
    LEFT JOIN pointing AS earlier ON earlier.row_no = this.preceding_no
    LEFT JOIN pointing AS one ON one.row_no = earlier.previous_no
)
SELECT trans_date AS event_dt, passport_num AS passport, fio, phone, rule_no, event_type
FROM flagged JOIN rule_labels USING (rule_no)
