-- Every transaction with the versions that held at its time.
-- uses: linked_then
SELECT trans_id, trans_date, card_num, amt, account_num, valid_to, client_id, passport_num, phone,
    city AS terminal_city, blacklisted
FROM linked_then
