-- Every live card with its account and holder.
-- uses: holders_now
SELECT card_num, account_num, valid_to, client_id, fio, passport_num, phone, blacklisted
FROM holders_now
