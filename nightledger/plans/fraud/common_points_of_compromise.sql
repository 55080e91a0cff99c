-- Terminals that three or more cards visited in the two weeks before their first misuse.
-- uses: judged_transactions
WITH incidents AS (
    SELECT card_num, min(trans_date) AS incident
    FROM judged_transactions
    WHERE list_has_any(rules_met, [3, 4])
    GROUP BY card_num
),
visits AS (
    SELECT *,
        trans_date BETWEEN incident - INTERVAL 14 DAY AND incident - INTERVAL 1 HOUR AS suspect
    FROM fct_transactions LEFT JOIN incidents USING (card_num)
    WHERE card_num IS NOT NULL AND terminal IS NOT NULL
),
visited AS (
    SELECT terminal, count(DISTINCT card_num) AS cards,
        count(DISTINCT card_num) FILTER (suspect) AS victims,
        min(trans_date) FILTER (suspect) AS first_dt, max(trans_date) FILTER (suspect) AS last_dt
    FROM visits
    GROUP BY terminal
)
SELECT *,
    (
        SELECT count(DISTINCT card_num) FROM visits
        WHERE visits.terminal = visited.terminal AND incident IS NULL
            AND trans_date BETWEEN first_dt AND last_dt
    ) AS exposed_cards,
    victims / cards / (SELECT sum(victims) / sum(cards) FROM visited) AS lift
FROM visited
WHERE victims >= 3
