-- Each entity's stock of keys for every day, as the sum of the gains and losses so far.
-- uses: history_rows
WITH distinct_rows AS (SELECT DISTINCT *, effective_from::DATE AS as_of_date FROM history_rows),
day_ends AS (
    SELECT entity, entity_key, as_of_date, count(*) AS new_rows,
        last(deleted_flg ORDER BY effective_from, deleted_flg) = 0 AS active
    FROM distinct_rows
    GROUP BY entity, entity_key, as_of_date
),
moves AS (
    SELECT *,
        lag(active, 1, false) OVER (PARTITION BY entity, entity_key ORDER BY as_of_date) AS was
    FROM day_ends
),
calendar AS (
    SELECT entity,
        unnest(generate_series(min(as_of_date), max(as_of_date), INTERVAL 1 DAY))::DATE
            AS as_of_date
    FROM distinct_rows
    GROUP BY entity
),
daily AS (
    SELECT entity, as_of_date, count(*) FILTER (active AND NOT was) AS gained,
        count(*) FILTER (was AND NOT active) AS lost, coalesce(sum(new_rows), 0)::BIGINT AS new_rows
    FROM calendar LEFT JOIN moves USING (entity, as_of_date)
    GROUP BY entity, as_of_date
)
SELECT entity, as_of_date,
    sum(gained - lost) OVER (PARTITION BY entity ORDER BY as_of_date)::BIGINT AS active_keys,
    gained, lost, new_rows
FROM daily
