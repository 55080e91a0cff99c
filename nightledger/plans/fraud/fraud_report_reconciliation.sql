-- The events of the nightly report against those found by judging at transaction time.
-- uses: fraud_report, fraud_report_as_of
WITH nightly AS (
    SELECT event_dt, [passport] AS holder, rule_no, count(*) AS lines FROM fraud_report GROUP BY ALL
),
at_the_time AS (
    SELECT DISTINCT event_dt, [passport] AS holder, rule_no, true AS holds FROM fraud_report_as_of
)
SELECT event_dt::DATE AS trans_day, rule_no, coalesce(sum(lines), 0)::BIGINT AS report_lines,
    count(lines) FILTER (holds) AS confirmed,
    count(*) FILTER (holds IS NULL) AS unconfirmed,
    count(*) FILTER (lines IS NULL) AS missed
FROM nightly FULL JOIN at_the_time USING (event_dt, holder, rule_no)
GROUP BY trans_day, rule_no
