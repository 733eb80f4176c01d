WITH counted AS (
    SELECT count(*) AS judged, count(*) FILTER (price > 0) AS priced, count(*) FILTER (quantity > 0) AS sized,
           count(*) FILTER (side IN ('BUY', 'SELL')) AS sided, count(trade_id) AS identified,
           count(*) FILTER (trade_time <= ingested_at) AS timely
    FROM ranked_deliveries
    WHERE version_rank = 1
)
SELECT rule_name, rule_action, passed, judged - passed AS failed
FROM counted, LATERAL (
    VALUES ('valid_price', 'drop', priced),
           ('valid_quantity', 'drop', sized),
           ('valid_side', 'drop', sided),
           ('not_null_trade_id', 'drop', identified),
           ('event_before_or_eq_ingested', 'warn', timely)
) outcomes(rule_name, rule_action, passed)
