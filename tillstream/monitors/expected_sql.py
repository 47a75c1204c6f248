"""DuckDB batch queries that define each monitor's expected output after all messages are processed."""

from tillstream.sql_terms import HAS_CARD, MESSAGES, select_payloads, total

_CARD_TRANSACTIONS_SQL = (
    f"SELECT * FROM ({MESSAGES}) WHERE {HAS_CARD} AND moment IS NOT NULL"
)

DAILY_TOTALS_SQL = f"""
SELECT txn_date, coalesce(merchant_state, '') AS merchant_state, count(*) AS txn_count,
    count(*) - count(usd) AS missing_amounts, {total("usd * 24000")} AS local_amount
FROM ({MESSAGES}) WHERE is_fraud = 'No' AND txn_date IS NOT NULL
GROUP BY 1, 2
"""

LATEST_PER_CARD_SQL = f"""
SELECT user_id, card, moment AS last_moment, merchant_name AS last_merchant, usd AS last_usd,
    count(*) OVER same_card AS txn_count, count(*) FILTER (is_fraud = 'Yes') OVER same_card AS fraud_count
FROM ({_CARD_TRANSACTIONS_SQL})
WINDOW same_card AS (PARTITION BY user_id, card)
QUALIFY row_number() OVER (same_card ORDER BY moment DESC, msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
"""

ARRIVAL_DELAYS_SQL = f"""
SELECT msg_ts::DATE AS arrival_date, count(*) AS messages, count(delay) AS timed,
    count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 3600) AS over_1h,
    count(*) FILTER (delay > 86400) AS over_1d, max(delay) AS max_delay_s
FROM (SELECT msg_ts, floor((epoch_us(msg_ts) - epoch_us(moment)) / 1e6)::BIGINT AS delay FROM ({MESSAGES}))
GROUP BY 1
"""

REOPENED_PERIODS_SQL = f"""
SELECT date_trunc('month', txn_date)::DATE AS month_start, count(*) AS late_count,
    {total("usd")} AS late_usd, max(msg_ts) AS last_arrival
FROM ({MESSAGES}) WHERE is_fraud = 'No' AND msg_ts >= month_start + INTERVAL 1 MONTH
GROUP BY 1
"""

CARD_BURSTS_SQL = f"""
SELECT user_id, card, time_bucket(INTERVAL 15 MINUTE, moment) - to_minutes(earlier) AS window_start,
    count(*) AS txn_count, {total("usd")} AS total_usd
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM ({_CARD_TRANSACTIONS_SQL}))
GROUP BY 1, 2, 3 HAVING count(*) >= 4
"""

FRAUD_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY user_id, card ORDER BY moment) + INTERVAL 24 HOUR AS opens
    FROM ({_CARD_TRANSACTIONS_SQL}) WHERE is_fraud = 'Yes'
)
SELECT user_id, card, min(moment) AS first_moment, max(moment) AS last_moment, count(*) AS txn_count,
    {total("usd")} AS total_usd
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id, card ORDER BY moment) AS episode FROM marked)
GROUP BY user_id, card, episode
"""

CHARGES_AFTER_FRAUD_SQL = f"""
WITH uses AS ({_CARD_TRANSACTIONS_SQL})
SELECT charge.msg_partition, charge.msg_offset, user_id, card, charge.moment,
    count(*) AS fraud_count, max(fraud.moment) AS last_fraud_moment
FROM uses AS charge JOIN uses AS fraud USING (user_id, card)
WHERE charge.is_fraud = 'No' AND fraud.is_fraud = 'Yes'
    AND fraud.moment BETWEEN charge.moment - INTERVAL 7 DAY AND charge.moment
GROUP BY ALL
"""

FIRST_VISITS_SQL = f"""
WITH history AS (SELECT user_id, merchant_name FROM card_transactions WHERE is_fraud = 'No')
SELECT msg_partition, msg_offset, user_id, merchant_name, usd, history_rows,
    EXISTS (FROM history WHERE history.merchant_name = message.merchant_name) AS merchant_known
FROM ({MESSAGES}) AS message
JOIN (SELECT user_id, count(*) AS history_rows FROM history GROUP BY 1) USING (user_id)
ANTI JOIN history USING (user_id, merchant_name)
WHERE user_id <> '' AND merchant_name <> ''
"""

SURVIVING_MESSAGES_SQL = (
    f"SELECT msg_partition, msg_offset, msg_ts FROM ({select_payloads('txn_messages')})"
)

OFFSET_GAPS_SQL = f"""
SELECT msg_partition, lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count, msg_ts AS resumed_at
FROM ({SURVIVING_MESSAGES_SQL}) QUALIFY missing_count > 0
"""
