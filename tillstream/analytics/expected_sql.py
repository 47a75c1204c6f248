"""DuckDB reference queries defining the expected analytics results, written for clarity over performance."""

from tillstream.sql_terms import (
    HAS_CARD,
    REPORT_ROWS,
    SPACED_MESSAGES,
    TRANSACTIONS,
    try_cast_number,
    total,
    try_make_date,
)

_DATED_REPORT_SQL = f"""
SELECT *, {try_make_date("parts[3]", "parts[2]", "parts[1]")} AS day, date_trunc('month', day)::DATE AS month_start,
    {try_cast_number("amount", "DECIMAL(18,2)")} AS value
FROM (SELECT *, string_split(transaction_date, '/') AS parts FROM ({REPORT_ROWS}))
WHERE len(parts) = 3 AND day IS NOT NULL"""
_TIMESTAMPED_CARD_TXNS_SQL = (
    f"SELECT * FROM ({TRANSACTIONS}) WHERE {HAS_CARD} AND moment IS NOT NULL"
)
_DATED_CARD_TXNS_SQL = f"""
SELECT *, date_trunc('month', txn_date)::DATE AS month_start
FROM ({TRANSACTIONS}) WHERE {HAS_CARD} AND txn_date IS NOT NULL"""
_CHARGE_KEY = "user_id, card, merchant_name, usd"

_SPEND_AGGREGATES = f"count(*) AS txn_count, count(*) - count(value) AS missing_amounts, {total('value')} AS total_amount"
SPEND_ROLLUP_SQL = f"""
WITH dated AS ({_DATED_REPORT_SQL})
SELECT 'day' AS grain, strftime(day, '%Y-%m-%d') AS period_name, {_SPEND_AGGREGATES} FROM dated GROUP BY 2
UNION ALL SELECT 'month', strftime(day, '%Y-%m'), {_SPEND_AGGREGATES} FROM dated GROUP BY 2
UNION ALL SELECT 'year', strftime(day, '%Y'), {_SPEND_AGGREGATES} FROM dated GROUP BY 2
UNION ALL SELECT 'all', 'all', {_SPEND_AGGREGATES} FROM dated
"""

TOP_CITIES_SQL = f"""
SELECT month_start,
    row_number() OVER (
        PARTITION BY month_start ORDER BY {total("value")} DESC, merchant_city, merchant_state NULLS LAST
    )::INT AS city_rank,
    merchant_city, merchant_state, count(*) AS txn_count, {total("value")} AS total_amount
FROM ({_DATED_REPORT_SQL}) WHERE merchant_city <> 'ONLINE'
GROUP BY month_start, merchant_city, merchant_state QUALIFY city_rank <= 10
"""

STATE_GROWTH_SQL = f"""
WITH months AS (
    SELECT coalesce(merchant_state, '') AS merchant_state, month_start, {total("value")} AS total_amount
    FROM ({_DATED_REPORT_SQL}) GROUP BY 1, 2
)
SELECT this.*, previous.total_amount AS previous_amount,
    CASE WHEN previous_amount > 0 THEN (this.total_amount - previous_amount) / previous_amount END AS growth,
    sum(this.total_amount) OVER (
        PARTITION BY this.merchant_state, year(this.month_start) ORDER BY this.month_start
    )::DECIMAL(28,2) AS year_to_date
FROM months AS this LEFT JOIN months AS previous
    ON previous.merchant_state = this.merchant_state AND previous.month_start + INTERVAL 1 MONTH = this.month_start
"""

BUSY_HOURS_SQL = f"""
WITH uses AS (
    SELECT *, isodow(day) AS weekday_no, TRY_CAST(split_part(txn_time, ':', 1) AS INT) AS hour_no
    FROM ({_DATED_REPORT_SQL}) WHERE regexp_full_match(txn_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:00')
)
SELECT hours.*, count(day) AS txn_count, count(*) FILTER (merchant_city = 'ONLINE') AS online_count,
    {total("value")} AS total_amount
FROM (SELECT (range // 24 + 1)::INT AS weekday_no, (range % 24)::INT AS hour_no FROM range(168)) AS hours
LEFT JOIN uses USING (weekday_no, hour_no) GROUP BY ALL
"""

MERCHANT_MONTHS_SQL = f"""
SELECT merchant_name, TRY_CAST(txn_year AS INT) AS txn_year, TRY_CAST(txn_month AS INT) AS txn_month,
    count(*) AS txn_count, {total("usd", "usd > 0")} AS charged_usd, {total("-usd", "usd < 0")} AS refunded_usd,
    count(nullif(errors, '')) AS error_count, count(DISTINCT nullif(merchant_city, '')) AS city_count
FROM ({SPACED_MESSAGES})
WHERE merchant_name <> '' AND regexp_full_match(txn_year, '[0-9]{{4}}')
    AND regexp_full_match(txn_month, '[0-9]{{1,2}}') AND TRY_CAST(txn_month AS INT) BETWEEN 1 AND 12
GROUP BY 1, 2, 3
"""

MERCHANT_ERRORS_SQL = f"""
WITH sales AS (
    SELECT merchant_name, count(*) OVER (PARTITION BY merchant_name) AS txn_count,
        list_distinct([trim(piece, ' ') FOR piece IN string_split(errors, ',')]) AS error_names
    FROM ({SPACED_MESSAGES}) WHERE merchant_name <> ''
)
SELECT merchant_name, error_name, count(*) AS error_count, txn_count, count(*) / txn_count AS error_rate
FROM (SELECT *, unnest(error_names) AS error_name FROM sales) WHERE error_name <> ''
GROUP BY merchant_name, error_name, txn_count
"""

FRAUD_RATES_SQL = f"""
SELECT grouping(channel, category, place)::INT AS rolled_up, coalesce(channel, '') AS use_chip,
    coalesce(category, '') AS mcc, coalesce(place, '') AS merchant_state, count(*) AS txn_count,
    count(*) FILTER (is_fraud = 'Yes') AS fraud_count, fraud_count / txn_count AS fraud_rate,
    {total("usd", "is_fraud = 'Yes'")} AS fraud_usd
FROM (
    SELECT coalesce(use_chip, '') AS channel, coalesce(mcc, '') AS category,
        coalesce(merchant_state, '') AS place, is_fraud, usd
    FROM ({TRANSACTIONS}) WHERE is_fraud IN ('Yes', 'No')
)
GROUP BY CUBE (channel, category, place) HAVING count(*) > 0
"""

MONTHLY_STATEMENTS_SQL = f"""
WITH billed AS (FROM ({_DATED_CARD_TXNS_SQL}) WHERE usd IS NOT NULL AND is_fraud IS DISTINCT FROM 'Yes'),
calendar AS (
    SELECT user_id, card,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM billed GROUP BY 1, 2
)
SELECT user_id, card, month_start, count(usd) AS txn_count,
    {total("usd", "usd > 0")} AS charged_usd, {total("-usd", "usd < 0")} AS refunded_usd,
    sum({total("usd")}) OVER (PARTITION BY user_id, card ORDER BY month_start)::DECIMAL(28,2) AS running_usd
FROM calendar LEFT JOIN billed USING (user_id, card, month_start) GROUP BY 1, 2, 3
"""

MATCHED_REFUNDS_SQL = f"""
WITH uses AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({_TIMESTAMPED_CARD_TXNS_SQL}) WHERE merchant_name <> '')
SELECT refund.user_id, refund.card, refund.merchant_name, refund.moment AS refund_moment, refund.usd AS refund_usd,
    max(purchase.moment) AS purchase_moment, count(purchase.moment) AS candidate_count
FROM (FROM uses WHERE usd < 0) AS refund LEFT JOIN uses AS purchase
    ON purchase.user_id = refund.user_id AND purchase.card = refund.card
    AND purchase.merchant_name = refund.merchant_name AND purchase.usd = -refund.usd
    AND purchase.moment BETWEEN refund.moment - INTERVAL 90 DAY AND refund.moment
GROUP BY refund.row_no, 1, 2, 3, 4, 5
"""

SUBSCRIPTIONS_SQL = f"""
WITH charges AS (
    SELECT *, month_start - to_months(dense_rank() OVER (PARTITION BY {_CHARGE_KEY} ORDER BY month_start)) AS run
    FROM ({_DATED_CARD_TXNS_SQL}) WHERE is_fraud = 'No' AND usd > 0 AND merchant_name <> ''
)
SELECT {_CHARGE_KEY}, min(month_start) AS first_month, max(month_start) AS last_month,
    count(DISTINCT month_start)::INT AS month_count, count(*) AS charge_count
FROM charges GROUP BY {_CHARGE_KEY}, run HAVING month_count >= 3
"""

DOUBLE_CHARGES_SQL = f"""
WITH charges AS (
    SELECT DISTINCT {_CHARGE_KEY}, moment FROM ({_TIMESTAMPED_CARD_TXNS_SQL})
    WHERE usd > 0 AND merchant_name <> '' AND coalesce(errors, '') = ''
), marked AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY {_CHARGE_KEY} ORDER BY moment) + INTERVAL 10 MINUTE AS opens
    FROM charges
)
SELECT {_CHARGE_KEY}, min(moment) AS first_moment, max(moment) AS last_moment, count(*) AS charge_count,
    (usd * (count(*) - 1))::DECIMAL(28,2) AS excess_usd
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {_CHARGE_KEY} ORDER BY moment) AS chain FROM marked)
GROUP BY {_CHARGE_KEY}, chain HAVING count(*) > 1
"""

TRAILING_ACTIVITY_SQL = f"""
SELECT DISTINCT user_id, card, moment, count(*) OVER last_hour AS count_1h, count(*) OVER last_day AS count_24h,
    coalesce(sum(usd) OVER last_day, 0)::DECIMAL(28,2) AS usd_24h,
    count(DISTINCT nullif(merchant_name, '')) OVER last_day AS merchants_24h,
    date_diff('minute', max(moment) OVER earlier, moment) AS minutes_since_last
FROM ({_TIMESTAMPED_CARD_TXNS_SQL})
WINDOW history AS (PARTITION BY user_id, card ORDER BY moment),
    last_hour AS (history RANGE INTERVAL 59 MINUTE PRECEDING),
    last_day AS (history RANGE INTERVAL 1439 MINUTE PRECEDING),
    earlier AS (history RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
"""

STATE_HOPS_SQL = f"""
WITH sightings AS (
    SELECT DISTINCT user_id, card, moment,
        translate(merchant_state, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS to_state
    FROM ({_TIMESTAMPED_CARD_TXNS_SQL}) WHERE merchant_state <> '' AND use_chip IN ('Chip', 'Swipe')
)
SELECT *, lag(to_state) OVER trail AS from_state,
    date_diff('minute', lag(moment) OVER trail, moment)::INT AS minutes_apart
FROM sightings WINDOW trail AS (PARTITION BY user_id, card ORDER BY moment, to_state)
QUALIFY from_state <> to_state AND minutes_apart <= 60
"""

PURCHASE_OUTLIERS_SQL = f"""
WITH centred AS (
    SELECT user_id, card, merchant_name, is_fraud, usd,
        median(usd::DECIMAL(18,4)) OVER (PARTITION BY user_id) AS median_usd
    FROM ({TRANSACTIONS}) WHERE user_id <> '' AND usd > 0 QUALIFY count(*) OVER (PARTITION BY user_id) >= 20
)
SELECT *, median(abs(usd - median_usd)) OVER (PARTITION BY user_id)::DECIMAL(18,4) AS mad_usd
FROM centred QUALIFY mad_usd > 0 AND usd > median_usd + 10 * mad_usd
"""

POINTS_OF_COMPROMISE_SQL = f"""
WITH uses AS (
    SELECT *, min(moment) FILTER (is_fraud = 'Yes') OVER (PARTITION BY user_id, card) AS first_fraud
    FROM ({_TIMESTAMPED_CARD_TXNS_SQL})
)
SELECT merchant_name,
    count(DISTINCT (user_id, card)) FILTER (moment < first_fraud AND moment >= first_fraud - INTERVAL 30 DAY)
        AS exposed_cards,
    count(DISTINCT (user_id, card)) AS visiting_cards, exposed_cards / visiting_cards AS exposed_share
FROM uses WHERE is_fraud = 'No' AND merchant_name <> '' GROUP BY 1 HAVING exposed_cards >= 2
"""

FRAUD_RINGS_SQL = f"""
WITH RECURSIVE abuses AS MATERIALIZED (
    SELECT DISTINCT user_id, card, dense_rank() OVER (ORDER BY user_id, card) AS id, merchant_name, month_start
    FROM ({_DATED_CARD_TXNS_SQL}) WHERE is_fraud = 'Yes' AND merchant_name <> ''
), links AS MATERIALIZED (
    SELECT DISTINCT one.id, other.id AS neighbour
    FROM abuses AS one JOIN abuses AS other USING (merchant_name, month_start)
), reached(id, origin) AS (
    SELECT id, id FROM abuses
    UNION SELECT neighbour, origin FROM reached JOIN links USING (id) WHERE origin < neighbour
)
SELECT DISTINCT user_id, card, arg_min(user_id, id) OVER ring AS ring_user_id, arg_min(card, id) OVER ring AS ring_card,
    count(DISTINCT id) OVER ring AS ring_cards, count(DISTINCT merchant_name) OVER ring AS ring_merchants
FROM abuses JOIN (SELECT id, min(origin) AS least_id FROM reached GROUP BY 1) USING (id)
WINDOW ring AS (PARTITION BY least_id)
"""

RISK_SCORES_SQL = f"""
WITH RECURSIVE links AS (
    SELECT ['card', user_id, card] AS holder, ['merchant', merchant_name, ''] AS shop,
        count(*) FILTER (is_fraud = 'Yes') > 0 AS has_fraud
    FROM card_transactions WHERE {HAS_CARD} AND merchant_name <> '' GROUP BY 1, 2
), edges AS MATERIALIZED (
    SELECT holder AS node, shop AS neighbour, has_fraud FROM links UNION ALL SELECT shop, holder, false FROM links
), nodes AS MATERIALIZED (
    SELECT node, count(*) AS degree,
        CASE WHEN bool_or(has_fraud) THEN 1 / sum(bool_or(has_fraud)::INT) OVER () ELSE 0 END AS base
    FROM edges GROUP BY 1
), walk(step, node, degree, score) AS (
    SELECT 0, node, degree, base FROM nodes
    UNION ALL
    SELECT step + 1, nodes.node, nodes.degree, 0.15 * base + 0.85 * sum(score / walk.degree)
    FROM walk JOIN edges USING (node) JOIN nodes ON nodes.node = edges.neighbour
    WHERE step < 10 GROUP BY step, nodes.node, nodes.degree, base
)
SELECT node[1] AS node_kind, node[2] AS node_name, node[3] AS card, degree, score FROM walk WHERE step = 10
"""

PAYMENT_RECOVERY_SQL = f"""
WITH attempts AS (
    SELECT {_CHARGE_KEY}, moment,
        [trim(piece, ' ') FOR piece IN string_split(coalesce(errors, ''), ',') IF trim(piece, ' ') <> ''] AS names
    FROM ({_TIMESTAMPED_CARD_TXNS_SQL}) WHERE usd > 0 AND merchant_name <> ''
), failures AS (
    SELECT *, EXISTS (
        FROM attempts retry WHERE len(names) = 0 AND moment BETWEEN f.moment AND f.moment + INTERVAL 10 MINUTE
            AND user_id = f.user_id AND card = f.card AND merchant_name = f.merchant_name AND usd = f.usd
    ) AS is_recovered
    FROM (SELECT DISTINCT {_CHARGE_KEY}, moment, unnest(names) AS error_name FROM attempts) f
)
SELECT error_name, count(*) AS failures, count(*) FILTER (is_recovered) AS recovered,
    recovered / count(*) AS recovery_rate, {total("usd", "NOT is_recovered")} AS lost_usd
FROM failures GROUP BY error_name
"""
