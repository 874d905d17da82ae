"""Shared DuckDB SQL expressions and subqueries."""


def to_decimal(amount: str) -> str:
    """Return SQL that casts a dollar amount to an exact decimal."""
    return f"CAST({amount} AS DECIMAL(18, 2))"


def sum_money(amount: str, condition: str = "true") -> str:
    """Return SQL for the exact sum of ``amount`` over matching rows, or 0 if none match."""
    return f"coalesce(sum({to_decimal(amount)}) FILTER (WHERE {condition}), 0)::DOUBLE"


def count(condition: str) -> str:
    """Return SQL that counts the rows matching ``condition``."""
    return f"count(*) FILTER (WHERE {condition})"


def format_whole_dollars(amount: str) -> str:
    """Return SQL that formats an amount as whole dollars for dashboards, e.g. ``-$1,234``."""
    rounded = f"round({to_decimal(amount)})::BIGINT"
    return f"if({rounded} < 0, '-$', '$') || format('{{:,}}', abs({rounded}))"


def haversine_km(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> str:
    """Return SQL for the haversine distance in km between two points."""
    haversine = f"""(
        sin(radians({to_lat} - {from_lat}) / 2) ** 2 + cos(radians({from_lat}))
        * cos(radians({to_lat})) * sin(radians({to_lon} - {from_lon}) / 2) ** 2)"""
    return f"2 * 6371 * asin(sqrt(CASE WHEN {haversine} > 1 THEN 1 ELSE abs({haversine}) END))"


def is_valid_month(expr: str) -> str:
    """Return SQL that checks whether ``expr`` is a valid yyyy-MM month."""
    return f"(regexp_full_match({expr}, '[0-9]{{4}}-(0[1-9]|1[0-2])') AND {expr} >= '0001')"


def parse_timestamp_strict(expr: str, pattern: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Return SQL that parses ``expr`` as a timestamp, or null unless it round-trips exactly."""
    parsed = f"try_strptime({expr}, '{pattern}')"
    is_valid = (
        f"strftime({parsed}, '{pattern}') = {expr} AND {expr} BETWEEN '0001' AND ':'"
    )
    return f"CASE WHEN {is_valid} THEN {parsed} END"


FRAUD_COUNT = count("is_fraud = 1")
FRAUD_RATE_HALF_EVEN = f"printf('%.2f', {FRAUD_COUNT} / count(*) * 100)::DOUBLE"
FRAUD_RATE_HALF_UP = (
    f"round(({FRAUD_COUNT} / count(*) * 100)::VARCHAR::DECIMAL(38, 25), 2)::DOUBLE"
)

COUNTS = f"count(*) AS tx_count, {FRAUD_COUNT} AS fraud_count"
TOTAL_AMOUNT = f"{sum_money('amount')} AS total_amount"
FRAUD_AMOUNT = f"{sum_money('amount', 'is_fraud = 1')} AS fraud_amount"
LEGIT_AMOUNT = f"{sum_money('amount', 'is_fraud = 0')} AS legit_amount"
DAILY_MEASURES = (
    f"{COUNTS}, {FRAUD_RATE_HALF_EVEN} AS fraud_rate, {TOTAL_AMOUNT}, {FRAUD_AMOUNT}"
)

HAS_VALID_COORDINATES = (
    "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)"
)

LEDGER = "(SELECT DISTINCT * FROM bank_transactions)"
LATEST_VERDICTS = """(
    SELECT DISTINCT ON (tx_id) * FROM fraud_verdicts WHERE is_fraud IN (0, 1)
    ORDER BY tx_id, decided_at DESC, verdict_id DESC)"""
CARDS = (
    f"(SELECT *, {parse_timestamp_strict('timestamp')} AS ts FROM card_transactions)"
)


def scored_ledger(order: str = "ts NULLS FIRST, tx_id") -> str:
    """Return SQL for distinct bank transactions with signals, points, score and fraud probability."""
    return f"""(
    SELECT *,
           28 * international + 22 * high_amount + 18 * card_absent + 14 * far_from_home
               + 10 * night + 8 * device_change AS points,
           points / 100 AS risk_score,
           if(amount > 10, greatest(0.01, 0.85 * risk_score), 0) AS fraud_probability
    FROM (
        SELECT tx.*, {haversine_km("home_lat", "home_lon", "lat", "lon")} AS home_km,
               if(merchant_country <> 'US', 1, 0) AS international,
               if(amount > 1500, 1, 0) AS high_amount,
               if(channel NOT IN ('pos', 'atm'), 1, 0) AS card_absent,
               if(home_km > 500, 1, 0) AS far_from_home,
               if(hour(ts) <= 5, 1, 0) AS night,
               if(device_id <> lag(device_id) OVER (PARTITION BY account_id ORDER BY {order}), 1, 0)
                   AS device_change
        FROM {LEDGER} tx LEFT JOIN bank_customers USING (customer_id)))"""


def running_balances(order: str = "ts NULLS FIRST, tx_id") -> str:
    """Return SQL for distinct bank transactions with row number, balance and forgiven shortfall."""
    window_clause = f"WINDOW in_order AS (PARTITION BY account_id ORDER BY {order})"
    return f"""(
    SELECT *, (unfloored + forgiven)::DOUBLE AS balance,
           (forgiven - lag(forgiven, 1, 0) OVER in_order)::DOUBLE AS shortfall
    FROM (
        SELECT *, max(if(unfloored >= 0, 0, -unfloored)) OVER in_order AS forgiven
        FROM (
            SELECT tx.*, row_number() OVER in_order AS sequence_no,
                   {to_decimal("opening_balance")} - sum(coalesce({to_decimal("amount")}, 0)) OVER in_order
                       AS unfloored
            FROM {LEDGER} tx LEFT JOIN bank_accounts USING (account_id) {window_clause})
        {window_clause})
    {window_clause})"""


SALES = f"""(
    SELECT DISTINCT monthly_sales.*, region,
           {to_decimal("online_sales")} + {to_decimal("in_store_sales")} AS total,
           total::DOUBLE AS total_sales,
           try_strptime(month, '%Y-%m')::DATE AS first_day
    FROM monthly_sales LEFT JOIN stores USING (store_id)
    WHERE {is_valid_month("month")} AND marketing_spend + online_sales + in_store_sales IS NOT NULL)"""

SALES_WITH_PREVIOUS_MONTH = f"""(
    SELECT *, lag(month) OVER in_order AS previous_month,
           lag(total_sales) OVER in_order AS previous_total,
           (100 * (total - lag(total) OVER in_order))::BIGINT
               / nullif((100 * lag(total) OVER in_order)::BIGINT, 0) AS growth
    FROM {SALES} WINDOW in_order AS (PARTITION BY store_id ORDER BY month)
    QUALIFY previous_month IS NOT NULL)"""

ONLINE_SHARE = "round(100 * online_sales) / nullif(round(100 * total_sales), 0)"
SPEND_VARIES = "min(marketing_spend) < max(marketing_spend)"
SLOPE = f"if({SPEND_VARIES}, regr_slope(total_sales, marketing_spend), 0) AS slope"
INTERCEPT = f"""
    if({SPEND_VARIES}, regr_intercept(total_sales, marketing_spend), avg(total_sales))
        AS intercept"""
CORRELATION = f"""
    CASE WHEN {SPEND_VARIES} AND min(total_sales) < max(total_sales)
         THEN corr(total_sales, marketing_spend) END AS correlation"""
MEANS = """
    avg(marketing_spend) AS mean_spend, avg(online_sales) AS mean_online,
    avg(in_store_sales) AS mean_in_store, avg(total_sales) AS mean_total"""
STATISTICS = f"""
    {MEANS}, median(total_sales) AS median_total, stddev_samp(total_sales) AS stddev_total,
    {CORRELATION}, {SLOPE}, {INTERCEPT}, avg({ONLINE_SHARE}) AS mean_share"""

FITTED_SALES = f"""(
    SELECT *, slope * marketing_spend + intercept AS fitted_sales
    FROM {SALES} JOIN (SELECT store_id, {SLOPE}, {INTERCEPT} FROM {SALES} GROUP BY store_id)
    USING (store_id))"""
