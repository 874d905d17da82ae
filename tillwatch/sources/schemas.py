"""DDL schemas of the input tables. Timestamps have no time zone and amounts are in US dollars."""

# One row per delivered ledger entry; rows with the same tx_id are exact duplicates. Only jobs that
# use booking time need posted_at.
BANK_PAYMENTS = """
    tx_id bigint, ts timestamp_ntz, account_id string, customer_id string, channel string,
    mcc string, merchant_id string, amount double, currency string, lat double, lon double,
    device_id string, ip_country string, merchant_country string, is_fraud int
"""
BANK_TRANSACTIONS = f"{BANK_PAYMENTS}, posted_at timestamp_ntz"
BANK_CUSTOMERS = "customer_id string, home_lat double, home_lon double, segment string"
BANK_ACCOUNTS = "account_id string, customer_id string, opening_balance double"

# One row per delivered fraud case verdict; rows with the same verdict_id are exact duplicates.
FRAUD_VERDICTS = """
    verdict_id bigint, tx_id bigint, decided_at timestamp_ntz, is_fraud int, note string
"""

# One row per delivered refund notice; rows with the same refund_id are exact duplicates.
REFUND_NOTICES = """
    refund_id bigint, account_id string, merchant_id string, refunded_at timestamp_ntz,
    amount double
"""

# Candidate settings for the risk rules, with weights in hundredths.
RISK_RULE_SETS = """
    rule_set string, international_points int, high_amount_points int, card_absent_points int,
    far_from_home_points int, night_points int, device_change_points int, amount_limit double,
    km_limit double, last_night_hour int, alert_points int
"""

# One row per card feed record; tx_id is not unique and the timestamp is an unparsed string.
CARD_TRANSACTIONS = """
    tx_id bigint, timestamp string, amount double, merchant string, channel string,
    country string, card_present int, is_fraud int
"""
CARD_EXPORT_LINES = "file_id bigint, line_no bigint, line string"

# One time series per store; rows with the same store and month are exact duplicates.
SALES_SERIES = (
    "month string, marketing_spend double, online_sales double, in_store_sales double"
)
MONTHLY_SALES = f"store_id bigint, {SALES_SERIES}"
STORES = "store_id bigint, store_name string, region string"
SALES_RESTATEMENTS = """
    restatement_id bigint, store_id bigint, month string, restated_at timestamp_ntz,
    change_type string, marketing_spend double, online_sales double, in_store_sales double
"""
SALES_UPLOADS = (
    "upload_id bigint, store_id bigint, uploaded_at timestamp_ntz, content string"
)
ORDER_LINES = """
    l_shipdate timestamp_ntz, l_extendedprice double, l_discount double, l_linestatus string,
    l_returnflag string
"""

TABLES = {
    "bank_transactions": BANK_TRANSACTIONS,
    "bank_customers": BANK_CUSTOMERS,
    "bank_accounts": BANK_ACCOUNTS,
    "fraud_verdicts": FRAUD_VERDICTS,
    "refund_notices": REFUND_NOTICES,
    "risk_rule_sets": RISK_RULE_SETS,
    "card_transactions": CARD_TRANSACTIONS,
    "card_export_lines": CARD_EXPORT_LINES,
    "monthly_sales": MONTHLY_SALES,
    "stores": STORES,
    "sales_restatements": SALES_RESTATEMENTS,
    "sales_uploads": SALES_UPLOADS,
    "lineitem": ORDER_LINES,
}


def select_fields(ddl: str, *names: str) -> str:
    """Return the DDL for the named fields of a flat schema."""
    return ",".join(column for column in ddl.split(",") if column.split()[0] in names)
