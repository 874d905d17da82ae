"""Graph queries for device-sharing rings, hop distances, risk propagation and fraud hotspots."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import networks
from tillwatch.queries import shared_sql as sql
from tillwatch.queries.inputs import read_bank_transactions

_DEVICE_LINKS = f"""
uses AS (SELECT DISTINCT account_id, device_id FROM bank_transactions WHERE device_id <> ''),
accounts AS (SELECT account_id, {sql.FRAUD_COUNT} AS fraud_count FROM {sql.LEDGER} GROUP BY ALL)"""


def device_sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a ring: its connected component in the shared-device graph."""
    return networks.device_sharing_rings(read_bank_transactions(spark, data_dir))


DEVICE_SHARING_RINGS_SQL = f"""
WITH RECURSIVE {_DEVICE_LINKS},
members(account_id, ring_id) USING KEY (account_id) AS (
    SELECT account_id, account_id FROM accounts
    UNION ALL
    SELECT account_id, min(offered)
    FROM (SELECT device_id, min(ring_id) AS offered
          FROM members JOIN uses USING (account_id) GROUP BY device_id)
    JOIN uses USING (device_id) JOIN recurring.members USING (account_id)
    WHERE offered < ring_id GROUP BY account_id)
SELECT * FROM members JOIN (
    SELECT ring_id, count(DISTINCT account_id) AS ring_accounts,
           count(DISTINCT nullif(device_id, '')) AS ring_devices, {sql.FRAUD_COUNT} AS ring_fraud_count,
           {sql.sum_money("amount", "is_fraud = 1")} AS ring_fraud_amount
    FROM members JOIN {sql.LEDGER} USING (account_id) GROUP BY ring_id)
USING (ring_id)
"""


def hops_from_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-device hops from each account to the nearest account with repeated fraud."""
    return networks.hops_from_fraud(read_bank_transactions(spark, data_dir))


HOPS_FROM_FRAUD_SQL = f"""
WITH RECURSIVE {_DEVICE_LINKS},
found(account_id, hops, nearest_source) USING KEY (account_id) AS (
    SELECT account_id, 0, account_id FROM accounts WHERE fraud_count >= 5
    UNION ALL
    SELECT account_id, min(hops) + 1, min(nearest_source)
    FROM (SELECT device_id, min(hops) AS hops, min(nearest_source) AS nearest_source
          FROM found JOIN uses USING (account_id) GROUP BY device_id)
    JOIN uses USING (device_id)
    WHERE account_id NOT IN (SELECT account_id FROM recurring.found) GROUP BY account_id)
SELECT * FROM found JOIN accounts USING (account_id)
"""


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account and merchant risk by propagating fraud rates through the payment graph."""
    return networks.fraud_risk_propagation(read_bank_transactions(spark, data_dir))


def fraud_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with high fraud density into hotspots of arbitrary shape."""
    return networks.fraud_hotspots(read_bank_transactions(spark, data_dir))


FRAUD_HOTSPOTS_SQL = f"""
WITH RECURSIVE dense AS (
    SELECT floor(16 * lat)::INT AS cell_y, floor(16 * lon)::INT AS cell_x, count(*) AS fraud_count
    FROM {sql.LEDGER} WHERE is_fraud = 1 AND {sql.HAS_VALID_COORDINATES} GROUP BY ALL HAVING count(*) >= 3),
members(cell_y, cell_x, hotspot) USING KEY (cell_y, cell_x) AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] FROM dense
    UNION ALL
    SELECT cell.cell_y, cell.cell_x, min(beside.hotspot)
    FROM members beside JOIN recurring.members cell
    ON cell.cell_y BETWEEN beside.cell_y - 1 AND beside.cell_y + 1
       AND cell.cell_x BETWEEN beside.cell_x - 1 AND beside.cell_x + 1
    WHERE beside.hotspot < cell.hotspot GROUP BY ALL)
SELECT dense.*, hotspot[1] AS hotspot_y, hotspot[2] AS hotspot_x,
       count(*) OVER (PARTITION BY hotspot) AS hotspot_cells,
       (sum(fraud_count) OVER (PARTITION BY hotspot))::BIGINT AS hotspot_frauds
FROM dense JOIN members USING (cell_y, cell_x)
"""
