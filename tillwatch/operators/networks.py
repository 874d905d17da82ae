"""Graph analysis of fraud: accounts linked by devices and merchants, and adjacent grid cells.

Account pairs are never enumerated. Accounts connect through a shared device or merchant, so the
row count stays linear rather than quadratic even when millions of accounts share one.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from tillwatch.functions.columns import alias_columns, make_struct
from tillwatch.functions.geo import grid_cell_index, is_valid_location
from tillwatch.functions.measures import COUNT_MEASURES, fraud_measures, is_fraud
from tillwatch.functions.money import sum_money
from tillwatch.operators.frames import lookup, union_by_name
from tillwatch.operators.fraud import fill_measures
from tillwatch.operators.graph import edges_by, with_component
from tillwatch.operators.transactions import distinct_transactions
from tillwatch.sources.writers import write_table
from tillwatch.workspace import materialize, new_work_path

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def device_sharing_rings(tx: DataFrame) -> DataFrame:
    """Return each account with the totals of its ring: the accounts connected by shared devices.

    ``ring_id`` is the ring's lowest account id. An unlinked account forms its own ring.
    """
    account_devices = materialize(tx.select("account_id", "device_id").distinct())
    # Attribute each device to its lowest account id, and link its other accounts to that one.
    primary_accounts = materialize(
        _filter_has_device(account_devices)
        .groupBy("device_id")
        .agg(F.min("account_id").alias("keeper"))
    )
    with_primary = lookup(
        _filter_has_device(account_devices), primary_accounts, "device_id"
    )
    edges = with_primary.select(alias_columns(a="account_id", b="keeper"))
    device_counts = primary_accounts.groupBy(*alias_columns(account_id="keeper")).agg(
        count("*").alias("devices")
    )
    accounts = materialize(
        with_component(
            account_devices.select("account_id").distinct(), "account_id", edges
        )
        .join(device_counts, "account_id", "left")
        .join(_account_frauds(tx), "account_id", "left")
        .transform(fill_measures, ["devices", "fraud_count"])
    )
    rings = accounts.groupBy("component").agg(
        *alias_columns(
            ring_id=F.min("account_id"),
            ring_accounts=count("*"),
            ring_devices=F.sum("devices"),
            ring_fraud_count=F.sum("fraud_count"),
            ring_fraud_amount=sum_money("fraud_amount"),
        )
    )
    members = accounts.select("account_id", "component")
    return lookup(members, rings, "component").drop("component")


def hops_from_fraud(tx: DataFrame, min_frauds: int = 5) -> DataFrame:
    """Count shared-device hops from each account to the nearest with ``min_frauds`` or more frauds.

    ``nearest_source`` is that account, with ties broken by lowest id. Unreachable accounts are
    omitted. Uses a multi-source breadth-first search: each iteration expands only the current
    frontier by one hop, and only over devices used by more than one account.
    """
    edges = materialize(
        _filter_has_device(tx).select("account_id", "device_id").distinct()
    )
    shared_devices = edges.groupBy("device_id").count().filter("count > 1")
    edges = materialize(lookup(edges, shared_devices, "device_id", how="semi"))
    fraud_counts = materialize(_account_frauds(tx).select("account_id", "fraud_count"))
    sources = fraud_counts.filter(col("fraud_count") >= min_frauds)
    nearest_source = F.min("nearest_source").alias("nearest_source")

    work_path = new_work_path(tx.sparkSession, "hops")
    initial_frontier = sources.select(
        "account_id", col("account_id").alias("nearest_source")
    )
    levels = [write_table(initial_frontier, f"{work_path}/hops=0")]
    with edges_by(edges, "account_id") as join_to_devices, edges_by(
        edges, "device_id"
    ) as join_to_accounts:
        while not levels[-1].isEmpty():
            devices = (
                join_to_devices(levels[-1]).groupBy("device_id").agg(nearest_source)
            )
            neighbours = (
                join_to_accounts(devices).groupBy("account_id").agg(nearest_source)
            )
            # The graph is undirected, so any visited neighbour is in one of the last two levels.
            frontier = neighbours.join(
                union_by_name(levels[-2:]), "account_id", "left_anti"
            )
            levels.append(write_table(frontier, f"{work_path}/hops={len(levels)}"))

    reachable = tx.sparkSession.read.parquet(work_path).select(
        "account_id", "hops", "nearest_source"
    )
    return fill_measures(
        reachable.join(fraud_counts, "account_id", "left"), ["fraud_count"]
    )


def fraud_risk_propagation(tx: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Compute ``network_risk`` per account and merchant, to a relative error of ``tolerance``.

    A node's risk is half its own fraud rate plus half the transaction-weighted mean risk of its
    counterparties. Merchants and accounts are updated alternately until convergence.
    """
    edges = materialize(
        distinct_transactions(tx, "account_id", "merchant_id", "is_fraud")
        .filter(col("merchant_id").isNotNull())
        .groupBy("account_id", "merchant_id")
        .agg(*fraud_measures(*COUNT_MEASURES))
    )
    own_rate = F.sum("fraud_count") / F.sum("tx_count")
    accounts = materialize(
        edges.groupBy("account_id").agg(own_rate.alias("network_risk"))
    )
    with edges_by(edges, "account_id") as join_to_merchants, edges_by(
        edges, "merchant_id"
    ) as join_to_accounts:
        while True:
            merchants = _propagate_risk(
                join_to_merchants, accounts, "account_id", "merchant_id"
            )
            previous_accounts = accounts
            accounts = materialize(
                _propagate_risk(
                    join_to_accounts, merchants, "merchant_id", "account_id"
                )
            )
            if _relative_error_bound(previous_accounts, accounts) <= tolerance:
                break
        merchants = materialize(merchants)

    def to_nodes(df: DataFrame, kind: str) -> DataFrame:
        id_cols = alias_columns(kind=lit(kind), node_id=f"{kind}_id")
        return df.select(*id_cols, "tx_count", "own_rate", "network_risk")

    return to_nodes(accounts, "account").union(to_nodes(merchants, "merchant"))


def fraud_hotspots(
    tx: DataFrame, cells_per_degree: int = 16, min_frauds: int = 3
) -> DataFrame:
    """Return each grid cell with at least ``min_frauds`` frauds, along with its hotspot's totals.

    A hotspot is a set of such cells connected by edges or corners, identified by its lowest (y, x).
    """
    frauds = distinct_transactions(
        tx.filter(is_fraud() & is_valid_location("lat", "lon")), "lat", "lon"
    )
    cell = make_struct(
        y=grid_cell_index("lat", cells_per_degree),
        x=grid_cell_index("lon", cells_per_degree),
    )
    dense_cells = materialize(
        frauds.groupBy(cell.alias("cell"))
        .agg(count("*").alias("fraud_count"))
        .filter(col("fraud_count") >= min_frauds)
    )
    neighbours = [
        make_struct(y=col("cell.y") + dy, x=col("cell.x") + dx)
        for dy, dx in _NEIGHBOUR_OFFSETS
    ]
    edges = dense_cells.select(
        col("cell").alias("a"), explode(array(*neighbours)).alias("b")
    ).join(dense_cells.select(col("cell").alias("b")), "b", "left_semi")
    cells = materialize(with_component(dense_cells, "cell", edges))
    hotspots = cells.groupBy("component").agg(
        *alias_columns(
            first=F.min("cell"),
            hotspot_cells=count("*"),
            hotspot_frauds=F.sum("fraud_count"),
        )
    )
    return lookup(cells, hotspots, "component").select(
        *alias_columns(cell_y="cell.y", cell_x="cell.x"),
        "fraud_count",
        *alias_columns(hotspot_y="first.y", hotspot_x="first.x"),
        "hotspot_cells",
        "hotspot_frauds",
    )


def _filter_has_device(df: DataFrame) -> DataFrame:
    return df.filter(col("device_id") != "")


def _account_frauds(tx: DataFrame) -> DataFrame:
    frauds = distinct_transactions(
        tx.filter(is_fraud()), "account_id", "amount", "is_fraud"
    )
    return frauds.groupBy("account_id").agg(
        *fraud_measures("fraud_count", "fraud_amount")
    )


def _propagate_risk(
    join_edges: Callable[[DataFrame], DataFrame],
    source_risks: DataFrame,
    source: str,
    target: str,
) -> DataFrame:
    """Compute the risk of each ``target`` node from the risks of its ``source`` neighbours."""
    tx_count = F.sum("tx_count")
    fraud_count = F.sum("fraud_count")
    weighted_risk = F.sum(col("tx_count") * col("network_risk"))
    agg_exprs = alias_columns(
        tx_count=tx_count,
        own_rate=fraud_count / tx_count,
        network_risk=(fraud_count + weighted_risk) / (2 * tx_count),
    )
    return (
        join_edges(source_risks.select(source, "network_risk"))
        .groupBy(target)
        .agg(*agg_exprs)
    )


def _relative_error_bound(previous_accounts: DataFrame, accounts: DataFrame) -> float:
    """Return an upper bound on any node's remaining relative error after an account update.

    No later iteration has a larger relative change than the maximum seen in this one.
    Absolute changes also shrink fourfold per iteration, so only about ``log4(1 / min_risk)``
    further iterations are significant, even for the lowest-risk node.
    """
    risk = col("network_risk")
    max_relative_change, min_risk = (
        accounts.filter(risk > 0)
        .join(
            previous_accounts.select("account_id", risk.alias("earlier")), "account_id"
        )
        .agg(F.max(F.abs(risk - col("earlier")) / risk), F.min(risk))
        .first()
    )
    return (
        0.0
        if max_relative_change is None
        else max_relative_change * (2 - math.log(min_risk, 4))
    )
