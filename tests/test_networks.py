"""Tests for graph operators on worst-case topologies and against reference solutions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.comparison import collect_sorted_rows
from tillwatch.operators import graph, networks

TRANSACTIONS_SCHEMA = (
    "tx_id long, account_id string, device_id string, amount double, is_fraud int"
)


def test_connected_components_converge_quickly_on_long_chains(spark, monkeypatch):
    materialize_calls = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: materialize_calls.append(1) or original_materialize(df),
    )
    nodes_df = spark.range(3000)
    edges_df = nodes_df.filter("id % 1000 < 998").selectExpr("id AS a", "id + 1 AS b")
    by_component = graph.with_component(nodes_df, "id", edges_df).groupBy("component")
    component_stats = collect_sorted_rows(
        by_component.agg(F.min("id"), F.max("id"), count("*")).drop("component")
    )
    expected_chains = [(start, start + 998, 999) for start in (0, 1000, 2000)]
    assert component_stats == sorted(
        expected_chains + [(node_id, node_id, 1) for node_id in (999, 1999, 2999)]
    )
    assert len(materialize_calls) < 50


def test_device_shared_by_all_accounts_forms_single_ring(spark):
    tx_df = spark.range(20_000).selectExpr(
        "id AS tx_id",
        "string(id) AS account_id",
        "'kiosk' AS device_id",
        "1d AS amount",
        "1 AS is_fraud",
    )
    rings_df = networks.device_sharing_rings(tx_df).drop("account_id").distinct()
    assert collect_sorted_rows(rings_df) == [("0", 20_000, 1, 20_000, 20_000.0)]


@pytest.mark.parametrize("length", [9, 41])
def test_hops_from_fraud_finds_nearest_source_at_either_end_of_chain(spark, length):
    account_ids = [
        f"A{i:03}" for i in random.Random(length).sample(range(length), length)
    ]
    device_links = [
        (account_id, f"D{i + offset}", 0)
        for i, account_id in enumerate(account_ids)
        for offset in (0, 1)
    ]
    device_links += [
        (account_ids[0], None, 1),
        (account_ids[-1], "", 1),
        ("apart", "", 0),
    ]
    rows = [
        (tx_id, account_id, device_id, 1.0, label)
        for tx_id, (account_id, device_id, label) in enumerate(device_links)
    ]
    hops_df = networks.hops_from_fraud(
        spark.createDataFrame(rows, TRANSACTIONS_SCHEMA), min_frauds=1
    )
    expected = [
        (account_id, *min((i, account_ids[0]), (length - 1 - i, account_ids[-1])))
        for i, account_id in enumerate(account_ids)
    ]
    assert collect_sorted_rows(
        hops_df, "account_id", "hops", "nearest_source"
    ) == sorted(expected)


def test_risk_propagation_matches_linear_solution_including_distant_nodes(spark):
    rng = random.Random(5)
    random_payments = [
        (
            f"a{rng.randrange(15)}",
            f"m{rng.randrange(6)}",
            rng.choice([0, 0, 1, None, 2]),
        )
        for _ in range(60)
    ]
    chain_payments = [
        (f"b{i}", f"n{i + offset}", 0) for i in range(8) for offset in (0, 1)
    ]
    payments = [
        *random_payments,
        *chain_payments,
        ("b0", "n0", 1),
        ("clean", "shop", 0),
    ]
    rows = [
        (tx_id, *payment)
        for tx_id, payment in enumerate([*payments, ("nobody", None, 1)])
    ]
    schema = "tx_id long, account_id string, merchant_id string, is_fraud int"
    result_df = networks.fraud_risk_propagation(
        spark.createDataFrame(rows + rows[:9], schema)
    )

    nodes = sorted({node_id for payment in payments for node_id in payment[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    fraud_counts = np.zeros(len(nodes))
    for account_id, merchant_id, label in payments:
        endpoints = [nodes.index(account_id), nodes.index(merchant_id)]
        adjacency[endpoints, endpoints[::-1]] += 1
        fraud_counts[endpoints] += label == 1
    expected_risk = np.linalg.solve(
        2 * np.diag(adjacency.sum(axis=1)) - adjacency, fraud_counts
    )
    actual = collect_sorted_rows(result_df, "node_id", "tx_count", "network_risk")
    assert [row[:2] for row in actual] == list(zip(nodes, adjacency.sum(axis=1)))
    assert [row[2] for row in actual] == pytest.approx(expected_risk, rel=1e-3, abs=0)
