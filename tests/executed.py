"""Helpers for inspecting executed Spark physical plans."""

from pyspark.sql import DataFrame


def get_executed_plan_nodes(df: DataFrame, node_name: str) -> list:
    """Execute ``df`` and return the nodes named ``node_name`` in its final physical plan."""
    df.collect()
    matches = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == node_name:
            matches.append(node)
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return matches


def get_max_plan_metric(df: DataFrame, node_name: str, metric: str) -> int:
    """Return the maximum of ``metric`` over nodes named ``node_name``, or 0 if there are none."""
    nodes = get_executed_plan_nodes(df, node_name)
    return max((node.metrics().apply(metric).value() for node in nodes), default=0)
