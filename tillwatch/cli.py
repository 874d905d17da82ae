"""Command-line interface: ``python -m tillwatch COMMAND --input ... --output ...``.

Each job function is exposed as a subcommand, with its docstring as the help text and its
parameters as options. ``input_path`` maps to ``--input``, and dataclass parameters are expanded
into one option per field.
"""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillwatch.plans import fraud, ingest, merges, sales, training
from tillwatch.queries.catalog import QUERIES, run_query
from tillwatch.session import build_session
from tillwatch.streaming import bookings, cards, ledger
from tillwatch.streaming.sales import stream_sales_fit

JOBS: tuple[Callable[..., DataFrame], ...] = (
    sales.sales_dashboard,
    sales.sales_report,
    sales.sales_page_data,
    sales.sales_site,
    fraud.card_dashboard,
    fraud.bank_dashboard,
    fraud.risk_scoring,
    fraud.bank_flat_table,
    fraud.loss_statement,
    fraud.feed_quality,
    fraud.fraud_map_extract,
    fraud.account_activity,
    ingest.load_card_csv,
    ingest.load_card_exports,
    ingest.load_sales_uploads,
    ingest.load_bank_ledger,
    merges.refresh_daily_fraud,
    merges.store_bank_transactions,
    merges.merge_fraud_labels,
    merges.store_monthly_sales,
    merges.merge_sales_restatements,
    training.learn_risk_weights,
    training.train_bank_model,
    training.score_bank_model,
    training.explain_bank_scores,
    training.train_card_model,
    training.segment_accounts,
    training.backtest_sales_forecast,
    bookings.stream_transactions,
    bookings.stream_top_accounts,
    bookings.stream_fraud_points,
    bookings.stream_sessions,
    bookings.stream_verdict_matches,
    ledger.stream_balances,
    ledger.stream_risk_alerts,
    cards.stream_daily_fraud,
    cards.stream_merchant_alerts,
    stream_sales_fit,
    run_query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.command == "list-queries":
        for name, query in sorted(QUERIES.items()):
            print(f"{name}: {_get_docstring_summary(query)}")
        return
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    spark = build_session(f"tillwatch {args.command}", spark_conf)
    args.job(spark, **_build_kwargs(args.job, args))
    print(f"{args.command}: wrote {args.output_path}")


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "tillwatch", description="Sales and fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job),
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.set_defaults(job=job)
    subparsers.add_parser(
        "list-queries", help="Name and describe the queries that run-query knows."
    )
    return parser


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(target).parameters.values()
        if param.name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for param in _get_cli_parameters(target):
        name = param.name
        param_type = param.annotation
        default = param.default
        option = "--" + name.removesuffix("_path").replace("_", "-")
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(option, dest=name, action="store_true")
        elif default is param.empty:
            parser.add_argument(option, dest=name, type=param_type, required=True)
        else:
            value_type = next(iter(typing.get_args(param_type)), param_type)
            help_text = None if default is None else f"default: {default}"
            parser.add_argument(
                option, dest=name, type=value_type, default=default, help=help_text
            )


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, object]:
    def resolve_value(param: inspect.Parameter) -> object:
        param_type = param.annotation
        if dataclasses.is_dataclass(param_type):
            return param_type(**_build_kwargs(param_type, args))
        return getattr(args, param.name)

    return {param.name: resolve_value(param) for param in _get_cli_parameters(target)}
