"""CLI entry point: run ``python -m rxlattice COMMAND`` or ``spark-submit __main__.py COMMAND``."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rxlattice.analytics import sales
from rxlattice.operators.cleaning import ARTICLE_SPEC, TRIAL_SPEC, CleaningSpec
from rxlattice.plans import graph_questions
from rxlattice.plans.flow import FlowInputs, run_flow
from rxlattice.plans.graph_job import MATCHERS, run_graph_job
from rxlattice.plans.ingest import run_cleaning_job, run_merge_job
from rxlattice.queries.catalog import all_queries
from rxlattice.session import build_session
from rxlattice.sources.merging import Source
from rxlattice.sources.outputs import write_parquet

_DATE_OPTIONS = {
    "day_first": "read 3/4/2019 as 3 April",
    "free_text_dates": "also read ordinals, dotted forms, two-digit years and partial dates",
    "fail_on_bad_dates": "stop at an unreadable date instead of leaving it empty",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Write any resulting DataFrame to ``--output``, or print a preview if unset."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("rxlattice").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return
    result = args.run(build_session(args.master), args)
    if result is None:
        return
    if args.output:
        write_parquet(result, args.output, overwrite=args.overwrite)
    else:
        result.show(truncate=80)


def _flow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn raw files into the mention graph."""
    specs = (
        replace(spec, **_date_options(args)) for spec in (TRIAL_SPEC, ARTICLE_SPEC)
    )
    inputs = FlowInputs(args.drugs, args.trials, args.articles, *specs, args.matching)
    run_flow(
        spark,
        inputs,
        args.output,
        write_stages=args.write_stages,
        overwrite=args.overwrite,
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append article sources into one CSV folder."""
    run_merge_job(spark, args.sources, args.output, overwrite=args.overwrite)


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a CSV file or folder."""
    spec = CleaningSpec(
        text_columns=args.text,
        date_columns=args.dates,
        required_columns=args.required,
        rename=dict(args.rename),
        id_from=args.id_from,
        **_date_options(args),
    )
    run_cleaning_job(spark, args.source, args.output, spec, overwrite=args.overwrite)


def _graph(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the mention graph from the dictionary and cleaned publications."""
    run_graph_job(
        spark, args.drugs, args.articles, args.trials, args.output, args.matching
    )


def _top_journal(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find the journal of a stored graph that mentions the most different drugs."""
    return graph_questions.top_journal(spark, args.graph)


def _widest_drug(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find the drug in the most journals, and the journal of its most repeated mention."""
    return graph_questions.widest_drug_journal(spark, args.graph)


def _related_drugs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find the drugs of a stored graph that have articles in the same journals."""
    return graph_questions.related_drugs(
        spark, args.graph, args.target, args.no_trial_journals
    )


def _daily_sales(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report revenue per day from Parquet transaction lines."""
    return sales.daily_sales(
        spark.read.parquet(args.lines), sales.DateRange(*args.period)
    )


def _category_sales(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report each client's revenue per category from Parquet lines and products."""
    lines = spark.read.parquet(args.lines)
    products = spark.read.parquet(args.products)
    period = sales.DateRange(*args.period)
    return sales.client_category_sales(lines, products, period, dict(args.categories))


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of tables."""
    return all_queries()[args.name](spark, args.data)


def _date_options(args: argparse.Namespace) -> dict[str, bool]:
    return {name: getattr(args, name) for name in _DATE_OPTIONS}


def _parse_pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(
            f"expected two values joined by '=', not {text!r}"
        )
    return key, value


def _parse_source(text: str) -> Source:
    file_format, path = _parse_pair(text)
    return Source(path, path, file_format)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rxlattice")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler, *path_args: str, needs_output: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(f"--{path_arg}", required=True, metavar="PATH")
        subparser.add_argument("--output", required=needs_output, metavar="PATH")
        subparser.add_argument(
            "--overwrite", action="store_true", help="replace finished outputs"
        )
        return subparser

    source_kwargs = {
        "type": _parse_source,
        "nargs": "+",
        "required": True,
        "metavar": "FORMAT=PATH",
    }
    flow_cmd = add_command("flow", _flow, "drugs", "trials", needs_output=True)
    flow_cmd.add_argument("--articles", **source_kwargs)
    flow_cmd.add_argument(
        "--write-stages", action="store_true", help="write every stage, resumably"
    )
    add_command("merge", _merge, needs_output=True).add_argument(
        "--sources", **source_kwargs
    )
    graph_cmd = add_command(
        "graph", _graph, "drugs", "articles", "trials", needs_output=True
    )
    for cmd in (flow_cmd, graph_cmd):
        cmd.add_argument("--matching", choices=MATCHERS, default="literal")

    clean_cmd = add_command("clean", _clean, "source", needs_output=True)
    for flag in ("--text", "--dates", "--required"):
        clean_cmd.add_argument(flag, nargs="+", default=[], metavar="COLUMN")
    clean_cmd.add_argument(
        "--rename", type=_parse_pair, nargs="+", default=[], metavar="OLD=NEW"
    )
    clean_cmd.add_argument(
        "--id-from", nargs="+", metavar="COLUMN", help="default: all other columns"
    )
    for cmd in (flow_cmd, clean_cmd):
        for name, help_text in _DATE_OPTIONS.items():
            cmd.add_argument(
                f"--{name.replace('_', '-')}", action="store_true", help=help_text
            )

    add_command("top-journal", _top_journal, "graph")
    add_command("widest-drug", _widest_drug, "graph")
    related_cmd = add_command("related-drugs", _related_drugs, "graph")
    related_cmd.add_argument("--target", metavar="CODE", help="one drug instead of all")
    related_cmd.add_argument("--no-trial-journals", action="store_true")

    category_cmd = add_command("category-sales", _category_sales, "lines", "products")
    category_cmd.add_argument(
        "--categories",
        type=_parse_pair,
        nargs="+",
        default=sales.CATEGORIES,
        metavar="COLUMN=TYPE",
    )
    period_kwargs = {
        "type": dt.date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
    }
    for report_cmd in (add_command("daily-sales", _daily_sales, "lines"), category_cmd):
        report_cmd.add_argument("--period", default=sales.YEAR_2019, **period_kwargs)

    add_command("query", _query, "data").add_argument(
        "name", choices=all_queries(), metavar="NAME"
    )
    return parser
