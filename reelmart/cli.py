"""Command-line interface for `python -m reelmart` or `spark-submit`. Exits with status 1 on failure."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.changes.nightly import refresh_from_feeds
from reelmart.jobs.extract import profile_landed_tables, extract
from reelmart.jobs.load import describe_load, load
from reelmart.jobs.refresh import RESULTS_TABLE, Refresh
from reelmart.jobs.serving import export
from reelmart.plans.lookups import filter_category_films_since, lookup_stored_film
from reelmart.plans.star_schema import MARTS, MODELS, build
from reelmart.quality.assertions import check_warehouse
from reelmart.quality.monitoring import reconcile
from reelmart.queries import Query, discover_queries
from reelmart.session import start_session
from reelmart.sources.jdbc import Database
from reelmart.sources.scratch import scratch_scope
from reelmart.sources.store import TableStore
from reelmart.sources.tables import read_source_tables
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming.feeds import Pace

log = logging.getLogger(__name__)

# JDBC credentials are read from environment variables so they never appear in a process list.
CONNECTION_VARIABLES = {"user": "REELMART_DB_USER", "password": "REELMART_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        spark = spark or start_session(f"reelmart {options.command}")
        with scratch_scope(spark):
            return 0 if options.run(spark, options) else 1
    except Exception:
        log.exception("%s failed", options.command)
        return 1


def _refresh(spark: SparkSession, options: Namespace) -> bool:
    """Load the source, build all models and test them."""
    warehouse = _warehouse(spark, options)
    refresh = Refresh(
        warehouse,
        lambda: _read_source_tables(spark, options),
        options.run_id,
        test=not options.skip_tests,
    )
    refresh.run()
    return _all_passed(refresh.item_report())


def _follow(spark: SparkSession, options: Namespace) -> bool:
    """Apply new change feed files, rebuild the affected marts and test them."""
    _print_report(
        refresh_from_feeds(spark, options.feeds, options.warehouse, options.database)
    )
    return _all_passed(_warehouse(spark, options).read(RESULTS_TABLE))


def _extract(spark: SparkSession, options: Namespace) -> bool:
    """Extract all tables from a database into a landing zone."""
    landing = _warehouse(spark, options)
    _print_report(
        profile_landed_tables(
            landing, extract(_build_database(options.source, options), landing)
        )
    )
    return True


def _load(spark: SparkSession, options: Namespace) -> bool:
    """Reload the raw tables from the source and report changes and orphaned references."""
    warehouse = _warehouse(spark, options)
    with warehouse.snapshot() as previous_snapshot:
        load(warehouse, _read_source_tables(spark, options))
        _print_report(describe_load(warehouse, previous_snapshot))
    return True


def _build(spark: SparkSession, options: Namespace) -> bool:
    """Build the selected models (all by default) from the raw tables."""
    build(_warehouse(spark, options), options.model or MODELS)
    return True


def _test(spark: SparkSession, options: Namespace) -> bool:
    """Run data-quality assertions on the published tables."""
    return _all_passed(check_warehouse(_warehouse(spark, options)))


def _reconcile(spark: SparkSession, options: Namespace) -> bool:
    """Reconcile mart totals against the raw tables."""
    _print_report(reconcile(_warehouse(spark, options)))
    return True


def _export(spark: SparkSession, options: Namespace) -> bool:
    """Atomically export all marts with their indexes, or the selected models, to a database."""
    export(
        _warehouse(spark, options),
        options.model or MARTS,
        _build_database(options.destination, options),
    )
    return True


def _lookup(spark: SparkSession, options: Namespace) -> bool:
    """Look up a title in the film dimension."""
    _write_or_show(
        lookup_stored_film(_warehouse(spark, options), options.title), options
    )
    return True


def _since(spark: SparkSession, options: Namespace) -> bool:
    """List a genre's films released in or after a given year, highest rated first."""
    _write_or_show(
        filter_category_films_since(
            _warehouse(spark, options).read("fct_film_ratings"),
            options.category,
            options.year,
        ),
        options,
    )
    return True


def _sql(spark: SparkSession, options: Namespace) -> bool:
    """Run a SQL query against the published tables and views."""
    spark.catalog.setCurrentDatabase(_warehouse(spark, options).database)
    _write_or_show(spark.sql(options.query), options)
    return True


def _run(spark: SparkSession, options: Namespace) -> bool:
    """Run one of the listed queries on a data directory."""
    query = discover_queries()[options.query]
    _write_or_show(
        query(spark, options.data, **_parse_query_parameters(query, options.set)),
        options,
    )
    return True


def _unused(spark: SparkSession, options: Namespace) -> bool:
    """List obsolete directories left by previous runs."""
    print(*TableStore(spark, options.warehouse).unused_folders(), sep="\n")
    return True


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="reelmart", description="A film catalog warehouse on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries that `run` takes.")

    warehouse, source, database, models, output = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument("--warehouse", required=True, help="the warehouse's folder")
    warehouse.add_argument("--database", help="its name in Spark's catalog")
    source.add_argument(
        "--source", required=True, help="a folder of Parquet tables, or a JDBC URL"
    )
    database.add_argument(
        "--schema", default="public", help="the schema behind a JDBC URL"
    )
    database.add_argument(
        "--jdbc-option", action="append", default=[], metavar="NAME=VALUE"
    )
    models.add_argument("--model", action="append", choices=MODELS)
    output.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], bool],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command("refresh", _refresh, source, database, warehouse)
    refresh_parser.add_argument(
        "--run-id", help="names the run, so that repeating the command resumes it"
    )
    refresh_parser.add_argument("--skip-tests", action="store_true")
    add_command("follow", _follow, warehouse).add_argument(
        "--feeds", required=True, help="the folder of both feeds"
    )
    add_command("extract", _extract, source, database, warehouse)
    add_command("load", _load, source, database, warehouse)
    add_command("build", _build, warehouse, models)
    add_command("test", _test, warehouse)
    add_command("reconcile", _reconcile, warehouse)
    add_command("export", _export, warehouse, database, models).add_argument(
        "--destination", required=True
    )
    add_command("lookup", _lookup, warehouse, output).add_argument("title")
    since_parser = add_command("since", _since, warehouse, output)
    since_parser.add_argument("category")
    since_parser.add_argument("year", type=int)
    add_command("sql", _sql, warehouse, output).add_argument("query")
    add_command("unused", _unused, warehouse)
    run_parser = add_command("run", _run, output)
    run_parser.add_argument("query")
    run_parser.add_argument("--data", required=True, help="a folder of Parquet tables")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    return parser


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _build_database(url: str, options: Namespace) -> Database:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CONNECTION_VARIABLES.items()
        if env_var in os.environ
    }
    return Database(
        url, options.schema, {**_parse_key_values(options.jdbc_option), **credentials}
    )


def _read_source_tables(
    spark: SparkSession, options: Namespace
) -> dict[str, DataFrame]:
    if options.source.startswith("jdbc:"):
        return _build_database(options.source, options).read_all(spark)
    return read_source_tables(spark, options.source)


def _parse_key_values(settings: Sequence[str]) -> dict[str, str]:
    return dict(setting.split("=", 1) for setting in settings)


def _parse_query_parameters(query: Query, settings: Sequence[str]) -> dict[str, object]:
    """Parse values using each parameter's default type. `pace` is a trigger interval; lists are comma-separated."""
    parsers_by_type = {
        str: str,
        type(None): str,
        int: int,
        float: float,
        date: date.fromisoformat,
    }
    parsers_by_type |= {
        Pace: lambda text: Pace(interval=text),
        tuple: lambda text: tuple(text.split(",")),
    }
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
    }
    parsers_by_name = {
        name: parsers_by_type[type(default)]
        for name, default in defaults.items()
        if type(default) in parsers_by_type
    }
    values = _parse_key_values(settings)
    if unknown := sorted(set(values) - set(parsers_by_name)):
        raise ValueError(
            f"Cannot set {', '.join(unknown)}; {query.__name__} takes: {', '.join(parsers_by_name) or 'nothing'}"
        )
    return {name: parsers_by_name[name](text) for name, text in values.items()}


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _print_report(report: DataFrame) -> list:
    """Collect, print and return all report rows. Reports have only one row per table, column or assertion."""
    rows = report.collect()
    lines = [report.columns, *([str(value) for value in row] for row in rows)]
    widths = [max(map(len, column)) for column in zip(*lines, strict=True)]
    for line in lines:
        print("  ".join(map(str.ljust, line, widths)).rstrip())
    return rows


def _all_passed(report: DataFrame) -> bool:
    return all(row.status in ("ok", "pass") for row in _print_report(report))
