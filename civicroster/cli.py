"""The command line: load deliveries, search the stored tables, and run any other job by name."""

import argparse
import inspect
import logging
import os
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from civicroster.jobs import all_jobs
from civicroster.plans import defaults
from civicroster.plans.loading.deliveries import (
    ON_VIOLATION,
    Paths,
    delivered_files,
    load_checked_deliveries,
    load_deliveries,
    resume_deliveries,
)
from civicroster.plans.loading.guarded import LoadRefused
from civicroster.plans.loading.provenance import load_with_provenance, withdraw
from civicroster.plans.loading.single_table import UnusableFeedError
from civicroster.plans.quality.dry_run import DryRun
from civicroster.plans.search.standard import (
    contacts_by_email,
    entities_by_title,
    entities_of_customer,
)
from civicroster.sources.database import Database
from civicroster.sources.save_modes import SAVE_MODES
from civicroster.sources.warehouse import Warehouse
from civicroster.streaming.deliveries import load_arriving_files
from civicroster.tables import (
    CONTACTS,
    CUSTOMER_MAPPINGS,
    PLACES,
    TABLES,
    TECHSTACKS,
    TableSpec,
)

log = logging.getLogger(__name__)

# Read the password from the environment; a CLI argument would expose it in the process list.
PASSWORD_VARIABLE = "CIVICROSTER_JDBC_PASSWORD"


class UsageError(Exception):
    """Raised for invalid or incompatible command-line arguments."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 for a rejected load and 2 for invalid arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        for name, job in all_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("civicroster").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("civicroster").config(
        "spark.ui.enabled", "false"
    )
    start_time = time.monotonic()
    try:
        _output_result(args.command(builder.getOrCreate(), args), args)
    except UsageError as error:
        parser.error(str(error))
    except LoadRefused as error:
        log.error("%s", error)
        _output_result(error.report, args)
        return 1
    except UnusableFeedError as error:
        log.error("%s", error)
        return 1
    log.info("finished in %.1f seconds", time.monotonic() - start_time)
    return 0


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    paths = _parse_paths(args.paths)
    target = _get_storage(spark, args)
    options = {"load_time": args.load_time, "require_all": args.require_all}
    if not (args.on_violation or args.delivery or args.provenance):
        return load_deliveries(spark, paths, target, args.mode, **options)
    if args.mode != "append":
        raise UsageError("--on-violation, --delivery and --provenance only append")
    if args.jdbc_url and (args.delivery or args.provenance):
        raise UsageError("--delivery and --provenance need a --warehouse")
    if args.provenance:
        if args.on_violation or args.delivery:
            raise UsageError(
                "--provenance goes with neither --on-violation nor --delivery"
            )
        files = delivered_files(spark, paths, args.require_all)
        load_with_provenance(files, target, load_time=args.load_time)
        return files.verdicts()
    if args.on_violation:
        options["name"] = args.delivery
        return load_checked_deliveries(
            spark, paths, target, args.on_violation, **options
        )
    return resume_deliveries(spark, paths, target, args.delivery, **options)


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    dry_run = DryRun(
        delivered_files(spark, _parse_paths(args.paths), args.require_all),
        datetime.now(UTC),
    )
    return dry_run.offending_rows() if args.offenders else dry_run.report()


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return withdraw(Warehouse(spark, args.warehouse), args.delivery)


def _parse_paths(path_args: list[str]) -> Paths:
    """Group ``table=path`` arguments by table, or return plain paths unchanged."""
    paths_by_table = {
        table: [
            text.partition("=")[2]
            for text in path_args
            if text.startswith(f"{table.name}=")
        ]
        for table in TABLES
    }
    named_count = sum(map(len, paths_by_table.values()))
    if 0 < named_count < len(path_args):
        raise UsageError("name the table for every path or for none")
    return paths_by_table if named_count else path_args


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    return load_arriving_files(spark, args.landing, warehouse, load_time=None)


def _search_title(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = _read_required_tables(spark, args, PLACES, CONTACTS, TECHSTACKS)
    return entities_by_title(*tables, args.keyword)


def _search_contacts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = _read_required_tables(spark, args, PLACES, CONTACTS, TECHSTACKS)
    return contacts_by_email(
        *tables, args.keyword, args.technology, args.population_above
    )


def _search_customer(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = _read_required_tables(spark, args, PLACES, CUSTOMER_MAPPINGS, TECHSTACKS)
    return entities_of_customer(*tables, args.customer_id)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = all_jobs().get(args.job)
    if job is None:
        raise UsageError(f"there is no job {args.job!r}; the command 'jobs' lists them")
    job_params = dict(list(inspect.signature(job).parameters.items())[2:])
    job_kwargs = {"load_time": datetime.now(UTC)} if "load_time" in job_params else {}
    if args.jdbc_url:
        job_kwargs["database"] = _get_database(spark, args)
    for setting in args.settings:
        name, _, text = setting.partition("=")
        parse = (
            _ARG_PARSERS.get(type(job_params[name].default), str)
            if name in job_params
            else str
        )
        try:
            job_kwargs[name] = parse(text)
        except ValueError as error:
            raise UsageError(f"{name}: {error}") from error
    if unknown_params := sorted(job_kwargs.keys() - job_params.keys()):
        raise UsageError(f"{args.job} takes {list(job_params)}, not {unknown_params}")
    return job(spark, args.data_dir, **job_kwargs)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _read_required_tables(
    spark: SparkSession, args: argparse.Namespace, *tables: TableSpec
) -> list[DataFrame]:
    """Read the tables, raising if any is missing so a wrong location can't look like no matches."""
    source = _get_storage(spark, args)
    if missing := [table.name for table in tables if not source.has_table(table.name)]:
        raise UsageError(
            f"cannot read {', '.join(missing)}; check the location or load first"
        )
    return [source.read(table) for table in tables]


def _get_storage(spark: SparkSession, args: argparse.Namespace) -> Warehouse | Database:
    return (
        _get_database(spark, args)
        if args.jdbc_url
        else Warehouse(spark, args.warehouse)
    )


def _get_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    password = os.environ.get(PASSWORD_VARIABLE)
    return Database(spark, args.jdbc_url, args.jdbc_user, password, args.jdbc_class)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_bool(text: str) -> bool:
    if text not in ("true", "false"):
        raise ValueError("expected true or false")
    return text == "true"


# Each job parameter is parsed according to the type of its default value.
_ARG_PARSERS: dict[type, Callable] = {
    int: int,
    float: float,
    bool: _parse_bool,
    datetime: _parse_timestamp,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="civicroster", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print without --output"
        )
        return subparser

    load_cmd = add_command(
        "load", _load, "load delivered CSV files into the five tables"
    )
    load_cmd.add_argument("--mode", choices=SAVE_MODES, default="append")
    load_cmd.add_argument(
        "--load-time", type=_parse_timestamp, default=datetime.now(UTC)
    )
    load_cmd.add_argument(
        "--on-violation", choices=ON_VIOLATION, help="uphold the constraints"
    )
    load_cmd.add_argument(
        "--delivery", help="store under this name, once; repeat it to resume"
    )
    load_cmd.add_argument(
        "--provenance", action="store_true", help="store each row's file with it"
    )

    check_cmd = add_command(
        "check",
        _check,
        "preview, audit and check delivered CSV files without loading them",
    )
    check_cmd.add_argument(
        "--offenders", action="store_true", help="list the offending rows instead"
    )

    for file_cmd in (load_cmd, check_cmd):
        file_cmd.add_argument(
            "paths", nargs="+", help="<table>.csv, folders of those, or table=path"
        )
        file_cmd.add_argument(
            "--require-all", action="store_true", help="fail without all five feeds"
        )

    withdraw_cmd = add_command(
        "withdraw", _withdraw, "remove the rows that --provenance loaded from a path"
    )
    withdraw_cmd.add_argument("delivery", help="a delivered file, or a folder of them")
    withdraw_cmd.add_argument("--warehouse", required=True)

    watch_cmd = add_command(
        "watch", _watch, "load the CSV files that have landed since the last run"
    )
    watch_cmd.add_argument("landing")
    watch_cmd.add_argument("--warehouse", required=True)

    title_cmd = add_command(
        "search-title", _search_title, "find entities by the job titles of their staff"
    )
    title_cmd.add_argument("--keyword", default=defaults.TITLE_KEYWORD)

    contacts_cmd = add_command(
        "search-contacts", _search_contacts, "find contacts by email and employer"
    )
    contacts_cmd.add_argument("--keyword", default=defaults.EMAIL_KEYWORD)
    contacts_cmd.add_argument("--technology", default=defaults.TECHNOLOGY)
    contacts_cmd.add_argument(
        "--population-above", type=float, default=defaults.POPULATION_ABOVE
    )

    customer_cmd = add_command(
        "search-customer", _search_customer, "list the entities in a customer's CRM"
    )
    customer_cmd.add_argument("--customer-id", default=defaults.CUSTOMER)

    run_cmd = add_command("run", _run, "run a job on a folder of Parquet feeds")
    run_cmd.add_argument("job")
    run_cmd.add_argument("data_dir")
    run_cmd.add_argument(
        "settings", nargs="*", metavar="name=value", help="the job's parameters"
    )
    run_cmd.add_argument("--jdbc-url")

    for table_cmd in (load_cmd, title_cmd, contacts_cmd, customer_cmd):
        storage_group = table_cmd.add_mutually_exclusive_group(required=True)
        storage_group.add_argument(
            "--warehouse", help="the folder of the Parquet tables"
        )
        storage_group.add_argument(
            "--jdbc-url", help="the database that holds the tables"
        )
    for jdbc_cmd in (load_cmd, title_cmd, contacts_cmd, customer_cmd, run_cmd):
        jdbc_cmd.add_argument(
            "--jdbc-user", help=f"its password is in ${PASSWORD_VARIABLE}"
        )
        jdbc_cmd.add_argument("--jdbc-class", help="for instance org.postgresql.Driver")

    subparsers.add_parser("jobs", help="list the jobs that 'run' knows").set_defaults(
        command=None
    )
    return parser
