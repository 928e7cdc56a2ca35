"""The command line: ``python -m leadmill <command> --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leadmill import schemas
from leadmill.config import Settings
from leadmill.operators.integrity import integrity_violations
from leadmill.operators.postings import cap_results
from leadmill.plans import (
    audit,
    backfill,
    company_jobs,
    contact_jobs,
    exports,
    ingest,
    maintenance,
)
from leadmill.plans.deletion import delete_companies
from leadmill.plans.install import create_state
from leadmill.plans.lead_run import run_leads, run_new_postings
from leadmill.plans.signatures import sign_registry
from leadmill.plans.steps import filter_configured_searches
from leadmill.queries import catalogue
from leadmill.session import get_session
from leadmill.sources.inputs import Inputs
from leadmill.sources.landed import CsvSet
from leadmill.sources.store import Store
from leadmill.streaming import postings as posting_streams
from leadmill.streaming import replies as reply_streams
from leadmill.streaming.scrapes import open_scrapes, run_completed_scrapes
from leadmill.streaming.sink import run_stream

# The options that each kind of work heeds. Any other is refused rather than ignored.
_SEARCH_OPTIONS = ("roles", "sites", "country", "lookback_hours")
_MATCH = ("match_threshold",)
_JUDGE = ("max_employees",)
_FIND = ("categories",)
_TIME = ("run_time",)
_EXPORT_OPTIONS = ("batch_size", "campaign_id", "skip_known_emails")
_FULL_RUN_OPTIONS = _MATCH + _JUDGE + _FIND + _EXPORT_OPTIONS


class _Job(NamedTuple):
    function: Callable
    options: tuple[str, ...] = ()


_STEPS = {
    "resolve": _Job(company_jobs.resolve_companies, _TIME + _MATCH),
    "request-lookups": _Job(company_jobs.request_lookups, _TIME + _MATCH),
    "enrich": _Job(company_jobs.enrich_companies, _TIME + _MATCH + _JUDGE),
    "settle-lookups": _Job(company_jobs.settle_late_replies, _TIME + _JUDGE),
    "retry-lookups": _Job(company_jobs.retry_pending_lookups, _TIME + _JUDGE),
    "list-requests": _Job(
        company_jobs.publish_outstanding_requests, _TIME + _MATCH + _JUDGE + _FIND
    ),
    "refresh-verdicts": _Job(company_jobs.refresh_verdicts, _JUDGE),
    "append-history": _Job(company_jobs.append_job_history, _TIME + _MATCH),
    "upsert-companies": _Job(company_jobs.upsert_posted_companies, _TIME),
    "request-contacts": _Job(contact_jobs.request_contacts, _FIND),
    "discover": _Job(contact_jobs.discover_contacts, _TIME + _FIND),
    "insert-verified": _Job(contact_jobs.insert_all_verified, _TIME),
    "refresh-contacts": _Job(contact_jobs.refresh_contact_statuses),
    "apply-acks": _Job(contact_jobs.apply_acks, _TIME),
    "merge-companies": _Job(maintenance.merge_duplicate_companies, _MATCH),
    "sign-registry": _Job(sign_registry, _MATCH),
    "compact-history": _Job(maintenance.compact_job_history),
}

_STREAMS = {
    "runs": _Job(posting_streams.daily_lead_runs, _SEARCH_OPTIONS + _FULL_RUN_OPTIONS),
    "scrapes": _Job(run_completed_scrapes, _SEARCH_OPTIONS + _FULL_RUN_OPTIONS),
    "adverts": _Job(posting_streams.track_adverts),
    "counts": _Job(posting_streams.count_postings),
    "alerts": _Job(posting_streams.raise_hiring_alerts, _MATCH),
    "verdicts": _Job(reply_streams.merge_verdicts, _JUDGE),
    "confirmations": _Job(reply_streams.confirm_candidates),
    "acks": _Job(reply_streams.sync_acknowledged),
}

_STREAMED_TABLES = (
    schemas.POSTINGS,
    schemas.SCRAPE_ENDS,
    schemas.ENRICHMENT_RESPONSES,
    schemas.FINDER_RESPONSES,
    schemas.VERIFICATIONS,
    schemas.EXPORT_ACKS,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if idle := _find_unused_options(args):
        parser.error(f"{', '.join(map(_flag, idle))} would have no effect here")
    vars(args).setdefault("run_time", datetime.now(UTC))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leadmill").setLevel(logging.INFO)
    try:
        return args.command(get_session(), args) or 0
    except exports.ExportError as error:
        raise SystemExit(str(error)) from error


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the state tables that are missing, empty or from existing Parquet tables."""
    create_state(
        Store(spark, args.state), Inputs(spark, args.seed) if args.seed else None
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load landed search results into the stored postings, setting broken lines aside."""
    store = Store(spark, args.state)
    if args.format == "csv":
        columns = args.columns.split(",") if args.columns else schemas.POSTINGS.columns
        ingest.ingest_csv_sets(store, [CsvSet(args.folder, columns)])
    else:
        ingest.ingest_search_folders(store, args.folder, args.format)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Do one whole run over the postings that were scraped by its time and that no run has taken."""
    store, inputs = _open_store_and_inputs(spark, args)
    postings = (store if args.ingested else inputs).read(schemas.POSTINGS)
    settings = _build_settings(args)

    def choose(rows: DataFrame) -> DataFrame:
        if not args.wanted_only:
            return rows
        return cap_results(
            filter_configured_searches(rows, settings), settings.results_per_search
        )

    if args.all_postings:
        run_id = run_leads(store, inputs, choose(postings), args.run_time, settings)
    else:
        run_id = run_new_postings(
            store, inputs, postings, args.run_time, settings, choose, whole_files=True
        )
    store.read(schemas.RUNS, audit.run_part_name(run_id)).show(vertical=True)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Do one whole run for each scrape day that has not had one."""
    store, inputs = _open_store_and_inputs(spark, args)
    postings = (store if args.ingested else inputs).read(schemas.POSTINGS)
    days = backfill.backfill(store, inputs, postings, _build_settings(args))
    print(f"Processed {len(days)} days: {' '.join(map(str, days))}")


def _step(spark: SparkSession, args: argparse.Namespace) -> None:
    """Do one stage of a run, or one housekeeping job, on its own."""
    store, inputs = _open_store_and_inputs(spark, args)
    job = _STEPS[args.name].function
    _call_with_accepted_args(
        job,
        store=store,
        inputs=inputs,
        run_time=args.run_time,
        settings=_build_settings(args),
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job from where it last stopped."""
    store, inputs = _open_store_and_inputs(spark, args)
    streams = {
        table.name: inputs.stream(table, args.files_per_batch)
        for table in _STREAMED_TABLES
    }
    context = {
        "inputs": inputs,
        "blocklist": inputs.blocklist,
        "settings": _build_settings(args),
    }
    quiet = (
        None if args.quiet_minutes is None else timedelta(minutes=args.quiet_minutes)
    )
    run_stream(
        _call_with_accepted_args(
            _STREAMS[args.name].function, store=store, **context, **streams
        ),
        args.every,
        quiet,
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the unsent leads under a run id. A run never has two documents for one batch."""
    if (
        exports.export_leads(
            *_open_store_and_inputs(spark, args), args.run_id, _build_settings(args)
        )
        is None
    ):
        print(f"Run {args.run_id} has been answered, so its export stays as it is.")


def _claim(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take a run's export over for sending, so that it is never replaced, and print its folder."""
    print(
        exports.claim_export(
            _open_existing_store(spark, args.state), args.run_id, args.sender
        )
    )


def _delete(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete companies together with their jobs, contacts, open lookups and requests."""
    changed = delete_companies(
        _open_existing_store(spark, args.state, args.output), args.where
    )
    print(f"Deleted rows of: {', '.join(changed) or 'no table'}")


def _changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish how the registry has changed since an earlier version of the state."""
    store = _open_existing_store(spark, args.state, args.output)
    maintenance.publish_registry_changes(store, args.since).groupBy(
        "change_type"
    ).count().show()


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Count the integrity violations in the state. The exit status is 1 if there are any."""
    state = _open_existing_store(spark, args.state).snapshot()
    violations = integrity_violations(
        {table: state.read(table) for table in schemas.STATE_TABLES}
    )
    counts = sorted(violations.groupBy("table_name", "rule_name").count().collect())
    for table_name, rule_name, count in counts:
        print(table_name, rule_name, count)
    return 1 if counts else 0


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the state's version, the folders that it reads, and the scrapes that it holds back."""
    state = _open_existing_store(spark, args.state).snapshot()
    print(f"version {state.version}", *state.live_folders(), sep="\n")
    for day, scrape in open_scrapes(state).items():
        announced = (
            "no end marker"
            if scrape.announced is None
            else f"{scrape.announced} announced"
        )
        print(f"holding {day}: {scrape.arrived} postings, {announced}")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a folder of tables, which stays unchanged, and show or write its result."""
    result = catalogue()[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _open_store_and_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Store, Inputs]:
    """The store and the inputs. A new store starts from any state tables among the inputs."""
    store = Store(spark, args.state, args.output)
    inputs = Inputs(spark, args.input)
    create_state(store, seed=inputs)
    return store, inputs


def _open_existing_store(
    spark: SparkSession, root: str, output_root: str | None = None
) -> Store:
    """A store that must be there, so that a mistyped folder isn't taken for a sound, empty state."""
    store = Store(spark, root, output_root)
    if store.snapshot().version == 0:
        raise SystemExit(f"There is no state in {store.root}")
    return store


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        **{
            field.name: getattr(args, field.name)
            for field in fields(Settings)
            if field.name in args
        }
    )


def _find_unused_options(args: argparse.Namespace) -> list[str]:
    """The options that were given although the chosen job does not use them."""
    given = vars(args).keys() & _OPTIONS.keys()
    if args.command is _stream and args.quiet_minutes is not None:
        if args.name != "runs" or not args.every:
            given.add("quiet_minutes")
    if args.command in (_step, _stream):
        return sorted(
            given
            - set((_STEPS if args.command is _step else _STREAMS)[args.name].options)
        )
    if args.command is _run and not args.wanted_only:
        return sorted(given - set(_TIME + _FULL_RUN_OPTIONS))
    return (
        ["columns"]
        if args.command is _ingest and args.columns and args.format != "csv"
        else []
    )


def _flag(option: str) -> str:
    return f"--{option.replace('_', '-')}"


def _call_with_accepted_args(job: Callable, **available: object) -> object:
    """Call ``job`` with those of the ``available`` arguments that it takes."""
    taken = inspect.signature(job).parameters
    return job(**{name: value for name, value in available.items() if name in taken})


def _moment(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


_OPTIONS = {
    "run_time": {"type": _moment, "help": "ISO time, UTC (default: now)"},
    "roles": {"nargs": "+"},
    "sites": {"nargs": "+"},
    "country": {},
    "lookback_hours": {"type": int},
    "results_per_search": {"type": int},
    "match_threshold": {"type": int},
    "max_employees": {"type": int},
    "categories": {"nargs": "+", "help": "best first"},
    "batch_size": {"type": int},
    "campaign_id": {},
    "skip_known_emails": {"action": "store_true"},
}


def _build_options_parser(*names: str) -> argparse.ArgumentParser:
    """A parent parser with these options, which are absent from the arguments unless given."""
    parser = argparse.ArgumentParser(add_help=False, argument_default=argparse.SUPPRESS)
    for name in names:
        parser.add_argument(_flag(name), **_OPTIONS[name])
    return parser


def _build_parser() -> argparse.ArgumentParser:
    state = argparse.ArgumentParser(add_help=False)
    state.add_argument("--state", required=True, help="folder of the stored state")

    job = argparse.ArgumentParser(add_help=False, parents=[state])
    job.add_argument(
        "--input", required=True, help="folder of postings and service replies"
    )
    job.add_argument(
        "--output", help="folder for requests and exports (default: the state's)"
    )

    ingested = argparse.ArgumentParser(add_help=False)
    ingested.add_argument(
        "--ingested", action="store_true", help="use the postings from ingest"
    )

    parser = argparse.ArgumentParser(
        "leadmill", description="Turn job postings into sales leads."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable,
        *parents: argparse.ArgumentParser,
        menu: dict[str, _Job] | None = None,
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.lstrip("_"),
            parents=parents,
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
            epilog="\n".join(
                f"{name}: {_get_docstring_summary(item.function)}"
                for name, item in (menu or {}).items()
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(command=command)
        if menu:
            sub.add_argument(
                "name", choices=menu, metavar="name", help="one of those listed below"
            )
        return sub

    add(_init, state).add_argument("--seed", help="folder of existing state tables")
    loader = add(_ingest, state)
    loader.add_argument("folder")
    loader.add_argument("--format", choices=["json", "csv", "parquet"], default="json")
    loader.add_argument(
        "--columns", help="CSV header (default: all columns of the postings)"
    )
    runner = add(_run, job, ingested, _build_options_parser(*_OPTIONS))
    runner.add_argument(
        "--wanted-only",
        action="store_true",
        help="apply the search filter and result cap",
    )
    runner.add_argument(
        "--all-postings", action="store_true", help="take all, and mark none as taken"
    )
    add(
        _backfill,
        job,
        ingested,
        _build_options_parser(*_SEARCH_OPTIONS, *_FULL_RUN_OPTIONS),
    )
    add(
        _step, job, _build_options_parser(*_TIME, *_MATCH, *_JUDGE, *_FIND), menu=_STEPS
    )
    streamer = add(
        _stream,
        job,
        _build_options_parser(*_SEARCH_OPTIONS, *_FULL_RUN_OPTIONS),
        menu=_STREAMS,
    )
    streamer.add_argument(
        "--every", help="keep running, and poll at this interval: '5 minutes'"
    )
    streamer.add_argument(
        "--quiet-minutes", type=float, help="take a scrape as ended after such a pause"
    )
    streamer.add_argument("--files-per-batch", type=int)
    add(_export, job, _build_options_parser(*_EXPORT_OPTIONS)).add_argument(
        "--run-id", type=int, required=True
    )
    claimer = add(_claim, state)
    claimer.add_argument("--run-id", type=int, required=True)
    claimer.add_argument(
        "--sender", required=True, help="name of the client that will send it"
    )
    eraser = add(_delete, state)
    eraser.add_argument("--where", required=True, help="SQL condition on companies")
    eraser.add_argument(
        "--output", help="folder for the remaining requests (default: the state's)"
    )
    feed = add(_changes, state)
    feed.add_argument("--since", type=int, required=True, help="version of the state")
    feed.add_argument(
        "--output", help="folder for the change table (default: the state's)"
    )
    add(_check, state)
    add(_status, state)
    query = add(
        _query, menu={name: _Job(function) for name, function in catalogue().items()}
    )
    query.add_argument("--input", required=True, help="folder of all tables")
    query.add_argument("--output", help="new folder for the result as Parquet")
    return parser
