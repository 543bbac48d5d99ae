"""The command line: ``python -m inkmeter COMMAND --help``. Any failure ends with status 1."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from inkmeter import catalog
from inkmeter.operators.quality import QualityError, enforce
from inkmeter.periods import DAY, DateRange
from inkmeter.plans.reports.mail import Routing
from inkmeter.session import build_session
from inkmeter.settings import Settings
from inkmeter.sinks.csv import sink_csv_gzip, sink_csv_snapshot
from inkmeter.sinks.folders import superseded_folders
from inkmeter.sinks.releases import superseded_releases
from inkmeter.sinks.versions import superseded
from inkmeter.sources.jdbc import Database, source_sql_query
from inkmeter.sources.schemas import SourceError
from inkmeter.storage import checkpointed, exists

log = logging.getLogger("inkmeter")

ROWS_SHOWN = 100


def _day_range(text: str) -> DateRange:
    first, _, last = text.partition("..")
    return DateRange(date.fromisoformat(first), date.fromisoformat(last or first) + DAY)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _file_text(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8")
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _json_file(path: str) -> dict:
    return json.loads(_file_text(path))


# The option for each parameter that a job may have besides its output folder.
JOB_OPTIONS = {
    "publish_dir": {
        "metavar": "DIR",
        "help": "folder of the published copy (default: OUTPUT/published)",
    },
    "days": {
        "type": _day_range,
        "metavar": "FIRST..LAST",
        "help": "the dates to cover, both included",
    },
    "template": {
        "type": _file_text,
        "metavar": "FILE",
        "help": "HTML with $name placeholders",
    },
    "shard_dir": {
        "metavar": "DIR",
        "help": "folder of daily analytics shards (default: made in OUTPUT/shards)",
    },
    "null_gate": {
        "action": "store_true",
        "help": "refuse a table with null or NaN cells",
    },
    "gated_days": {
        "nargs": "*",
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "runs with the null gate on",
    },
    "requests": {
        "required": True,
        "metavar": "TABLE",
        "help": "Parquet table of the user ids to erase",
    },
    "every": {
        "type": _seconds,
        "metavar": "SECONDS",
        "help": "keep polling for new files at this interval",
    },
}

WRITERS = {
    "parquet": lambda rows, path: rows.write.parquet(path),
    "csv": sink_csv_snapshot,
    "csv.gz": sink_csv_gzip,
}


def _add_settings(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--data",
        required=True,
        metavar="DIR",
        help="folder that holds the input tables",
    )
    add = command.add_argument_group(
        "settings", argument_default=argparse.SUPPRESS
    ).add_argument
    add(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time of the run, UTC unless it says otherwise (now)",
    )
    add("--time-zone", help="zone of the report days and weeks")
    add(
        "--tracking-start",
        type=date.fromisoformat,
        help="first local day with tracked traffic",
    )
    add("--sites", nargs="+", metavar="SITE", help="cover only these sites")
    add(
        "--rates",
        type=json.loads,
        metavar="JSON",
        help='rates instead of the rate card, as {"site": 4.5}',
    )
    add("--default-rate", type=float, help="rate of a site that has none")
    add("--roi-days", type=int, help="length of the ROI span")
    add(
        "--excluded-post-types",
        nargs="*",
        metavar="TYPE",
        help="post types that ROI leaves out",
    )
    add(
        "--keep-unmatched",
        action="store_true",
        help="keep posts without metadata or type in ROI",
    )
    add("--history-days", type=int, help="days of traffic that the weekly report reads")
    add("--lookback", type=int, help="earlier weeks in a baseline")
    add(
        "--threshold-pct", type=float, help="change beyond which a trend is high or low"
    )
    add(
        "--sessions-by-user",
        action="store_true",
        help="tell engaged sessions apart by user too",
    )
    add(
        "--measure-engagement-trend",
        action="store_true",
        help="measure the weekly engaged-time trend",
    )
    add("--min-rows", type=int, help="fewest ROI rows per site for a checked export")


def _add_routing(command: argparse.ArgumentParser) -> None:
    add = command.add_argument_group("addresses").add_argument
    add(
        "--sender",
        required=True,
        metavar="ADDRESS",
        help="the From address of the messages",
    )
    add(
        "--recipients",
        required=True,
        metavar="A,B",
        help="the To addresses of sites without their own",
    )
    add(
        "--site-recipients",
        type=json.loads,
        default={},
        metavar="JSON",
        help='as {"site": "a@b.org,c@d.org"}',
    )


def _add_result_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output",
        metavar="DIR",
        help="new folder for the result (default: print its first rows)",
    )
    command.add_argument("--format", choices=list(WRITERS), default="parquet")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="inkmeter", description="Revenue, traffic and engagement analytics."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, purpose: str, action) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=purpose.replace("%", "%%"), description=purpose
        )
        command.set_defaults(action=action)
        return command

    add_command("list", "List the analyses that `run` accepts.", _list_analyses)

    run = add_command(
        "run", "Run one analysis, and print or save its result.", _run_analysis
    )
    run.add_argument("analysis", choices=list(catalog.analyses()), metavar="ANALYSIS")
    _add_result_options(run)
    _add_settings(run)

    extract = add_command(
        "extract", "Run SQL in a database, and print or save its result.", _extract
    )
    extract.add_argument("--url", required=True, help="JDBC address")
    extract.add_argument("--sql", required=True, type=_file_text, metavar="FILE")
    extract.add_argument(
        "--properties",
        type=_json_file,
        default={},
        metavar="FILE",
        help="user and password, as JSON",
    )
    extract.add_argument(
        "--split-by",
        metavar="COLUMN",
        help="column to split the read on (the first integer or date)",
    )
    extract.add_argument("--splits", type=int, default=8)
    _add_result_options(extract)

    expired = add_command(
        "superseded", "List the replaced folders that may be expired.", _list_superseded
    )
    expired.add_argument(
        "folder",
        metavar="DIR",
        help="a stored table, or a folder of exports or releases",
    )

    for name, job in catalog.jobs().items():
        command = add_command(name, catalog.purpose(job), _run_job)
        command.add_argument(
            "--output", required=True, metavar="DIR", help="the job's own folder"
        )
        for parameter in inspect.signature(job).parameters:
            if parameter in JOB_OPTIONS:
                command.add_argument(
                    f"--{parameter.replace('_', '-')}", **JOB_OPTIONS[parameter]
                )
            elif parameter == "routing":
                _add_routing(command)
        _add_settings(command)
    return parser


def _settings(arguments: argparse.Namespace) -> Settings:
    names = {field.name for field in dataclasses.fields(Settings)}
    given = {name: value for name, value in vars(arguments).items() if name in names}
    return Settings(**{"run_time": datetime.now(UTC), **given})


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _deliver(
    result: DataFrame, output: str | None = None, file_format: str = "parquet"
) -> None:
    """Save or print a result. One with a ``passed`` column is a check, and fails the command unless all passed."""
    is_check = "passed" in result.columns
    if is_check:
        result = checkpointed(result)
    if output is None:
        result.show(ROWS_SHOWN, truncate=60)
    elif exists(result.sparkSession, output):
        raise FileExistsError(f"{output} exists already")
    else:
        WRITERS[file_format](result, output)
    if is_check:
        enforce(result)


def _list_analyses(arguments: argparse.Namespace) -> None:
    for name, analysis in catalog.analyses().items():
        print(f"{name:30}{catalog.purpose(analysis)}")


def _list_superseded(arguments: argparse.Namespace) -> None:
    for find in (superseded, superseded_folders, superseded_releases):
        for folder in find(_session(), arguments.folder):
            print(folder)


def _run_analysis(arguments: argparse.Namespace) -> None:
    result = catalog.analyses()[arguments.analysis](
        _session(), arguments.data, _settings(arguments)
    )
    _deliver(result, arguments.output, arguments.format)


def _extract(arguments: argparse.Namespace) -> None:
    database = Database(arguments.url, arguments.properties)
    result = source_sql_query(
        _session(), database, arguments.sql, arguments.split_by, arguments.splits
    )
    _deliver(result, arguments.output, arguments.format)


def _run_job(arguments: argparse.Namespace) -> None:
    options = {
        name: value for name, value in vars(arguments).items() if name in JOB_OPTIONS
    }
    if "requests" in options:
        options["requests"] = _session().read.parquet(options["requests"])
    if "sender" in arguments:
        options["routing"] = Routing(
            arguments.sender, arguments.recipients, arguments.site_recipients
        )
    job = catalog.jobs()[arguments.command]
    result = job(
        _session(), arguments.data, _settings(arguments), arguments.output, **options
    )
    if "passed" in result.columns:
        _deliver(result)
    log.info("%s finished in %s", arguments.command, arguments.output)


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    arguments = build_parser().parse_args(argv)
    try:
        arguments.action(arguments)
    except (QualityError, SourceError, FileExistsError) as error:
        log.error("%s failed: %s", arguments.command, error)
        return 1
    except Exception:
        log.exception("%s failed", arguments.command)
        return 1
    return 0
