"""The options of each command."""

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from dailylake.cli import commands
from dailylake.functions.dates import date_range
from dailylake.queries import all_queries
from dailylake.sources.lake import Lake


def parse(argv: Sequence[str] | None) -> Namespace:
    """Read a command line. ``run`` is the command's function and ``dates`` its logical dates."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "dates" in args:
        if bool(args.start_date) != bool(args.end_date):
            parser.error("--start-date and --end-date go together")
        args.dates = sorted(
            set(args.dates or date_range(args.start_date, args.end_date))
        )
        if not args.dates:
            parser.error("--end-date lies before --start-date")
    return args


def application_name(args: Namespace) -> str:
    """``DATASET-JOB-YYYYMMDD``, the form by which the event log reports recognise a run."""
    days = (
        args.dates if "dates" in args else [args.run_date] if "run_date" in args else []
    )
    if not days:
        return f"dailylake-{args.command}"
    job = (
        f"agg-salt{args.salt}"
        if args.command == "aggregate" and len(days) == 1
        else args.command
    )
    return f"{args.dataset}-{job}-{days[0].replace('-', '')}"


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="dailylake", description="Daily batch jobs for a data lake."
    )
    choices = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable, *groups: Callable, aliases: Sequence[str] = ()
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = choices.add_parser(
            name, aliases=aliases, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for add_options in groups:
            add_options(sub)
        return sub

    command(commands.land, _lake, _one_date).add_argument(
        "files", nargs="+", metavar="FILE"
    )
    command(commands.export, _lake, _input)
    command(commands.ingest_check, _lake, _dates)
    command(commands.aggregate, _lake, _dates, _dedup, _salt)
    command(commands.validate, _lake, _dates, _gate)
    command(commands.publish, _lake, _dates, _gate)
    command(
        commands.run,
        _lake,
        _dates,
        _dedup,
        _salt,
        _gate,
        _run_mode,
        aliases=["backfill"],
    )
    command(commands.read, _lake, _dates, _report)
    command(commands.reconcile, _lake, _only_dates, _report)
    command(commands.compact, _lake, _file_sizes)
    command(commands.diff, _lake, _dates, _report)
    command(commands.check_rules, _lake, _dates, _report)
    command(
        commands.profile,
        _lake,
        _dates,
        _report,
        _choice_argument("report", commands.RAW_PROFILES),
    )
    command(commands.convert, _lake, _dates, _choice_argument("job", commands.CSV_JOBS))
    command(commands.merge, _lake, _input)
    command(commands.generate, _lake, _one_date, _generator)
    command(commands.skew_experiment, _lake, _one_date, _salt).set_defaults(salt=16)
    command(commands.word_count, _input).add_argument(
        "--output", required=True, metavar="FOLDER"
    )
    command(
        commands.audit, _lake, _report, _choice_argument("report", commands.LAKE_AUDITS)
    )
    command(
        commands.history,
        _input,
        _report,
        _choice_argument("report", commands.ATTEMPT_REPORTS),
    )
    command(
        commands.logs, _input, _report, _choice_argument("report", commands.LOG_REPORTS)
    )
    command(
        commands.stream,
        _lake,
        _input,
        _trigger,
        _choice_argument("job", commands.STREAMS),
    )
    command(
        commands.query, _input, _report, _choice_argument("name", sorted(all_queries()))
    )
    return parser


def _choice_argument(
    name: str, choices: Iterable[str]
) -> Callable[[ArgumentParser], object]:
    options = {
        "choices": list(choices),
        "metavar": name.upper(),
        "help": "one of %(choices)s",
    }
    return lambda parser: parser.add_argument(name, **options)


def _lake(parser: ArgumentParser) -> None:
    root = os.environ.get("LAKE")
    parser.add_argument(
        "--lake",
        type=_root,
        default=root,
        required=not root,
        help="root path; default $LAKE",
    )
    parser.add_argument("--dataset", default=Lake.dataset, help="the folder under raw/")
    parser.add_argument(
        "--table", default=Lake.totals, help="the folder under staging/, curated/"
    )
    parser.add_argument(
        "--tabs-are-data",
        action="store_true",
        help="do not take raw lines of only tabs for blank",
    )


def _one_date(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-date", type=_day, required=True, help="the date of the data"
    )


def _dates(parser: ArgumentParser) -> None:
    either = parser.add_mutually_exclusive_group(required=True)
    either.add_argument(
        "--run-date",
        dest="dates",
        type=_day,
        nargs="+",
        action="extend",
        metavar="DATE",
        help="the dates of the data, not the day of the run",
    )
    either.add_argument("--start-date", type=_day, help="the first date of a range")
    parser.add_argument("--end-date", type=_day, help="the last date of the range")


def _dedup(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--dedup-by",
        choices=commands.DEDUP_STRATEGIES,
        default="id",
        help="what makes rows copies of one event; cleansed-id also tidies the categories",
    )


def _salt(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--salt", type=_count, default=1, help="sub-groups per category; 1 is off"
    )


def _gate(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--max-null-rate",
        type=_share,
        default=0.0,
        help="allowed share of null categories",
    )


def _run_mode(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--skip-published", action="store_true", help="leave marked dates alone"
    )


def _only_dates(parser: ArgumentParser) -> None:
    options = {"dest": "only_dates", "type": _day, "nargs": "+", "metavar": "DATE"}
    parser.add_argument("--run-date", help="by default all published dates", **options)


def _file_sizes(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--min-mib", type=float, default=128, help="merge files smaller on average"
    )
    parser.add_argument(
        "--max-mib", type=float, default=256, help="split files larger than this"
    )


def _generator(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=_count, default=2_000_000, help="events to generate"
    )
    parser.add_argument(
        "--hot-fraction", type=_share, default=0.9, help="the hot key's share"
    )
    parser.add_argument(
        "--num-cold", type=_count, default=200, help="the number of other keys"
    )
    parser.add_argument(
        "--overwrite", action="store_true", help="replace the date's raw files"
    )


def _input(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, metavar="FOLDER", help="the folder to read"
    )


def _report(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="FOLDER", help="write all rows to a new Parquet folder"
    )
    parser.add_argument(
        "--show", type=_count, default=50, help="rows to print without --output"
    )


def _trigger(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    parser.add_argument(
        "--files-per-batch", type=_count, help="by default all that are waiting"
    )


def _root(text: str) -> str:
    if not text:
        raise ArgumentTypeError("the lake root is empty")
    return text


def _day(text: str) -> str:
    try:
        return str(date.fromisoformat(text))
    except ValueError:
        raise ArgumentTypeError(
            f"{text!r} is not a date of the form YYYY-MM-DD"
        ) from None


def _count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"{text!r} is not a whole number above 0")
    return int(text)


def _share(text: str) -> float:
    try:
        if 0 <= float(text) <= 1:
            return float(text)
    except ValueError:
        pass
    raise ArgumentTypeError(f"{text!r} is not a number from 0 to 1")
