"""Find and repair anomalies in the weekly speed profiles of a road network."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from speedmend.operators.holidays import build_holiday_calendar
from speedmend.plans import steps
from speedmend.plans.incremental import IncrementalSummaries
from speedmend.plans.landing import LandingZone
from speedmend.plans.publication import PublishedProfile
from speedmend.plans.resumable import resume
from speedmend.plans.segment_releases import SegmentTable
from speedmend.queries import (
    audits,
    jobs,
    loading,
    models,
    outcomes,
    profiles,
    stages,
    streams,
    tuning,
)
from speedmend.session import build_session
from speedmend.settings import DEFAULTS, Settings
from speedmend.sources import schemas
from speedmend.sources.tables import Locations, Source, Tables
from speedmend.sources.tilegroups import TilegroupFolders
from speedmend.streaming.catalog import STREAMS
from speedmend.tuning.search import with_winners

_LOCATION_FIELDS = [field.name for field in fields(Locations) if field.name != "spark"]


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the modules in `speedmend.queries`, by name."""
    return {
        name: function
        for module in (
            loading,
            jobs,
            stages,
            profiles,
            audits,
            outcomes,
            tuning,
            models,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def tilegroup_range(text: str) -> range:
    """The tilegroups of '1-154', both ends included, or of '37'."""
    first, _, last = text.partition("-")
    tilegroups = range(int(first), int(last or first) + 1)
    if not tilegroups:
        raise ValueError(f"{text} holds no tilegroup")
    return tilegroups


def month(text: str) -> date:
    """The first day of '2024-03'."""
    return date.fromisoformat(f"{text}-01")


def file_limit(text: str) -> dict[str, int]:
    """The limit of 'final_profiles=5000000' for that output, or of '5000000' for all four."""
    output, _, rows = text.rpartition("=")
    if int(rows) < 1 or output not in ("", *steps.OUTPUTS):
        raise ValueError(f"{text} is no limit for an output")
    return dict.fromkeys([output] if output else steps.OUTPUTS, int(rows))


def _load_settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    settings = (
        Settings.from_dict(json.loads(args.settings.read_text()))
        if args.settings
        else DEFAULTS
    )
    if args.holiday_years:
        settings = replace(settings, holiday_years=tuple(args.holiday_years))
    return (
        with_winners(spark.read.parquet(args.winners), settings)
        if args.winners
        else settings
    )


def _build_scratch(spark: SparkSession, args: argparse.Namespace) -> steps.Scratch:
    limits = {
        output: rows for limit in args.rows_per_file for output, rows in limit.items()
    }
    return steps.Scratch(
        spark, args.scratch, "overwrite" in args and args.overwrite, limits
    )


def _build_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.tables:
        return Tables(spark, args.tables)
    return Locations(spark, *[getattr(args, name) for name in _LOCATION_FIELDS])


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Step 1: store the suspect segments' profiles and their observations by week bin."""
    steps.summarize(
        _build_source(spark, args),
        _build_scratch(spark, args),
        args.tilegroups,
        _load_settings(spark, args),
    )


def _correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Step 2: flag and correct the bins that step 1 stored."""
    steps.correct(
        _build_scratch(spark, args), args.tilegroups, _load_settings(spark, args)
    )


def _finalize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Step 3: merge the corrections of step 2 into the complete profiles."""
    if args.tables:
        original = Tables(spark, args.tables).profile_table
    else:
        original = TilegroupFolders(spark, args.profiles, schemas.PROFILES)
    steps.finalize(original, _build_scratch(spark, args), args.tilegroups)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """All three steps, followed by a count of what they stored."""
    totals = steps.run_all(
        _build_source(spark, args),
        _build_scratch(spark, args),
        args.tilegroups,
        _load_settings(spark, args),
    )
    if args.output:
        totals.write.parquet(args.output)
    else:
        for line in [totals.columns, *totals.orderBy("tilegroup").collect()]:
            print(*line, sep="\t")


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Steps 1 and 2 in waves of tilegroups, going on from wherever an earlier run stopped."""
    resume(
        _build_source(spark, args),
        _build_scratch(spark, args),
        _load_settings(spark, args),
        args.wave_size,
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the final profiles of the tilegroups whose inputs or settings changed, and withdraw retired ones."""
    published = PublishedProfile(spark, args.folder, _load_settings(spark, args))
    print(
        "changed tilegroups:",
        published.update(_build_source(spark, args).inputs(), whole_network=True),
    )
    _write_or_show(published.read(), args)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """File delivered observations by tilegroup and quarantine the unusable ones."""
    LandingZone(spark, args.folder).land(
        spark.read.schema(schemas.OBSERVATIONS).parquet(args.delivered), args.part
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a map release's segment lines into the stored segments, which start as the current ones."""
    tables = Tables(spark, args.tables)
    segments = SegmentTable(spark, args.folder)
    if not segments.exists():
        segments.create(tables.road_segments)
    segments.merge(args.release, tables.stored("segment_lines"))
    _write_or_show(segments.last_actions(), args)


def _accumulate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add months of deliveries to the stored bin summaries of all segments."""
    inputs = _build_source(spark, args).inputs()
    settings = _load_settings(spark, args)
    calendar = build_holiday_calendar(inputs.holidays, settings.holiday_years)
    summaries = IncrementalSummaries(spark, args.folder, inputs.network, calendar)
    summaries.add_months(inputs.observations, *args.months)
    _write_or_show(summaries.read(settings.trim_ratio), args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files in an inbox, going on from wherever it last stopped."""
    kind = STREAMS[args.job]
    job = kind.build(
        kind.inbox(spark, args.inbox).stream(), args.folder, Tables(spark, args.tables)
    )
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()
        _write_or_show(job.read(), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    _write_or_show(discover_queries()[args.name](spark, args.tables), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="speedmend", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        action: Callable, *parents: argparse.ArgumentParser, **options
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        added = commands.add_parser(
            name, parents=parents, help=summary, description=summary, **options
        )
        added.set_defaults(action=action)
        return added

    source, scratch, chosen, tuned, tables, state, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    source.add_argument(
        "--tables",
        help="a folder of flat Parquet tables, instead of the five locations",
    )
    for name in _LOCATION_FIELDS:
        source.add_argument(f"--{name.replace('_', '-')}", metavar="LOCATION")
    scratch.add_argument(
        "--scratch",
        required=True,
        help="the folder that holds the outputs of the steps",
    )
    scratch.add_argument(
        "--rows-per-file",
        type=file_limit,
        action="append",
        default=[],
        metavar="[OUTPUT=]ROWS",
    )
    chosen.add_argument(
        "--tilegroups", type=tilegroup_range, metavar="FIRST-LAST", help="default: all"
    )
    chosen.add_argument(
        "--overwrite",
        action="store_true",
        help="replace what is stored for these tilegroups",
    )
    tuned.add_argument(
        "--settings",
        type=Path,
        help="a JSON file of settings that differ from the defaults",
    )
    tuned.add_argument(
        "--winners",
        metavar="LOCATION",
        help="the stored result of tune_correction_parameters",
    )
    tuned.add_argument(
        "--holiday-years", type=int, nargs="+", metavar="YEAR", help="default: all"
    )
    tables.add_argument(
        "--tables", required=True, help="a folder of flat Parquet tables"
    )
    state.add_argument(
        "--folder", required=True, help="where the job keeps its progress and results"
    )
    output.add_argument(
        "--output",
        help="a new folder for a copy of the result; without it a few rows are shown",
    )

    command(_summarize, source, scratch, chosen, tuned)
    command(_correct, scratch, chosen, tuned)
    original = command(_finalize, scratch, chosen).add_mutually_exclusive_group(
        required=True
    )
    original.add_argument("--tables", help="a folder of flat Parquet tables")
    original.add_argument("--profiles", metavar="LOCATION")
    command(_run, source, scratch, chosen, tuned).add_argument(
        "--output", help="a new folder for the counts"
    )
    waves = command(_resume, source, scratch, tuned)
    waves.add_argument("--wave-size", type=int, default=40, help="tilegroups per wave")
    command(_publish, source, tuned, state, output)
    land = command(_land, state)
    land.add_argument(
        "--delivered", required=True, help="Parquet files of observations"
    )
    land.add_argument(
        "--part",
        default="",
        help="a name for these files, if the same days come in several parts",
    )
    command(_merge, tables, state, output).add_argument(
        "--release", required=True, help="the release's name"
    )
    accumulate = command(_accumulate, source, tuned, state, output)
    accumulate.add_argument(
        "--months", type=month, nargs="+", required=True, metavar="YYYY-MM"
    )
    stream = command(_stream, tables, state, output)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes' or so",
    )
    queries = discover_queries()
    listing = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )
    query = command(
        _query,
        tables,
        output,
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, or that of the process."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "observations" in args:
        located = [getattr(args, name) is not None for name in _LOCATION_FIELDS]
        if any(located) if args.tables else not all(located):
            parser.error("give either --tables or all five locations")
    if any("=" not in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")
    try:
        args.action(
            build_session(dict(setting.split("=", 1) for setting in args.conf)), args
        )
    except (FileExistsError, FileNotFoundError) as refusal:
        parser.exit(1, f"{parser.prog}: {refusal}\n")
