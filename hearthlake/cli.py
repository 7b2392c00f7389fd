"""Command-line interface with one subcommand per job. A failed job exits with a non-zero status."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthlake.catalog import LAKE_REPORTS, REPORTS, describe_report, parse_settings
from hearthlake.errors import DataError, HearthlakeError, SetupError
from hearthlake.files import Location
from hearthlake.operators.hierarchy import TraversalResult
from hearthlake.plans import load, maintenance, merge, preprocess, retention
from hearthlake.reports.inputs import is_lake
from hearthlake.session import build_session
from hearthlake.sinks.converted_logs import ConvertedLogs
from hearthlake.sinks.dataset import TARGET_FILE_BYTES
from hearthlake.sinks.lake import WRONG_LOCALE_MESSAGE, Lake
from hearthlake.sources.geography import read_geography
from hearthlake.sources.log_files import read_lines, stream_lines
from hearthlake.sources.tables import read_records, stream_table
from hearthlake.streaming.geography import LiveCountries
from hearthlake.streaming.ingest import start_conversion_stream, start_load_stream
from hearthlake.streaming.searches import HourlyDemand, LatestSearches, Sessions

logger = logging.getLogger("hearthlake")

Job = Callable[[SparkSession, Namespace], None]

MAX_DISPLAY_ROWS = 100

_STREAMS = (
    "convert",
    "load",
    "load-raw",
    "hourly-demand",
    "sessions",
    "latest-search",
    "countries",
)

# Positional arguments shared by the subcommands.
_ARGUMENTS = {
    "raw": {"help": "raw log file, or folder of them"},
    "logs": {"help": "JSON-lines log file, or folder of them"},
    "records": {
        "help": "Parquet file or folder of typed log records, or log files of the given --format"
    },
    "visitors": {"help": "Parquet file or folder with a column user_id"},
    "before": {
        "help": "the first day to keep, as YYYY-MM-DD",
        "type": date.fromisoformat,
    },
    "geography": {"help": "Parquet path, SQLite file or JDBC URL"},
    "lake": {"help": "the lake's folder"},
    "tables": {"help": "folder of the portal's Parquet tables, or a lake"},
    "inbox": {"help": "folder in which new files appear"},
    "output": {"help": "folder to write to"},
    "countries": {
        "help": "'' stands for no country",
        "nargs": "+",
        "type": lambda name: name or None,
    },
    "report": {"help": ", ".join(REPORTS), "choices": list(REPORTS), "metavar": "name"},
    "settings": {
        "help": "as listed by the describe command",
        "nargs": "*",
        "metavar": "setting=value",
    },
    "stream": {"help": ", ".join(_STREAMS), "choices": _STREAMS, "metavar": "name"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job selected by the command-line arguments and return the exit status."""
    options = _parser().parse_args(argv)
    if options.command == "describe":
        print(describe_report(options.report))
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"hearthlake {options.command}"
    )
    try:
        _check_locale(spark, options)
        options.job(spark, options)
    except HearthlakeError as error:
        logger.error("%s failed: %s", options.command, error, exc_info=error.__cause__)
        return 1
    logger.info("%s finished", options.command)
    return 0


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hearthlake",
        description="Load and analyse a property portal's search logs.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, job: Job, *arg_names: str) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    add_command("convert", _convert, "raw", "output")
    add_command("gather", _gather, "raw", "output")
    add_command("load", _load, "logs", "geography", "lake")
    add_command("load-raw", _load_raw, "raw", "geography", "lake")
    add_command("load-clean", _load_clean, "logs", "lake")
    add_command("merge", _merge, "records", "geography", "lake")
    add_command("recover", _recover, "geography", "lake")
    add_command("reload", _reload, "records", "geography", "lake", "countries")
    add_command("reenrich", _reenrich, "geography", "lake")
    add_command("archive", _archive, "lake", "output", "before")
    add_command("erase", _erase, "lake", "records", "visitors")
    add_command("compact", _compact, "lake")
    add_command("verify", _verify, "geography", "lake")
    add_command("status", _status, "lake")
    add_command("extract", _extract, "lake", "output", "countries")
    add_command("report", _report, "report", "tables", "settings")
    add_command("stream", _stream, "stream", "inbox", "output")
    describe_parser = subparsers.add_parser(
        "describe", help="Tell what a report returns and which settings it has."
    )
    describe_parser.add_argument("report", **_ARGUMENTS["report"])

    commands = subparsers.choices
    mode_group = commands["convert"].add_mutually_exclusive_group()
    mode_group.add_argument(
        "--strict", action="store_true", help="fail on any unreadable line"
    )
    mode_group.add_argument(
        "--resume",
        action="store_true",
        help="convert only files that no earlier run finished",
    )
    for name in ("load", "load-raw"):
        commands[name].add_argument(
            "--mergeable", action="store_true", help="also store what later merges need"
        )
    commands["merge"].add_argument(
        "--by-month", action="store_true", help="merge each month of arrival on its own"
    )
    commands["compact"].add_argument(
        "--file-mb", type=int, default=TARGET_FILE_BYTES >> 20, help="size to aim at"
    )
    for name in ("report", "stream"):
        commands[name].add_argument(
            "--save", help="new folder for the result, as plain Parquet"
        )
    commands["stream"].add_argument("--geography", **_ARGUMENTS["geography"])
    commands["stream"].add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    commands["stream"].add_argument(
        "--files-per-batch", type=int, help="work off a backlog in batches of this size"
    )
    for name in (
        "load",
        "load-raw",
        "merge",
        "recover",
        "reload",
        "reenrich",
        "verify",
        "stream",
    ):
        commands[name].add_argument(
            "--table", default="geography", help="the geography's table in a database"
        )
        commands[name].add_argument(
            "--jdbc",
            action="append",
            default=[],
            metavar="OPTION=VALUE",
            help="such as driver=org.postgresql.Driver",
        )
    for name in ("merge", "reload"):
        commands[name].add_argument(
            "--format", choices=("parquet", "json", "raw"), default="parquet"
        )
    return parser


def _convert(spark: SparkSession, options: Namespace) -> None:
    """Rewrite raw logs as JSON lines."""
    if options.resume:
        logger.info(
            "converted %d files",
            preprocess.ResumableConversion(spark, options.raw, options.output).finish(),
        )
    else:
        preprocess.convert_logs(spark, options.raw, options.output, options.strict)


def _gather(spark: SparkSession, options: Namespace) -> None:
    """Convert raw logs into one folder of well-typed records."""
    preprocess.consolidate_logs(spark, options.raw, options.output)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Replace the clean and the enriched dataset from JSON logs."""
    load.load_logs(
        spark,
        options.logs,
        options.geography,
        options.lake,
        options.mergeable,
        **_get_jdbc_options(options),
    )


def _load_raw(spark: SparkSession, options: Namespace) -> None:
    """Convert raw logs and load them."""
    load.load_raw_logs(
        spark,
        options.raw,
        options.geography,
        options.lake,
        options.mergeable,
        **_get_jdbc_options(options),
    )


def _load_clean(spark: SparkSession, options: Namespace) -> None:
    """Replace only the clean dataset."""
    load.load_clean_only(spark, options.logs, options.lake)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Add a delivery's new searches to the lake."""
    if options.by_month and options.format != "parquet":
        raise SetupError("log files do not tell when their lines arrived")
    places = _load_validated_places(spark, options)
    lake = Lake(spark, options.lake)
    if options.format != "parquet":
        lines_kwargs = {f"{options.format}_lines": read_lines(spark, options.records)}
        logger.info("%s", merge.merge_logs(places, lake, **lines_kwargs))
    elif options.by_month:
        _show(
            merge.merge_deliveries(
                merge.split_deliveries_by_month(read_records(spark, options.records)),
                places,
                lake,
            )
        )
    else:
        logger.info(
            "%s",
            merge.merge_delivery(read_records(spark, options.records), places, lake),
        )


def _recover(spark: SparkSession, options: Namespace) -> None:
    """Merge the quarantined lines that only lacked their conversion."""
    logger.info(
        "%s",
        merge.recover_unconverted(
            _load_validated_places(spark, options), _require_loaded_lake(spark, options)
        ),
    )


def _reload(spark: SparkSession, options: Namespace) -> None:
    """Backfill some countries of the enriched dataset."""
    if options.format == "parquet":
        log_df = read_records(spark, options.records)
    else:
        log_df = load.parse_log_lines(
            read_lines(spark, options.records), raw=options.format == "raw"
        )
    maintenance.reload_countries(
        log_df,
        _load_validated_places(spark, options),
        _require_loaded_lake(spark, options),
        options.countries,
    )


def _reenrich(spark: SparkSession, options: Namespace) -> None:
    """Correct the enriched dataset for a changed geography."""
    _show(
        maintenance.reenrich(
            _require_loaded_lake(spark, options), _load_validated_places(spark, options)
        )
    )


def _archive(spark: SparkSession, options: Namespace) -> None:
    """Move the searches from before a day into an archive."""
    retention.archive_searches(
        Lake(spark, options.lake), options.output, options.before
    )


def _erase(spark: SparkSession, options: Namespace) -> None:
    """Remove the searches that none but the listed visitors made."""
    log_df = read_records(spark, options.records)
    visitors_df = spark.read.parquet(options.visitors)
    logger.info(
        "erased %d searches",
        retention.erase_visitors(Lake(spark, options.lake), log_df, visitors_df),
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite the enriched dataset's small files into large ones."""
    logger.info(
        "compacted %s",
        maintenance.compact(
            _require_loaded_lake(spark, options), options.file_mb << 20
        ),
    )


def _verify(spark: SparkSession, options: Namespace) -> None:
    """Fail if the enriched dataset does not follow from the clean one and the geography."""
    verification_df = maintenance.verify_enriched(
        _require_loaded_lake(spark, options), _load_validated_places(spark, options)
    )
    # Safe to collect: there is only one row per partition directory.
    if mismatches := verification_df.filter("n_missing + n_stale > 0").collect():
        raise DataError(
            "; ".join(
                f"{row.country}: {row.n_missing} missing, {row.n_stale} stale"
                for row in mismatches
            )
        )


def _status(spark: SparkSession, options: Namespace) -> None:
    """Show the latest full load and what is stored for each country."""
    lake = Lake(spark, options.lake)
    logger.info("latest full load: %s", lake.runs.last())
    for folder in lake.leftovers():
        logger.warning("a stopped job left %s, which is no longer needed", folder.path)
    _show(maintenance.compute_partition_stats(_require_loaded_lake(spark, options)))


def _extract(spark: SparkSession, options: Namespace) -> None:
    """Copy some countries of the enriched dataset to a new Parquet folder."""
    _require_loaded_lake(spark, options).enriched.read(options.countries).write.parquet(
        options.output
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run a report or model, and store its result or show the first rows."""
    if options.report not in LAKE_REPORTS and is_lake(spark, options.tables):
        raise SetupError(
            f"{options.report} needs the portal's tables; a lake serves {', '.join(LAKE_REPORTS)}"
        )
    report_df = REPORTS[options.report](
        spark, options.tables, **parse_settings(options.report, options.settings)
    )
    if options.save:
        report_df.write.parquet(options.save)
    else:
        _show(report_df)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Process the files that have appeared since the last run."""

    def read_line_stream() -> DataFrame:
        return stream_lines(spark, options.inbox, options.files_per_batch)

    def read_log_stream() -> DataFrame:
        return stream_table(spark, options.inbox, "search_log", options.files_per_batch)

    trigger = {"processingTime": options.every} if options.every else None
    if options.stream == "convert":
        sink = ConvertedLogs(spark, options.output)
        query = start_conversion_stream(read_line_stream(), sink, trigger)
    elif options.stream in ("load", "load-raw"):
        lake = Lake(spark, options.output)
        is_raw = options.stream == "load-raw"
        sink = lake.enriched
        query = start_load_stream(
            read_line_stream(),
            _load_validated_places(spark, options),
            lake,
            trigger,
            is_raw,
        )
    elif options.stream == "hourly-demand":
        sink = HourlyDemand(spark, options.output)
        query = sink.follow(
            read_log_stream(), _load_validated_places(spark, options), trigger
        )
    elif options.stream == "countries":
        live_countries = LiveCountries(spark, options.output)
        changes_df = stream_table(
            spark, options.inbox, "geography_changes", options.files_per_batch
        )
        sink = live_countries.countries
        query = live_countries.follow(
            _load_geography(spark, options), changes_df, trigger
        )
    else:
        sink = (Sessions if options.stream == "sessions" else LatestSearches)(
            spark, options.output
        )
        query = sink.follow(read_log_stream(), trigger)
    query.awaitTermination()
    if options.save:
        sink.read().write.parquet(options.save)


def _check_locale(spark: SparkSession, options: Namespace) -> None:
    target_dir = getattr(options, "lake", None) or getattr(options, "output", None)
    if target_dir and not Location(spark, target_dir).takes_any_name():
        raise SetupError(WRONG_LOCALE_MESSAGE)


def _require_loaded_lake(spark: SparkSession, options: Namespace) -> Lake:
    lake = Lake(spark, options.lake)
    if not lake.enriched.exists():
        raise SetupError(f"nothing has been loaded into {options.lake}")
    return lake


def _load_geography(spark: SparkSession, options: Namespace) -> DataFrame:
    if not options.geography:
        raise SetupError("this job needs --geography")
    return read_geography(spark, options.geography, **_get_jdbc_options(options))


def _get_jdbc_options(options: Namespace) -> dict[str, str]:
    return {"table": options.table} | {
        key: value for key, _, value in (pair.partition("=") for pair in options.jdbc)
    }


def _load_validated_places(spark: SparkSession, options: Namespace) -> TraversalResult:
    return load.resolve_validated_places(_load_geography(spark, options))


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
