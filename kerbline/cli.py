"""Report on trip CSV and GeoJSON files, load them into tables, and run jobs on those tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import os
import pkgutil
import tempfile
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kerbline import plans
from kerbline.operators import prepared
from kerbline.operators.loading import NoUsableFilesError, filter_by_valid_header
from kerbline.operators.zones import NoZonesError, Zoning, load_zones
from kerbline.plans import inputs
from kerbline.plans.reports import build_report
from kerbline.session import build_session, changed_settings
from kerbline.sources.files import publish_text
from kerbline.sources.geojson_files import read_boundary_files
from kerbline.sources.tables import RAW_TRIP_COLUMNS, get_table_path
from kerbline.sources.trip_csv import TripFiles, read_trip_csv, with_trip_ids
from kerbline.staging import LOCAL_SCRATCH_ENV_VAR, resolve_output_dir

_NOW = "convert_timezone('UTC', localtimestamp())"
RECEIVED_AT_EXPRESSIONS = {
    "now": _NOW,
    "dropoff": f"coalesce(try_cast(dropoff_datetime AS TIMESTAMP_NTZ), {_NOW})",
}


def get_available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the jobs in :mod:`kerbline.plans`, keyed by ``module.function``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_candidate = (
                module is not inputs
                and func.__module__ == module.__name__
                and not name.startswith("_")
            )
            if is_candidate and list(inspect.signature(func).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[f"{module_info.name}.{name}"] = func
    return jobs


def _build_parser() -> argparse.ArgumentParser:
    session_args, zone_args, input_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    session_args.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    zone_args.add_argument(
        "--label", help="the property that names a zone (default: name)"
    )
    zone_args.add_argument(
        "--priority", help="the property that orders zones (default: cartodb_id)"
    )
    input_args.add_argument(
        "--trips", required=True, help="a trip CSV file, folder or glob"
    )
    input_args.add_argument(
        "--quoted", action="store_true", help="cells may stand in double quotes"
    )
    input_args.add_argument(
        "--boundaries",
        required=True,
        help="a FeatureCollection file, folder or glob of boroughs",
    )
    output_args.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, rows are shown",
    )
    output_args.add_argument(
        "--show",
        type=int,
        default=50,
        help="how many rows to show (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(prog="kerbline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the ready-made jobs")

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, parents=[session_args, *parents], help=help_text
        )
        subparser.set_defaults(handler=handler)
        return subparser

    run = add_command("run", _run, "run a ready-made job", zone_args, output_args)
    run.add_argument(
        "job",
        choices=get_available_jobs(),
        metavar="job",
        help="a name that 'kerbline jobs' lists",
    )
    run.add_argument("--data", required=True, help="the folder of input tables")
    run.add_argument(
        "--folder",
        help="where the job keeps its own files and tables; name it again to resume",
    )

    load = add_command(
        "load", _load, "turn plain files into a folder of tables", zone_args, input_args
    )
    load.add_argument(
        "--districts", help="FeatureCollections of a finer zoning than the boroughs"
    )
    load.add_argument(
        "--data", required=True, help="the folder in which to create the tables"
    )
    load.add_argument(
        "--received-at",
        choices=RECEIVED_AT_EXPRESSIONS,
        default="dropoff",
        help="when the records count as received; streams ignore those over a day late (default: %(default)s)",
    )

    add_command(
        "report", _report, "report on plain files", zone_args, input_args, output_args
    )
    prepare = add_command(
        "prepare",
        _prepare,
        "parse plain files and index the zones once",
        zone_args,
        input_args,
    )
    prepare.add_argument(
        "--folder", required=True, help="a new folder for the prepared tables"
    )
    analyse = add_command(
        "analyse", _analyse, "answer one question from prepared tables", output_args
    )
    analyse.add_argument("analysis", choices=prepared.ANALYSES)
    analyse.add_argument(
        "--folder", required=True, help="the folder that 'prepare' filled"
    )
    return parser


def _get_zone_properties(options: argparse.Namespace) -> dict[str, str]:
    return {
        role: name
        for role in inputs.ZONE_PROPERTY_SETTINGS
        if (name := getattr(options, role))
    }


def _load_boroughs(spark: SparkSession, options: argparse.Namespace) -> Zoning:
    files = read_boundary_files(spark, options.boundaries, inputs.BOROUGHS)
    return load_zones(files, **_get_zone_properties(options)).required()


def _read_raw_trips(spark: SparkSession, options: argparse.Namespace) -> TripFiles:
    return read_trip_csv(spark, options.trips, quoted=options.quoted)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = {inputs.BOROUGHS: options.boundaries, inputs.DISTRICTS: options.districts}
    layers = [
        read_boundary_files(spark, path, layer) for layer, path in paths.items() if path
    ]
    for files in layers:
        load_zones(files, **_get_zone_properties(options)).required()
    trips_df = with_trip_ids(
        filter_by_valid_header(
            _read_raw_trips(spark, options), f"{options.data}/quarantine"
        )
    )
    received_at = f"{RECEIVED_AT_EXPRESSIONS[options.received_at]} AS received_at"
    trips_df.selectExpr("trip_id", *RAW_TRIP_COLUMNS, received_at).write.parquet(
        get_table_path(options.data, "raw_trips")
    )
    reduce(DataFrame.union, layers).write.parquet(
        get_table_path(options.data, "boundary_files")
    )
    publish_text(
        spark,
        f"{options.data}/{inputs.ZONE_PROPERTIES_FILE}",
        json.dumps(_get_zone_properties(options)),
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = get_available_jobs()[options.job]
    if options.folder and "output_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{options.job} keeps no files, so it takes no --folder")
    overrides = {
        inputs.ZONE_PROPERTY_SETTINGS[role]: name
        for role, name in _get_zone_properties(options).items()
    }
    with changed_settings(spark, {**overrides, inputs.REQUIRE_ZONES_SETTING: "true"}):
        return job(
            spark,
            options.data,
            **({"output_dir": options.folder} if options.folder else {}),
        )


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    boroughs = _load_boroughs(spark, options)
    return build_report(
        filter_by_valid_header(
            _read_raw_trips(spark, options), resolve_output_dir(spark, "quarantine")
        ),
        boroughs,
    )


def _prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    prepared.prepare(
        _read_raw_trips(spark, options), _load_boroughs(spark, options), options.folder
    )


def _analyse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return prepared.analyse(spark, options.folder, options.analysis)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        print(
            "\n".join(
                f"{name:34}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in get_available_jobs().items()
            )
        )
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    os.environ.setdefault(
        LOCAL_SCRATCH_ENV_VAR,
        os.path.join(tempfile.gettempdir(), f"kerbline-{os.getpid()}"),
    )
    try:
        result = options.handler(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (NoZonesError, NoUsableFilesError) as error:
        raise SystemExit(str(error)) from None
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=60)
