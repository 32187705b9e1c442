"""Command-line interface for preparing and querying layers, inspecting inputs and running predefined queries."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cityhum.functions.geojson import object_json
from cityhum.functions.projection import MONTE_MARIO
from cityhum.jobs.map_release import NoiseFeed, publish_map
from cityhum.jobs.noise import prepare_noise
from cityhum.jobs.profiles import profile_tables
from cityhum.jobs.published_map import PublishedMap
from cityhum.jobs.traffic import prepare_traffic, write_traffic_file
from cityhum.operators.audits import inspect_feed
from cityhum.operators.stored_layers import audit_coverage
from cityhum.plans.registry import find_queries
from cityhum.session import build_session
from cityhum.sources.csv import write_csv, write_csv_file
from cityhum.sources.geojson_pieces import read_collections
from cityhum.sources.inputs import read_measurements
from cityhum.sources.noise_layer import index_noise_layer
from cityhum.sources.outputs import publish_parquet, require_output_path
from cityhum.sources.releases import restore_release
from cityhum.sources.traffic_layer import read_traffic_layer


def _show_report(report_df: DataFrame) -> None:
    report_df.show(truncate=False, vertical=True)


def _prepare_traffic(spark: SparkSession, **options) -> None:
    _show_report(prepare_traffic(spark, **options))


def _prepare_noise(spark: SparkSession, **options) -> None:
    result = prepare_noise(spark, **options)
    index_noise_layer(spark, f"{options['output_dir']}/noise.parquet")
    _show_report(result.report)


def _publish_map(
    spark: SparkSession, output_dir: str, noise_path: str | None, **options
) -> None:
    noise = NoiseFeed(
        noise_path, *(options.pop(name) for name in NoiseFeed._fields[1:])
    )
    print(
        "Released",
        publish_map(
            spark, noise=noise if noise_path else None, map_dir=output_dir, **options
        ),
    )


def _query_map(
    spark: SparkSession,
    output_dir: str,
    question: str,
    layer: str,
    frame: int | None,
    save: str | None,
    **request,
) -> None:
    published = PublishedMap(spark, output_dir)
    if frame is not None:
        request["start"], request["end"] = published.window(frame)
    if question == "slice":
        df = published.layer(layer).slice(**request, save_as=save).select("feature")
    elif question == "value_range":
        df = published.layer(layer).value_range(**request)
    else:
        df = (
            published.intervals()
            if question == "intervals"
            else getattr(published.layer(layer), question)()
        )
    if not save:
        json_df = (
            df
            if question == "slice"
            else df.select(object_json({name: df[name] for name in df.columns}))
        )
        for (line,) in json_df.toLocalIterator():
            print(line)
    elif question != "slice":
        publish_parquet(df, save)


def _audit_geojson(spark: SparkSession, path: str) -> None:
    df = (
        audit_coverage(read_collections(spark, require_output_path(spark, path)))
        .orderBy("file_id")
        .drop("file_id")
    )
    for (line,) in df.select(
        object_json({name: df[name] for name in df.columns})
    ).toLocalIterator():
        print(line)


def _export_geojson(spark: SparkSession, output_dir: str, target: str) -> None:
    totals, classes = read_traffic_layer(
        spark, f"{PublishedMap(spark, output_dir).folder}/traffic.parquet"
    ).classed
    write_traffic_file(totals, classes, target)


def _inspect_feed(spark: SparkSession, path: str) -> None:
    inspect_feed(read_measurements(spark, path)).show(truncate=False)


def _profile(spark: SparkSession, paths: list[str]) -> None:
    _show_report(profile_tables(spark, {path: path for path in paths}))


def _export_csv(spark: SparkSession, source: str, target: str, one_file: bool) -> None:
    if one_file:
        write_csv_file(spark.read.parquet(source), target)
    else:
        print(
            "Wrote {row_count} rows to {folder}".format(
                **write_csv(spark.read.parquet(source), target)
            )
        )


def _query(
    spark: SparkSession, name: str, data_dir: str, save: str | None, option: list[str]
) -> None:
    result_df = find_queries()[name](
        spark, data_dir, **dict(pair.split("=", 1) for pair in option)
    )
    (publish_parquet(result_df, save) if save else result_df).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cityhum", description="Urban traffic and noise analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True)

    traffic = commands.add_parser(
        "prepare-traffic", help="publish the building, road and traffic layers"
    )
    traffic.set_defaults(run=_prepare_traffic)
    noise = commands.add_parser("prepare-noise", help="publish the noise layer")
    noise.set_defaults(run=_prepare_noise)
    noise.add_argument(
        "--epsg",
        type=int,
        help="system of building files that record none; by default 3857",
    )
    noise.add_argument(
        "--single-line",
        dest="multiline",
        action="store_false",
        help="no CSV field spans lines",
    )
    release = commands.add_parser(
        "publish-map",
        help="publish all layers and the timeline together, as one release",
    )
    release.set_defaults(run=_publish_map)
    release.add_argument(
        "--gzip",
        dest="gzipped",
        action="store_true",
        help="compress the traffic and noise GeoJSON",
    )

    for job in (traffic, release):
        job.add_argument(
            "--traffic",
            dest="traffic_paths",
            nargs="+",
            required=True,
            help="Parquet or CSV feeds",
        )
        job.add_argument("--roads", dest="roads_path", required=True)
        job.add_argument(
            "--epsg",
            type=int,
            default=MONTE_MARIO,
            help="system of geometry files that record none",
        )

    for job in (noise, release):
        job.add_argument(
            "--noise",
            dest="noise_path",
            required=job is noise,
            help="Parquet or CSV readings",
        )
        job.add_argument(
            "--measures",
            nargs="+",
            default=[],
            required=job is noise,
            help="levels, such as Lden LAeq",
        )
        for column, default in NoiseFeed._field_defaults.items():
            job.add_argument(
                f"--{column}",
                default=default,
                help=f"name of the readings' {column} column",
            )

    for job in (traffic, noise, release):
        job.add_argument(
            "--buildings",
            dest="buildings_path",
            required=True,
            help="Parquet, GeoParquet or GeoJSON",
        )
        job.add_argument("--output", dest="output_dir", required=True)
        job.add_argument(
            "--time-layouts",
            nargs="+",
            default=[],
            help="tried after ISO, such as 'DD/MM/YYYY hh:mm'",
        )

    restore = commands.add_parser(
        "restore-map", help="make an earlier release of a map the current one again"
    )
    restore.set_defaults(run=restore_release)
    restore.add_argument("path")
    restore.add_argument("number", type=int)

    map_cmd = commands.add_parser(
        "map", help="answer a map's question from a published output folder"
    )
    map_cmd.set_defaults(run=_query_map)
    map_cmd.add_argument("output_dir")
    map_cmd.add_argument(
        "question",
        choices=["slice", "value_range", "variables", "ranges", "bounds", "intervals"],
    )
    map_cmd.add_argument(
        "--layer", default="traffic", help="traffic, noise, roads or buildings"
    )
    map_cmd.add_argument("--start")
    map_cmd.add_argument("--end")
    map_cmd.add_argument(
        "--frame",
        type=int,
        help="an entry of the timeline, instead of --start and --end",
    )
    map_cmd.add_argument("--variable", default="vehicles")
    map_cmd.add_argument("--scope", choices=["filtered", "global"], default="filtered")
    map_cmd.add_argument(
        "--save",
        help="instead of printing JSON lines, publish a slice as GeoJSON or else Parquet here",
    )

    geojson = commands.add_parser(
        "export-geojson", help="write a published traffic layer as one GeoJSON file"
    )
    geojson.set_defaults(run=_export_geojson)
    geojson.add_argument("output_dir")
    geojson.add_argument("target")

    audit = commands.add_parser(
        "audit-geojson",
        help="show the status and time span of GeoJSON files of any size",
    )
    audit.set_defaults(run=_audit_geojson)
    audit.add_argument("path")

    inspect = commands.add_parser(
        "inspect-feed", help="show the time coverage of a Parquet or CSV feed"
    )
    inspect.set_defaults(run=_inspect_feed)
    inspect.add_argument("path")

    profile = commands.add_parser(
        "profile", help="show the size, columns and first rows of Parquet tables"
    )
    profile.set_defaults(run=_profile)
    profile.add_argument("paths", nargs="+")

    export = commands.add_parser(
        "export-csv", help="convert a Parquet table to CSV for spreadsheets"
    )
    export.set_defaults(run=_export_csv)
    export.add_argument("source")
    export.add_argument("target")
    export.add_argument(
        "--one-file",
        action="store_true",
        help="write a single file instead of a folder",
    )

    queries = find_queries()
    query = commands.add_parser(
        "query",
        help="run a ready-made query on a data folder",
        epilog="\n".join(
            f"{name}: {query_fn.__doc__}" for name, query_fn in sorted(queries.items())
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.set_defaults(run=_query)
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--save", help="publish the result as Parquet at this path")
    query.add_argument(
        "--option",
        action="append",
        default=[],
        help="a text parameter, such as variable=speed",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command using the active Spark session, creating one if needed."""
    options = vars(_build_parser().parse_args(argv))
    options.pop("run")(build_session(), **options)
