"""The command line: list the jobs, run one, build networks from map files, and work on stored ones."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from functools import partial

from wayweave.catalog import JOBS
from wayweave.operators.catchments import (
    has_catchment_index,
    index_catchments,
    look_up_catchments,
)
from wayweave.operators.legacy import LegacyNetwork
from wayweave.operators.network import ROAD_NETWORKS, read_network
from wayweave.operators.profiles import CORRECTED_ROUTING, GENERAL_PROFILES
from wayweave.plans.imports import (
    import_networks,
    import_road_network,
    import_rule_networks,
)
from wayweave.plans.publishing import export_routes, export_watersheds, publish_drop_in
from wayweave.session import build_session
from wayweave.sources.geoparquet import export_georeferenced
from wayweave.sources.store import Store

_GENERAL_PROFILES_BY_NAME = {profile.name: profile for profile in GENERAL_PROFILES}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wayweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(action=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run a job on a folder of input tables"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument("--output", help="where a job that stores tables puts them")
    run_parser.add_argument(
        "--report",
        help="write the job's rows to this new Parquet folder instead of showing some",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_option,
        metavar="NAME=JSON",
        help="a job option",
    )
    run_parser.set_defaults(action=_run_job, fail=run_parser.error)

    import_parser = subparsers.add_parser(
        "import", help="build a network from a folder of map files"
    )
    import_parser.add_argument(
        "profile", choices=[*_GENERAL_PROFILES_BY_NAME, *ROAD_NETWORKS, "custom"]
    )
    import_parser.add_argument("folder")
    import_parser.add_argument("output")
    import_parser.add_argument(
        "--format",
        choices=["pbf", "xml"],
        help="by default, *.pbf files are PBF and all others XML",
    )
    import_parser.add_argument(
        "--rules",
        help="for custom: a Parquet table of profile, accepts, tag_key, tag_value",
    )
    import_parser.set_defaults(action=_import_files, fail=import_parser.error)

    def add_store_command(
        name: str, action: Callable[..., str], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("network", help="the output of an import or a build")
        subparser.add_argument("output")
        subparser.set_defaults(action=partial(_run_store_command, action))
        return subparser

    watersheds_parser = add_store_command(
        "watersheds",
        _run_watersheds_export,
        "export the watersheds of outlets as map layers",
    )
    watersheds_parser.add_argument("outlets", nargs="+", type=int, metavar="node_id")
    catchments_parser = add_store_command(
        "catchments",
        _run_catchments_export,
        "export whole catchments from an index, as GeoParquet",
    )
    catchments_parser.add_argument("outlets", nargs="+", type=int, metavar="node_id")
    add_store_command(
        "layers", _run_layers_export, "export vertices and edges as GeoParquet"
    )
    routes_parser = add_store_command(
        "routes", _run_routes_export, "export the routes of requests as map layers"
    )
    routes_parser.add_argument(
        "requests", help="a Parquet table of trial, from_node, to_node"
    )
    routes_parser.add_argument(
        "--legacy", help="a folder with a legacy network to route on as well"
    )
    add_store_command(
        "publish",
        lambda _, *stores: publish_drop_in(*stores),
        "write roads in the legacy layout",
    )

    options = parser.parse_args(argv)
    options.action(options)


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError as error:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=JSON") from error


def _list_jobs(_: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    print(
        "\n".join(
            f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}"
            for name, job in sorted(JOBS.items())
        )
    )


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_kwargs = dict(options.set) | (
        {"output": options.output} if options.output else {}
    )
    supported_options = list(inspect.signature(job).parameters)[2:]
    for name in job_kwargs.keys() - supported_options:
        options.fail(
            f"{options.job} has no option {name}; it has: {', '.join(supported_options) or 'none'}"
        )
    report_df = job(build_session(), options.data_dir, **job_kwargs)
    if options.report:
        report_df.write.parquet(options.report)
    else:
        report_df.show()


def _run_store_command(action: Callable[..., str], options: argparse.Namespace) -> None:
    spark = build_session()
    print(action(options, Store(spark, options.network), Store(spark, options.output)))


def _run_watersheds_export(
    options: argparse.Namespace, stored: Store, export: Store
) -> str:
    return export_watersheds(stored, options.outlets, export)


def _run_catchments_export(
    options: argparse.Namespace, stored: Store, export: Store
) -> str:
    if not has_catchment_index(stored):
        index_catchments(stored)
    return export_georeferenced(
        export, {"catchments": look_up_catchments(stored, options.outlets)}
    )


def _run_layers_export(_: argparse.Namespace, stored: Store, export: Store) -> str:
    network = read_network(stored)
    return export_georeferenced(
        export, {"vertices": network.vertices, "edges": network.edges}
    )


def _run_routes_export(
    options: argparse.Namespace, stored: Store, export: Store
) -> str:
    legacy = (
        LegacyNetwork.read(stored.spark, options.legacy) if options.legacy else None
    )
    return export_routes(
        stored, stored.spark.read.parquet(options.requests), export, legacy
    )


def _import_files(options: argparse.Namespace) -> None:
    if bool(options.rules) != (options.profile == "custom"):
        options.fail("the profile custom and --rules go together")
    store = Store(build_session(), options.output)
    if options.rules:
        import_rule_networks(
            store,
            options.folder,
            store.spark.read.parquet(options.rules),
            options.format,
        )
    elif options.profile in _GENERAL_PROFILES_BY_NAME:
        import_networks(
            store,
            options.folder,
            options.format,
            [_GENERAL_PROFILES_BY_NAME[options.profile]],
        )
    else:
        import_road_network(
            store,
            options.folder,
            options.format,
            options.profile == CORRECTED_ROUTING.name,
        )
    network = read_network(store)
    tables = {
        "vertices": network.vertices,
        "edges": network.edges,
        "damaged_files": store.read("damaged_files"),
    }
    for name, df in tables.items():
        print(f"{name}: {df.count()} rows")
