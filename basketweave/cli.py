"""The command line: the catalog job, the promotion job, both together, or a single analysis."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from basketweave.jobs.catalog import RawFiles, run_catalog_job
from basketweave.jobs.promotion import PromotionFiles, run_pipeline, run_promotion_job
from basketweave.runtime.scratch import scratch_scope
from basketweave.runtime.session import apply_default_settings
from basketweave.settings import BundleSettings, CatalogSettings, SegmentSettings
from basketweave.sources.tables import write_table


def _add_path_arguments(parser: argparse.ArgumentParser, **help_texts: str) -> None:
    for name, help_text in help_texts.items():
        parser.add_argument(f"--{name}", required=True, metavar="PATH", help=help_text)


def _add_catalog_options(parser: argparse.ArgumentParser) -> None:
    _add_path_arguments(
        parser, classes="product class CSV", products="product CSV", sales="sales CSV"
    )
    add_option = parser.add_argument_group("catalog options").add_argument
    add_option(
        "--levels", nargs="+", help="taxonomy columns to use (default: the first three)"
    )
    add_option(
        "--depth", type=int, help="use the first DEPTH levels instead of --levels"
    )
    add_option("--zero-index", action="store_true", help="number categories from 0")
    add_option(
        "--threshold",
        type=int,
        help="remove subcategories with this many sales lines or more",
    )
    add_option(
        "--skip-filtered",
        action="store_true",
        help="blank products that have a removed label",
    )
    add_option(
        "--wholesale-share", type=float, help="purchase price as a share of unit cost"
    )
    add_option(
        "--line-breaks",
        action="store_true",
        help="quoted product values may span lines",
    )


def _add_promotion_options(parser: argparse.ArgumentParser) -> None:
    _add_path_arguments(parser, output="folder for the report and the tables behind it")
    add_option = parser.add_argument_group("segment and bundle options").add_argument
    add_option("--segments", type=int, help="number of customer segments")
    add_option("--passes", type=int, help="clustering passes")
    add_option("--seed", type=int, help="picks the starting baskets")
    add_option("--normalize", choices=["max", "mean"], help="how centroids are scaled")
    add_option(
        "--min-support",
        type=float,
        help="share of a segment's baskets that a bundle needs",
    )
    add_option("--top-k", type=int, help="bundles per segment")
    add_option(
        "--population",
        choices=["filtered", "segment"],
        help="baskets that measure confidence",
    )
    add_option(
        "--scope", choices=["all", "own"], help="baskets that a bundle is credited with"
    )


def _build_settings[T](settings_cls: type[T], args: argparse.Namespace) -> T:
    options = {field.name: getattr(args, field.name) for field in fields(settings_cls)}
    try:
        return settings_cls(
            **{name: value for name, value in options.items() if value is not None}
        )
    except ValueError as error:
        raise SystemExit(f"error: {error}") from error


def _get_spark_session() -> SparkSession:
    return apply_default_settings(
        SparkSession.builder.appName("basketweave").getOrCreate()
    )


def _run_catalog_command(args: argparse.Namespace) -> None:
    settings = _build_settings(CatalogSettings, args)
    raw = RawFiles(args.classes, args.products, args.sales)
    run_catalog_job(_get_spark_session(), raw, args.catalog, args.dictionary, settings)


def _run_promotions_command(args: argparse.Namespace) -> None:
    settings = [
        _build_settings(settings_cls, args)
        for settings_cls in (SegmentSettings, BundleSettings)
    ]
    inputs = PromotionFiles(args.sales, args.catalog, args.dictionary)
    result = run_promotion_job(
        _get_spark_session(), inputs, args.output, *settings, strict=args.strict
    )
    result.report.show(100, truncate=60)


def _run_pipeline_command(args: argparse.Namespace) -> None:
    settings_classes = (CatalogSettings, SegmentSettings, BundleSettings)
    settings = [
        _build_settings(settings_cls, args) for settings_cls in settings_classes
    ]
    raw = RawFiles(args.classes, args.products, args.sales)
    result = run_pipeline(_get_spark_session(), raw, args.output, *settings)
    result.report.show(100, truncate=60)


def _run_analysis_command(args: argparse.Namespace) -> None:
    module_name, _, function_name = args.name.partition(".")
    try:
        analysis = getattr(
            importlib.import_module(f"basketweave.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise SystemExit(
            f"error: basketweave.plans has no analysis {args.name}"
        ) from error
    if args.output and "output" not in inspect.signature(analysis).parameters:
        raise SystemExit(
            f"error: {args.name} publishes nothing, so it takes no --output"
        )
    paths = [args.warehouse, args.output] if args.output else [args.warehouse]
    with scratch_scope(_get_spark_session()):
        result = analysis(_get_spark_session(), *paths)
        (write_table(result, args.result) if args.result else result).show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI subcommand. Cluster settings come from ``spark-submit`` or Spark's defaults."""
    parser = argparse.ArgumentParser(prog="basketweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    catalog_parser = subparsers.add_parser(
        "catalog", help="derive a catalog and its dictionary"
    )
    _add_catalog_options(catalog_parser)
    _add_path_arguments(
        catalog_parser,
        catalog="catalog CSV to write",
        dictionary="dictionary CSV to write",
    )
    catalog_parser.set_defaults(run=_run_catalog_command)

    promotions_parser = subparsers.add_parser(
        "promotions", help="find and value each segment's bundles"
    )
    _add_path_arguments(
        promotions_parser,
        sales="sales CSV",
        catalog="catalog CSV",
        dictionary="dictionary CSV",
    )
    _add_promotion_options(promotions_parser)
    promotions_parser.add_argument(
        "--strict", action="store_true", help="fail on an unlisted product"
    )
    promotions_parser.set_defaults(run=_run_promotions_command)

    pipeline_parser = subparsers.add_parser(
        "run", help="both jobs, from raw exports to valued bundles"
    )
    _add_catalog_options(pipeline_parser)
    _add_promotion_options(pipeline_parser)
    pipeline_parser.set_defaults(run=_run_pipeline_command)

    analysis_parser = subparsers.add_parser(
        "analysis", help="run one ready-made analysis or stream"
    )
    analysis_parser.add_argument(
        "name", help="a function of basketweave.plans, like bundles.top_bundles"
    )
    _add_path_arguments(analysis_parser, warehouse="folder of the Parquet tables")
    analysis_parser.add_argument(
        "--output", metavar="PATH", help="folder for its tables and its state"
    )
    analysis_parser.add_argument(
        "--result", metavar="PATH", help="also write the result as Parquet"
    )
    analysis_parser.set_defaults(run=_run_analysis_command)

    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("basketweave").setLevel(logging.INFO)
    args.run(args)
