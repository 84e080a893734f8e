"""Jobs that produce the bundle valuation report for each customer segment."""

import functools
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull

from basketweave.jobs.catalog import RawFiles, run_catalog_job
from basketweave.jobs.progress import StageRunner
from basketweave.jobs.segments import fit_segment_model
from basketweave.operators.baskets import (
    category_baskets,
    validate_products_in_catalog,
    screen_lines,
)
from basketweave.operators.valuation import (
    bundle_report,
    validate_unique_customers,
    value_segments,
)
from basketweave.runtime.scratch import (
    keeps_only_result,
    materialize,
    scratch_scope,
    materialize_or_inline,
)
from basketweave.runtime.sizing import can_broadcast
from basketweave.settings import BundleSettings, CatalogSettings, SegmentSettings
from basketweave.sources import csv_files, schemas
from basketweave.sources.editions import current_path
from basketweave.sources.tables import write_table

logger = logging.getLogger(__name__)

_REPORT_COLUMNS = {
    "segment_id": "int",
    "rank": "int",
    "items": "string",
    "category_names": "string",
    "freq": "bigint",
    "all_confidence": "double",
    "gross_margin": "double",
}


class PromotionFiles(NamedTuple):
    """Paths of the promotion job's three input CSV files."""

    sales: str
    catalog: str
    dictionary: str


class PromotionResult(NamedTuple):
    """The published report and the counts of excluded sales lines by reason."""

    report: DataFrame
    set_aside: dict[str, int]


def run_valuation_job(
    baskets: DataFrame,
    segments: DataFrame,
    by: str,
    dictionary: DataFrame,
    report_path: str,
    settings: BundleSettings = BundleSettings(),
) -> DataFrame:
    """Write and return the bundle report for any mapping of customer_id to segment column ``by``."""
    validate_unique_customers(segments)
    report = _report(baskets, segments, by, dictionary, settings)
    csv_files.write_csv(report, report_path, [by, "rank"])
    return report.orderBy(by, "rank")


@keeps_only_result
def _report(
    baskets: DataFrame,
    segments: DataFrame,
    by: str,
    dictionary: DataFrame,
    settings: BundleSettings,
) -> DataFrame:
    valuations = value_segments(baskets, segments, by, settings)
    return materialize_or_inline(bundle_report(valuations, dictionary, by), "report")


def run_promotion_job(
    spark: SparkSession,
    inputs: PromotionFiles,
    output: str,
    segment_settings: SegmentSettings = SegmentSettings(),
    bundle_settings: BundleSettings = BundleSettings(),
    strict: bool = False,
) -> PromotionResult:
    """Segment customers, find each segment's top bundles and compute their gross margin.

    Writes ``set_aside``, ``baskets``, ``model``, ``segments`` and the CSV ``report`` under
    ``output``. Rerunning an interrupted job resumes from the last completed stage or clustering
    pass, and changing settings reruns only the affected stages. Each file is parsed at most once,
    and a malformed line fails the job before any existing output is modified.

    Args:
        strict: Fail on a product missing from the catalog instead of excluding its lines.
    """

    @functools.cache
    def read_inputs() -> tuple[DataFrame, DataFrame]:
        return (
            materialize(
                csv_files.read_retail_csv(spark, inputs.sales, "sales"), "sales"
            ),
            materialize(csv_files.read_catalog(spark, inputs.catalog), "catalog"),
        )

    @functools.cache
    def get_screened_lines() -> DataFrame:
        sales, catalog = read_inputs()
        lines = screen_lines(sales, catalog)
        # Two stages read these lines. A broadcast join is cheap to recompute, but a shuffle isn't.
        return lines if can_broadcast(catalog) else materialize(lines, "screened-lines")

    def read_output(name: str) -> DataFrame:
        return spark.read.parquet(f"{output}/{name}")

    def write_excluded_lines(path: str) -> None:
        write_table(
            get_screened_lines()
            .select(*schemas.SALES, "reason")
            .dropna(subset="reason"),
            path,
        )

    def write_baskets(path: str) -> None:
        write_table(
            category_baskets(get_screened_lines().filter(isnull("reason"))), path
        )

    def write_segments(path: str) -> None:
        fit_result = fit_segment_model(
            read_output("baskets"), f"{output}/model", segment_settings
        )
        write_table(fit_result.segments, path)

    def write_report(path: str) -> None:
        baskets = read_output("baskets")
        segments = read_output("segments")
        report = _report(baskets, segments, "segment_id", dictionary, bundle_settings)
        csv_files.write_csv(report, path, ["segment_id", "rank"])

    with scratch_scope(spark):
        dictionary = materialize_or_inline(
            csv_files.read_dictionary(spark, inputs.dictionary), "dictionary"
        )
        if strict:
            validate_products_in_catalog(*read_inputs())
        runner = StageRunner(
            spark, output, [current_path(spark, path) for path in inputs]
        )
        runner.stage("set_aside", [f"{output}/set_aside"], write_excluded_lines)
        runner.stage("baskets", [f"{output}/baskets"], write_baskets)
        runner.stage(
            "segments", [f"{output}/segments"], write_segments, segment_settings
        )
        runner.stage("report", [f"{output}/report"], write_report, bundle_settings)

    excluded_counts = dict(
        read_output("set_aside").groupBy("reason").agg(count("*")).collect()
    )
    logger.info("lines set aside: %s", excluded_counts)
    report = csv_files.read_csv(
        spark, f"{output}/report", _REPORT_COLUMNS, line_breaks=True
    )
    return PromotionResult(report.orderBy("segment_id", "rank"), excluded_counts)


def run_pipeline(
    spark: SparkSession,
    raw: RawFiles,
    output: str,
    catalog_settings: CatalogSettings = CatalogSettings(),
    segment_settings: SegmentSettings = SegmentSettings(),
    bundle_settings: BundleSettings = BundleSettings(),
) -> PromotionResult:
    """Run the resumable end-to-end pipeline, from raw exports to the bundle report.

    The catalog job writes ``prepared/catalog`` and ``prepared/dictionary`` under ``output``, and
    the promotion job reads them from there.
    """
    prepared_dir = f"{output}/prepared"
    inputs = PromotionFiles(
        raw.sales, f"{prepared_dir}/catalog", f"{prepared_dir}/dictionary"
    )
    StageRunner(spark, prepared_dir, list(raw)).stage(
        "catalog",
        [inputs.catalog, inputs.dictionary],
        lambda *paths: run_catalog_job(spark, raw, *paths, catalog_settings),
        catalog_settings,
    )
    return run_promotion_job(spark, inputs, output, segment_settings, bundle_settings)
