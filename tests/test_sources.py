"""Tests for CSV I/O, sales feed parsing and output table writes."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from basketweave.runtime.sizing import create_local_df
from basketweave.sources import csv_files, schemas
from basketweave.sources.sales_feed import parse_feed
from basketweave.sources.tables import Warehouse, write_table
from tests.corner_shop import read_csv_lines
from tests.support import rows
from tests.warehouses import EDGE_CASE_FEED_LINES, EDGE_CASE_LABELS


def write_input_csv(directory, text):
    (directory / "input.csv").write_text(text)
    return str(directory / "input.csv")


def test_dictionary_round_trip_preserves_names(spark, tmp_path):
    entries = list(
        enumerate([*EDGE_CASE_LABELS, "Windows\r\nBreak", "Lone\rReturn", "\tTab"])
    )
    dictionary_df = create_local_df(spark, entries, schemas.to_ddl(schemas.DICTIONARY))
    csv_files.write_dictionary(dictionary_df, str(tmp_path))
    assert sorted(rows(csv_files.read_dictionary(spark, str(tmp_path)))) == entries


def test_catalog_csv_is_sorted_and_round_trips(spark, tmp_path):
    schema = "product_id bigint, categories array<bigint>, srp double, wholesale_price double"
    records = [(10, [2, 11], 2.5, 1.0, 0.25), (9, [], None, 0.07, 0.0)]
    catalog_df = create_local_df(spark, records, f"{schema}, inventory_cost double")
    csv_files.write_catalog(catalog_df, str(tmp_path))
    assert read_csv_lines(tmp_path) == [
        "product_id,categories,SRP,wholesale_price,inventory_cost",
        "9,,,0.07,0.00",
        "10,2-11,2.50,1.00,0.25",
    ]
    reloaded_df = csv_files.read_catalog(spark, str(tmp_path)).select(
        "product_id", "categories", "srp"
    )
    assert rows(reloaded_df) == [(10, [2, 11], Decimal("2.5")), (9, [], None)]


def test_parses_decimal_formatted_ids_without_precision_loss(spark, tmp_path):
    path = write_input_csv(
        tmp_path, "note,product_class_id,product_id\r\nx, ,123456789012345679.0000\r\n"
    )
    assert rows(csv_files.read_retail_csv(spark, path, "products")) == [
        (123456789012345679, None)
    ]


@pytest.mark.parametrize("text", ["n/a", "1.5"])
def test_read_fails_on_type_mismatch(spark, tmp_path, text):
    path = write_input_csv(tmp_path, f"product_id,product_class_id\n{text},1\n")
    with pytest.raises(
        PySparkException, match=f"product_id must be a bigint, found: {text}"
    ):
        csv_files.read_retail_csv(spark, path, "products").collect()


@pytest.mark.parametrize("line", ["3,4", "3,4,5,6"])
def test_read_fails_on_wrong_field_count_despite_column_pruning(spark, tmp_path, line):
    path = write_input_csv(
        tmp_path, f"product_id,product_class_id,note\n1,2,x\n{line}\n"
    )
    with pytest.raises(Exception, match="Malformed"):
        csv_files.read_retail_csv(spark, path, "products").select(
            "product_id"
        ).collect()


def test_large_product_file_is_split_across_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "10000")
    lines = "".join(f'{product_id},1,"Tea, ""green"""\n' for product_id in range(5000))
    path = write_input_csv(
        tmp_path, f"product_id,product_class_id,product_name\n{lines}"
    )
    partition_ids_df = csv_files.read_retail_csv(spark, path, "products").select(
        spark_partition_id()
    )
    assert partition_ids_df.count() == 5000 and partition_ids_df.distinct().count() > 5


def test_schema_error_reports_missing_csv_column(spark, tmp_path):
    with pytest.raises(schemas.SchemaError, match="lacks product_class_id"):
        csv_files.read_retail_csv(
            spark, write_input_csv(tmp_path, "product_id\n1\n"), "products"
        )


def test_schema_error_reports_all_table_mismatches(spark, tmp_path):
    spark.sql("SELECT '1' AS product_id").write.parquet(f"{tmp_path}/products.parquet")
    message = (
        "products: product_id is string, expected bigint; product_class_id is missing"
    )
    with pytest.raises(schemas.SchemaError, match=message):
        Warehouse(spark, str(tmp_path)).checked_table("products", schemas.PRODUCTS)


def test_parse_feed_assigns_first_matching_status(spark, odd):
    parsed_df = parse_feed(Warehouse(spark, odd).table("sales_feed")).filter(
        "file_name = 'a.csv'"
    )
    assert parsed_df.count() == len(EDGE_CASE_FEED_LINES)
    assert dict(rows(parsed_df, "line_text", "status")) == EDGE_CASE_FEED_LINES
    padded_rows = rows(parsed_df.filter("product_id = 4"), *schemas.SALES)
    assert padded_rows == [(4, 9999, 123456789012345678, None, 2, -1.5, None, -1.0)]


def test_write_table_overwrites_existing_table(spark, tmp_path):
    write_table(spark.range(4).selectExpr("id", "id AS part"), str(tmp_path), "part")
    result_df = write_table(
        spark.range(1).selectExpr("id", "id AS part"), str(tmp_path), "part"
    )
    assert rows(result_df) == [(0, 0)]


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for write in (write_table, csv_files.write_csv):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
