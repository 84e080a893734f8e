"""Tests for intermediate table storage and the limit on rows collected to the driver."""

from pathlib import Path
from unittest import mock

import pytest

from basketweave.runtime import files
from basketweave.runtime.scratch import (
    keeps_only_result,
    materialize,
    scratch_scope,
    materialize_or_inline,
    get_checkpoint_dir,
)
from basketweave.runtime.session import apply_default_settings
from basketweave.runtime.sizing import collect_bounded


def make_mock_session(master, conf):
    session = mock.Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_operator_deletes_intermediate_files_and_restores_conf(spark):
    intermediate_files, baseline_session, spark = (
        [],
        spark.newSession(),
        spark.newSession(),
    )

    @keeps_only_result
    def double_ids(df):
        intermediate_df = materialize(df, "step")
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.selectExpr("2 * id AS id")

    assert sorted(double_ids(spark.range(3)).collect()) == [(0,), (2,), (4,)]
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )
    assert all(
        baseline_session.conf.get(key) == value
        for key, value in spark.conf.getAll.items()
    )


def test_scratch_scope_limits_arrow_batch_size_for_wide_rows(spark):
    wide_df = spark.range(0, 2000, 1, 1).selectExpr(
        "repeat(string(id % 10), 10000) AS text"
    )
    with scratch_scope(spark):
        first_rows_df = wide_df.mapInArrow(
            lambda batches: (batch[:1] for batch in batches), wide_df.schema
        )
        assert len(first_rows_df.collect()) >= 4


@pytest.mark.parametrize(("count", "has_files"), [(0, False), (5, False), (5000, True)])
def test_inlines_only_small_dataframes(spark, count, has_files):
    result_df = materialize_or_inline(spark.range(count), "numbers")
    assert (result_df.count(), bool(result_df.inputFiles())) == (count, has_files)


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_mock_session("yarn", {"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn", {}))


def test_local_checkpoint_dir_fallback_does_not_modify_session():
    session = make_mock_session("local[2]", {})
    assert get_checkpoint_dir(session).startswith("file:")
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_create_temp_dir_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.create_temp_dir(spark, str(tmp_path))


def test_ignores_partially_written_journal_entry(spark, tmp_path):
    files.append_entry(spark, str(tmp_path), {"step": 1})
    Path(tmp_path, ".draft-stopped").write_text('{"st')
    files.append_entry(spark, str(tmp_path), {"step": 2})
    assert list(files.read_journal_entries(spark, str(tmp_path))) == [
        {"step": 2},
        {"step": 1},
    ]


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 5 rows"):
        collect_bounded(spark.range(6), "the table", max_rows=5)


def test_list_names_preserves_special_characters(spark, tmp_path):
    assert files.list_names(spark, str(tmp_path)) == []
    names = ["_part=7", "a, b", "café 100%", "two\nlines"]
    for name in names:
        (tmp_path / name).mkdir()
    assert files.list_names(spark, str(tmp_path)) == names


def test_default_settings_preserve_user_overrides(spark):
    default_session = spark.newSession()
    custom_session = spark.newSession()
    key = "spark.sql.files.openCostInBytes"
    default_session.conf.unset(key)
    custom_session.conf.set(key, "9m")
    assert (
        apply_default_settings(default_session).conf.get(key),
        apply_default_settings(custom_session).conf.get(key),
    ) == ("1m", "9m")
