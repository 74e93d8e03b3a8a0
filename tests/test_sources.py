"""Tests for table loading, file I/O and the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from factorloom.errors import MissingInputError, SchemaError
from factorloom.sources import files, tables
from factorloom.sources.scratch import get_checkpoint_dir
from tests.support import day, append_parquet_file, make_df, collect_sorted_tuples

NOTES = tables.Table("notes", {"name": "string", "noted": "date", "value": "double"})


def test_load_error_names_missing_table_or_column(spark, folder):
    with pytest.raises(MissingInputError, match="listings"):
        tables.LISTINGS.load(spark, folder)
    append_parquet_file(tables.LISTINGS, folder, [("A",)], schema="ticker string")
    with pytest.raises(SchemaError, match="exchange_code"):
        tables.LISTINGS.load(spark, folder)


def test_read_factors_selects_feature_columns_by_prefix(spark, folder):
    schema = (
        f"{tables.FACTOR_HISTORY.schema}, flow_x double, note string, value_y double"
    )
    path = append_parquet_file(
        tables.FACTOR_HISTORY, folder, [(day(0), "A", 1.0, 1, 0, 2.0, "", 3.0)], schema
    )
    assert tables.read_factors(spark, path).columns[5:] == ["flow_x", "value_y"]
    assert collect_sorted_tuples(
        tables.read_factors(spark, path, ["value_y", "ticker"])
    ) == [(3.0, "A")]
    with pytest.raises(SchemaError, match="value_z"):
        tables.read_factors(spark, path, ["value_z"])


def test_read_json_returns_none_for_truncated_file(spark, folder):
    files.write_json(spark, f"{folder}/whole.json", {"name": "Ünï"})
    Path(folder, "cut.json").write_text('{"name": ')
    assert files.read_json(spark, f"{folder}/whole.json") == {"name": "Ünï"}
    assert files.read_json(spark, f"{folder}/cut.json") is None


def make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value int", rows)


def make_stub_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_cluster_session_requires_checkpoint_dir_config():
    session, checkpoint_dirs = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", {})[0])


def test_local_session_falls_back_to_default_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session("local[2]", {})
    assert [get_checkpoint_dir(session)] == checkpoint_dirs
