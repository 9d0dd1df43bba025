"""Tests for export schemas, the catalog and scratch storage."""

from __future__ import annotations

import csv
import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.types import StructType

from loanlens.errors import SettingsError
from loanlens.jobs.maintenance import upsert_customers
from loanlens.schema import TABLES
from loanlens.sources import catalog
from loanlens.sources.export import export_path, read_export
from loanlens.sources.scratch import materialize, scratch_path, scratch_scope
from tests.support import sample_export


def test_declared_schemas_match_sample_export(spark):
    for name, table_spec in TABLES.items():
        assert (
            spark.read.parquet(export_path(sample_export("sf0.001"), name)).schema
            == table_spec.struct
        )


def test_catalog_create_and_load_are_idempotent(spark, tmp_path):
    tables = read_export(spark, sample_export("sf0.001"), *TABLES)
    sizes = []
    for _ in range(2):
        catalog.create_catalog(spark, "twice", str(tmp_path / "it's here"))
        catalog.load_catalog(spark, "twice", tables)
        sizes.append(sorted(catalog.describe_catalog(spark, "twice").collect()))
    assert sizes[0] == sizes[1] and len(sizes[0]) == 11
    commented = {
        table.name for table in spark.catalog.listTables("twice") if table.description
    }
    assert commented == {"customers", "loans", "delinquencies"}
    assert spark.table("twice.loans").schema == TABLES["loans"].struct


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_path = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert inner_path.exists()
    assert not inner_path.exists() and outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")
