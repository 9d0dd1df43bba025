"""Shared fixtures: the Spark session, DataFrame factories and generated exports."""

from __future__ import annotations

from functools import partial

import pytest

from loanlens.sources.literals import small_frame
from loanlens.sources.store import Store
from tests import builders
from tests.awkward import generate_edge_case_tables
from tests.support import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """``frame(rows, ddl)`` creates a DataFrame from tuples."""
    return partial(small_frame, spark)


@pytest.fixture(scope="session")
def table(spark):
    """``table(name, *rows)`` creates a DataFrame for a declared table or feed from partial rows."""
    return lambda name, *rows: spark.createDataFrame(
        builders.make_arrow_table(name, rows)
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """``configure(mapping)`` overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture(scope="session")
def awkward_export(spark, tmp_path_factory):
    return builders.write_export(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_export(spark, tmp_path_factory):
    return builders.write_export(tmp_path_factory.mktemp("empty"), {})
