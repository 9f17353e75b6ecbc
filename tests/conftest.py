from __future__ import annotations

import os
import tempfile

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; it must be named by TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds the sf0.001, sf0.01 and sf0.1 tables")
    return root


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("pricefold-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if SparkConf().get("spark.checkpoint.dir") is None:
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="pricefold-tests-"))
    yield builder.getOrCreate()


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder under the session's shared folder for tables a test writes."""
    from pricefold.session import new_table_path

    return new_table_path(spark, "tests")
