from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from offerlake.operators.dimensions import Dimensions
from offerlake.session import build_session
from offerlake.sources.warehouse import Warehouse
from tests.builders import MEMBERS, Build


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def build(spark: SparkSession) -> Build:
    return Build(spark)


@pytest.fixture(scope="session")
def dimensions(build: Build) -> Dimensions:
    return Dimensions(build.table("dim_members", MEMBERS))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
