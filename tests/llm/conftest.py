"""Spark session fixture tuned for the many small shuffles in these tests."""

import pytest


@pytest.fixture(scope="session")
def spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    return session
