"""Every query with a DuckDB statement gives the same rows as that statement (smallest tables)."""

import os

import pytest

from compare import diff, duck, rows_of_spark
from ledgerflow.plans import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_flow_values_keep_the_flow_rows(spark, folder):
    from ledgerflow.operators import flows

    valued = queries.flow_values(spark, folder)
    plain = queries.daily_flows(spark, folder)
    assert rows_of_spark(valued.select(*flows.FLOW_COLUMNS)) == rows_of_spark(plain)
    assert valued.filter("eos_rate IS NOT NULL AND eos_value IS NULL").count() == 0
