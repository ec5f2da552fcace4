"""Simulate a cluster for corpus tests: multiple partitions, small Arrow batches and no automatic broadcast joins."""

import pytest


@pytest.fixture
def cluster(spark, configure, as_on_a_cluster):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )
    return spark
