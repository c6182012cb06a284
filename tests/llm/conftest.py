from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Build a DataFrame in several partitions from rows and a DDL schema."""
    return lambda rows, schema, parts=3: spark.createDataFrame(rows, schema).repartition(parts)
