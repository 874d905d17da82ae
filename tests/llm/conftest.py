"""DataFrame factory fixture for the corpus tests."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@pytest.fixture(scope="session")
def table(spark):
    """Return a DataFrame factory that adds a string column per name in ``conflicting_columns``."""

    def create_df(rows, ddl, conflicting_columns=()):
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        data = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        return spark.createDataFrame(data).withColumns(
            dict.fromkeys(conflicting_columns, lit("mine"))
        )

    return create_df
