"""Catalog tables and views: save a table at an explicit path, query it by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def save_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Save ``df`` as catalog table ``name`` stored at ``path`` (an external table), replacing it.

    Returns the table read back by name.
    """
    df.write.mode("overwrite").format(fmt).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def list_columns(spark: SparkSession, table: str) -> DataFrame:
    """The columns of catalog table ``table``: ``col_name, data_type, position`` (1-based).

    Reads only catalog metadata; ``data_type`` is the lower-case Spark SQL type name.
    """
    columns = spark.catalog.listColumns(table)
    rows = [(c.name, c.dataType.lower(), i + 1) for i, c in enumerate(columns)]
    schema = T.StructType(
        [
            T.StructField("col_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("position", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and return the view queried by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
