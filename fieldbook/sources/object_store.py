"""S3-compatible object stores through Hadoop's ``s3a`` file system.

Any reader or writer takes an ``s3a://bucket/path`` URI once the session knows
the endpoint.  :func:`object_store_conf` gives the Hadoop settings for an
endpoint, path-style addressing and TLS (on by default).  Access keys are never
passed in code: the default AWS credential chain finds them in the standard
environment variables, profiles or instance roles.  Using ``s3a`` needs the
``hadoop-aws`` jar matching the bundled Hadoop version on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldbook.operators.sinks import write
from fieldbook.schemas import WEATHER_TYPED

CREDENTIAL_CHAIN = "software.amazon.awssdk.auth.credentials.DefaultCredentialsProvider"


def object_store_conf(endpoint: str, path_style: bool = True, ssl: bool = True) -> dict[str, str]:
    """Hadoop settings (without the ``spark.hadoop.`` prefix) for an S3-compatible endpoint."""
    return {
        "fs.s3a.endpoint": endpoint,
        "fs.s3a.path.style.access": str(path_style).lower(),
        "fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "fs.s3a.aws.credentials.provider": CREDENTIAL_CHAIN,
        "fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }


def configure(spark: SparkSession, endpoint: str, path_style: bool = True, ssl: bool = True) -> None:
    """Apply :func:`object_store_conf` to the session's Hadoop configuration."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    for key, value in object_store_conf(endpoint, path_style, ssl).items():
        hadoop_conf.set(key, value)


def parquet_roundtrip(df: DataFrame, uri: str) -> DataFrame:
    """Write ``df`` as Parquet at ``uri`` (replacing it) and read it back under ``df``'s schema."""
    write(df, uri, "parquet", mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(uri)


def run_weather_roundtrip(
    spark: SparkSession, tables_dir: str, uri: str, endpoint: str, path_style: bool = True, ssl: bool = True
) -> DataFrame:
    """Write the typed weather table to the object store at ``uri`` and read it back."""
    from fieldbook.plans.weather import observations

    configure(spark, endpoint, path_style, ssl)
    back = parquet_roundtrip(observations(spark, tables_dir), uri)
    return back.select(*WEATHER_TYPED.fieldNames())
