"""Read the landed tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tunelake.schemas import LANDED


def read_landed(spark: SparkSession, tables_dir: str, name: str, required: bool = True) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` with its declared schema.

    With ``required=False`` a missing table reads as an empty typed frame.
    """
    schema = LANDED[name]
    try:
        df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    except AnalysisException as err:
        if required or "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
