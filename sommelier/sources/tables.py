"""Access to the stored Parquet tables of a data folder.

Tables are read lazily, so Catalyst prunes columns and pushes filters into
the Parquet scan of whatever query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sommelier.session import job_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``wine_samples``, ``intake_lines``,
    ``model_registry`` or ``predictions``) from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later jobs read the files instead of repeating the work, from any executor.
    """
    path = job_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
