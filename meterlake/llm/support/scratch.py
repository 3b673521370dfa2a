"""Intermediate tables in the session's shared checkpoint directory."""

from uuid import uuid4

from pyspark.sql import DataFrame

from meterlake.session import session_settings, get_checkpoint_dir

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table that survives executor loss, and read it back.

    Upstream shuffle files are cleaned up. Spark knows the table's size, so joins broadcast it only if it is small,
    and otherwise use a plain shuffle join whose skewed partitions adaptive query execution can split. That skew
    handling does not apply to a join directly on top of an aggregation, so lookup tables are materialised first.
    """
    spark = df.sparkSession
    path = f"{get_checkpoint_dir(spark)}/table-{uuid4().hex}"
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
