"""Staging of intermediate tables in the shared scratch directory, so they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanewise.session import new_scratch_dir

# Overrides applied during the write. Texts are large, so Python workers get smaller Arrow batches than the default.
_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def staged(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a new Parquet table in the shared scratch directory and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning, and has size statistics that let Spark
    broadcast it if small. Upstream shuffle files are cleaned up immediately; the table is deleted on application exit.
    """
    spark = rows.sparkSession
    path = new_scratch_dir(spark)
    original_conf = {key: spark.conf.get(key) for key in _SPARK_CONF}
    try:
        for key, value in _SPARK_CONF.items():
            spark.conf.set(key, value)
        rows.write.parquet(path, compression="zstd")
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(rows.schema).parquet(path)
