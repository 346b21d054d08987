"""LibSVM text export and reload, on Spark's own ``libsvm`` data source."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_libsvm(df: DataFrame, path: str, features_col: str = "rates", label_col: str = "label",
                 num_files: int | None = None, mode: str = "overwrite") -> None:
    """Write ``label index:value ...`` lines, 1-based, every slot (zeros included).

    Keys are not written.  Dense vectors make the writer emit every slot.
    A rerun with ``mode="overwrite"`` replaces the earlier export.
    """
    out = df.select(F.col(label_col).cast("double").alias("label"),
                    array_to_vector(F.col(features_col)).alias("features"))
    if num_files:
        out = out.repartition(num_files)
    out.write.format("libsvm").mode(mode).save(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int, output_col: str = "rates") -> DataFrame:
    """Read LibSVM text back as ``label`` and a dense array of ``num_features``."""
    raw = spark.read.format("libsvm").option("numFeatures", str(num_features)).load(path)
    return raw.select("label", vector_to_array(F.col("features")).alias(output_col))
