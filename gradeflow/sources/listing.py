"""Recursive file listing as a DataFrame, including empty files.

Spark lists a folder with many subfolders in parallel on the executors, but scans then skip
zero-byte files. Comparing the listing with a metadata-only scan identifies those files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each non-hidden ``file`` at or under ``path`` and its ``size``, without reading it.

    File paths use the same format as a scan's ``_metadata.file_path``.
    """
    scan_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    # Keep the paths in the JVM; fetching them into Python would take one Py4J call each.
    jvm_paths = spark._jvm.scala.Predef.genericWrapArray(
        scan_df._jdf.inputFiles()
    ).toSeq()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths_ds = spark._jsparkSession.createDataset(jvm_paths, string_encoder)
    normalized_path = regexp_replace("value", "^([^:/]+):///", "$1:/").alias("file")
    sizes_df = scan_df.select(
        col("_metadata.file_path").alias("file"), col("length").alias("size")
    )
    files_df = DataFrame(paths_ds.toDF(), spark).select(
        normalized_path, lit(0).alias("size")
    )
    return sizes_df.union(files_df).groupBy("file").agg(F.max("size").alias("size"))
