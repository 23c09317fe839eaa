"""Distributed listing and reading of folders with very large file counts.

Spark's built-in file sources hold every path on the driver, skip empty files, and assume a 4 MB
open cost per file when packing partitions. Here the listing is a DataFrame and the driver collects
only aggregates. Executors access files through PyArrow, which supports local, HDFS and cloud paths.
"""

import math
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, floor, get, lit, pmod

from stationload.functions.literals import constant, constant_table
from stationload.operators.joins import get_shuffle_partitions
from stationload.operators.lineage import materialize_with_metrics
from stationload.operators.unions import union_all
from stationload.sources import files
from stationload.tasks import copying

BYTES_PER_TASK = 32 << 20
# Estimated cost of opening a file, in bytes read. This bounds the number of files per task.
FILE_OPEN_COST_BYTES = 16 << 10
_LISTING_SCHEMA = (
    "file_path string, is_folder boolean, size_bytes bigint, modified_at timestamp"
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative `file_path`, `size_bytes` and `modified_at` of every file under a folder.

    Includes empty files and skips names that Spark treats as hidden. Subfolders at the same depth
    are listed in parallel, and each is listed only once, however often the result is read.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    list_children = partial(
        copying.list_folders, root_uri=files.qualify_path(spark, folder)
    )
    folders_df = constant_table(spark, [[""]], "file_path string")
    n_folders = 1
    level_dfs = []
    while n_folders:
        n_tasks = min(n_folders, get_shuffle_partitions(spark))
        level_df = folders_df.select("file_path").repartition(n_tasks, "file_path")
        level_df, metrics = materialize_with_metrics(
            level_df.mapInArrow(list_children, _LISTING_SCHEMA), n=count_if("is_folder")
        )
        folders_df = level_df.filter("is_folder")
        n_folders = metrics["n"]
        level_dfs.append(level_df.filter("NOT is_folder"))
    modified_at = col("modified_at").cast("timestamp_ntz")
    return union_all(*level_dfs).select("file_path", "size_bytes", modified_at)


def with_contents(
    listing_df: DataFrame, folder: str, max_bytes: int = BYTES_PER_TASK
) -> DataFrame:
    """Add a `file_bytes` column with the contents of each listed file.

    A file is opened only if a query needs its contents, after all filters on the other columns.
    """
    root_uri = files.qualify_path(listing_df.sparkSession, folder)
    read_files_udf = arrow_udf(
        lambda paths: copying.read_files(paths, root_uri), "binary"
    )
    return _packed(listing_df, max_bytes).withColumn(
        "file_bytes", read_files_udf("file_path")
    )


def _packed(listing_df: DataFrame, max_bytes: int) -> DataFrame:
    """Repartition files by cumulative size, with at most `max_bytes` plus one file per partition."""
    spark = listing_df.sparkSession
    cost = col("size_bytes") + FILE_OPEN_COST_BYTES
    n_buckets = get_shuffle_partitions(spark)
    bucket = pmod(F.hash("file_path"), lit(n_buckets))
    bucket_costs = dict(listing_df.groupBy(bucket).agg(F.sum(cost)).collect())
    bucket_offsets = list(
        accumulate((bucket_costs.get(b, 0) for b in range(n_buckets)), initial=0)
    )
    total_cost = max(bucket_offsets[-1], 1)
    partition_bytes = min(
        max_bytes, math.ceil(total_cost / spark.sparkContext.defaultParallelism)
    )

    offset_in_bucket = (
        F.sum(cost).over(Window.partitionBy(bucket).orderBy("file_path")) - cost
    )
    partition_id = floor(
        (get(constant(bucket_offsets, "array<bigint>"), bucket) + offset_in_bucket)
        / partition_bytes
    )
    assigned_df = listing_df.withColumn("task", partition_id.cast("int"))
    return assigned_df.repartitionById(
        math.ceil(total_cost / partition_bytes), col("task")
    ).drop("task")
