"""Read input tables, each stored as a Parquet file or folder named `<name>.parquet`."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from stationload.functions.literals import constant_table
from stationload.session import clone_session
from stationload.sources import files, schemas

# With less input than this per core, a scan leaves cores idle.
_BYTES_PER_CORE = 32 << 20

# Backlogs are processed in micro-batches of this many files, so a failure loses at most one batch.
FILES_PER_BATCH = 1000

# Each landing_files row holds an entire file, so Spark's default batch of 4,096 rows would use about
# 1 GB per task. `TableReader.read` applies this automatically; streams must set it on their session.
WHOLE_FILE_SCAN_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "32"}


@dataclass(frozen=True)
class TableReader:
    """Batch and streaming reader for the input tables in a folder."""

    spark: SparkSession
    folder: str

    columns: ClassVar[dict[str, dict[str, str]]] = schemas.INPUT_SCHEMAS

    def path(self, name: str) -> str:
        """Return a table's path. Raise FileNotFoundError if it does not exist."""
        path = f"{self.folder}/{name}.parquet"
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"The input table {name} is missing: {path}")
        return path

    def fingerprint(self, *names: str) -> int | None:
        """Hash the file metadata of the given tables to detect changes without opening any file."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listing_df = reader.load([self.path(name) for name in names])
        return listing_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        schema = schemas.to_ddl(self.columns[name])
        path = self.path(name)
        if name != "landing_files":
            return self.spark.read.schema(schema).parquet(path)
        # The scan uses the cloned session's settings; the union binds it to the caller's session.
        df = (
            clone_session(self.spark, WHOLE_FILE_SCAN_SETTINGS)
            .read.schema(schema)
            .parquet(path)
        )
        return constant_table(self.spark, [], schema).limit(0).union(df)

    def read_spread(self, name: str) -> DataFrame:
        """Read a table with its declared schema and repartition it if it is small; see `spread`."""
        return self.spread(self.read(name), name)

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, for schema validation jobs."""
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a stream of its existing and newly added files."""
        reader = self.spark.readStream.schema(schemas.to_ddl(self.columns[name]))
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a literal path to a single file but accepts a glob that matches it.
        escaped_path = files.escape_glob(self.path(name))
        return reader.option("maxFileAge", files.MAX_FILE_AGE).parquet(
            f"{escaped_path[:-1]}[{escaped_path[-1]}]"
        )

    def spread(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition rows from a small table across all cores before expensive per-row work.

        A table with enough bytes or files to saturate the cluster is not shuffled.
        """
        n_cores = self.spark.sparkContext.defaultParallelism
        if not files.is_small(
            self.spark, self.path(name), n_cores * _BYTES_PER_CORE, n_cores
        ):
            return df
        return df.repartition(n_cores, next(iter(self.columns[name])))
