"""The station dimension, built from the catalogue and the line and mode flags."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from stationload.operators.lineage import materialize_with_metrics
from stationload.operators.ranking import first_per_key
from stationload.operators.unions import union_all
from stationload.sources import schemas


def catalogue(master: DataFrame, keys: Sequence[str] = ("nlc",)) -> DataFrame:
    """Deduplicate the catalogue to each station's first row, even if a later one is more complete."""
    cast_exprs = schemas.build_cast_exprs(schemas.CATALOGUE_SCHEMA, master.columns)
    valid_rows = master.filter("nlc IS NOT NULL").selectExpr(
        *keys, "row_id", *cast_exprs
    )
    return first_per_key(valid_rows, keys, ["row_id"]).drop("row_id")


def count_flags(
    flags: DataFrame,
    flag_columns: Sequence[str],
    output_column: str,
    keys: Sequence[str] = ("nlc",),
) -> DataFrame:
    """Count the true flags in each station's first row. Missing and null flags count as false."""
    flag_exprs = [
        f"int(`{flag}` IS TRUE)" for flag in flag_columns if flag in flags.columns
    ]
    valid_rows = flags.filter("nlc IS NOT NULL")
    counts = valid_rows.selectExpr(
        *keys, "row_id", f"{' + '.join(flag_exprs) or 0} AS {output_column}"
    )
    return first_per_key(counts, keys, ["row_id"]).drop("row_id")


def build_station_dimension(
    master: DataFrame,
    line_flags: DataFrame,
    mode_flags: DataFrame,
    keys: Sequence[str] = ("nlc",),
) -> DataFrame:
    """Build one row per catalogued station. A count is null if its flag table lacks the station."""
    return (
        catalogue(master, keys)
        .join(
            count_flags(line_flags, schemas.LINE_FLAGS, "num_lines", keys),
            list(keys),
            "left",
        )
        .join(
            count_flags(mode_flags, schemas.MODE_FLAGS, "num_modes", keys),
            list(keys),
            "left",
        )
    )


def repeated_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the duplicate station keys in each table and whether their rows conflict."""
    duplicates = union_all(
        *(_summarize_duplicates(name, table) for name, table in tables.items())
    )
    duplicates, metrics = materialize_with_metrics(
        duplicates, dropped=F.sum("n_dropped")
    )
    return duplicates.withColumn(
        "total_dropped", lit(metrics["dropped"]).cast("bigint")
    )


def _summarize_duplicates(table_name: str, table: DataFrame) -> DataFrame:
    row_struct = struct(*(column for column in table.columns if column != "row_id"))
    grouped = table.filter("nlc IS NOT NULL").groupBy(
        lit(table_name).alias("table_name"), "nlc"
    )
    return grouped.agg(
        (count("*") - 1).alias("n_dropped"),
        F.min("row_id").alias("kept_row_id"),
        (F.min(row_struct) != F.max(row_struct)).alias("conflicting"),
    ).filter("n_dropped > 0")
