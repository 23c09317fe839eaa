"""Helpers for quoting column names and avoiding name collisions."""

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any that it contains."""
    return "`" + name.replace("`", "``") + "`"


def unused_names(*dfs: DataFrame, wanted: str) -> list[str]:
    """Return a temporary column name for each word in `wanted`, avoiding the columns of `dfs`."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    prefix = "_"
    while any(prefix + base_name in existing_names for base_name in wanted.split()):
        prefix += "_"
    return [prefix + base_name for base_name in wanted.split()]
