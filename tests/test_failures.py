"""Results are correct after task retries, and task code runs without the library installed."""

import subprocess
import sys

import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stationload.operators.joins import lookup_join
from stationload.operators.lineage import materialize_with_metrics
from stationload.operators.ranking import add_global_row_number
from stationload.sources import store
from stationload.tasks import copying, links, recurrent, xlsx
from tests.compare import assert_same_rows, collect_sorted


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail one task's first attempt after it emits its rows."""

    def fail_first_attempt(batches):
        yield from batches
        context = TaskContext.get()
        if context.partitionId() == 1 and context.attemptNumber() == 0:
            raise ConnectionError("failed on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.fixture
def rows(spark):
    return spark.range(0, 3000, 1, 4).selectExpr(
        "if(id % 3 = 0, 1, id % 97) AS key", "id"
    )


def test_metrics_count_rows_once_after_retry(rows):
    materialized_df, metrics = materialize_with_metrics(
        inject_task_failure(rows), n=count("*"), ids=F.sum("id")
    )
    assert metrics == {"n": 3000, "ids": sum(range(3000))}
    assert_same_rows(materialized_df, rows)


def test_salted_join_does_not_drop_or_duplicate_rows_after_retry(
    spark, rows, no_broadcast
):
    lookup_df = spark.range(90).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(inject_task_failure(rows), lookup_df, ["key"])
    assert_same_rows(joined_df, rows.join(lookup_df, "key", "left"))


def test_row_numbers_have_no_gaps_after_retry(rows):
    numbered_df, _ = add_global_row_number(inject_task_failure(rows), ["id"], "pos")
    assert collect_sorted(numbered_df, "id", "pos") == [(i, i + 1) for i in range(3000)]


def test_store_writes_rows_once_after_retry(rows, tmp_path):
    assert_same_rows(
        store.replace(inject_task_failure(rows), str(tmp_path)).read(), rows
    )


def test_task_code_unpickles_without_library_installed(tmp_path):
    functions = (copying.copy_files, links.to_stars, recurrent.assess, xlsx.decode)
    functions += (copying.list_folders, copying.read_files)
    script = "import pickle, sys; sys.modules['stationload'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(functions)
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
