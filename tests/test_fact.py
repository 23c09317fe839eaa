"""Tests for preparing, publishing and revising the stored fact table."""

import pytest
from pyspark.sql.functions import coalesce, lit

from stationload.crowding.thresholds import daytime_quartiles
from stationload.demand import sheets, stations
from stationload.demand.inputs import Inputs
from stationload.demand.stored import open_fact
from stationload.functions.literals import constant_table
from stationload.jobs import prepare, publish, revise
from stationload.plans.preparation import UPSERT_SHEET_REVISIONS_SQL
from stationload.sources import store
from tests.builders import make_dataframe, make_revision, sheet_row, write_tables
from tests.compare import assert_same_rows, collect_sorted, run_sql


@pytest.fixture
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture
def fact(inputs, tmp_path):
    return prepare.prepare_fact(inputs, str(tmp_path / "fact"), with_report=False)


def test_sheet_requires_exactly_96_slot_columns(inputs):
    valid_df = inputs.sheets
    for invalid_df in (
        valid_df.drop("q0800_0815"),
        valid_df.withColumn("q2400_2415", lit(0)),
    ):
        with pytest.raises(sheets.LayoutError, match="found 9[57]"):
            sheets.measured_lines(invalid_df)


def test_slot_column_order_does_not_affect_result(inputs):
    reversed_df = sheets.to_lines(inputs.sheets.select(inputs.sheets.columns[::-1]))
    expected = collect_sorted(sheets.to_lines(inputs.sheets), "row_id", "slots")
    assert collect_sorted(reversed_df, "row_id", "slots") == expected


def test_prepare_fact_reports_dropped_rows(spark, tmp_path):
    totals = [0.0, None, 0.001, 5.0]
    rows = [sheet_row(i, 500 + i, total=total) for i, total in enumerate(totals)]
    modes = [
        dict(row_id=1, nlc=502, mode_u=True),
        dict(row_id=2, nlc=502, mode_u=False),
    ]
    metadata_tables = {
        "station_master": [dict(row_id=1, nlc=502)],
        "station_modes": modes,
    }
    inputs = Inputs(
        spark, write_tables(tmp_path, station_entries=rows, **metadata_tables)
    )
    prepare.prepare_fact(inputs, str(tmp_path / "fact"))
    fact = prepare.prepare_fact(inputs, str(tmp_path / "fact"))
    counts_df = fact.rows().groupBy("nlc", "num_modes").count()
    assert collect_sorted(counts_df) == [(502, 1, 96), (503, None, 96)]
    assert collect_sorted(fact.snapshot.read(prepare.SHEET_REPORT)) == [
        (1, 2024, "TWT", 2, 2, 96)
    ]
    assert fact.snapshot.properties["report"] == {
        "kept_rows": 2,
        "dropped_rows": 2,
        "rows_without_metadata": 96,
        "repeated_in_station_master": 0,
        "repeated_in_station_lines": 0,
        "repeated_in_station_modes": 1,
    }


def test_stored_fact_round_trips_sheet_rows_and_stations(inputs, fact):
    columns = ("row_id", "nlc", "day_type", "slots")
    assert collect_sorted(fact.lines(), *columns) == collect_sorted(
        inputs.lines, *columns
    )
    assert_same_rows(fact.stations(), inputs.stations)


def test_open_missing_fact_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no demand fact"):
        open_fact(spark, str(tmp_path))


def test_publish_overwrites_table_and_rejects_duplicate_keys(spark, tmp_path):
    def publish_rows(*rows):
        df = constant_table(spark, rows, "nlc bigint, latitude double")
        return publish.publish_stations(df, str(tmp_path), export_format="json")

    publish_rows((1, 1.0), (2, 2.0))
    second_snapshot = publish_rows((3, float("nan")))
    assert second_snapshot.properties == {"deleted": 2, "inserted": 1}
    assert collect_sorted(spark.read.text(second_snapshot.folders("export"))) == [
        ('{"nlc":3}',)
    ]
    with pytest.raises(ValueError, match="Refusing"):
        publish_rows((4, 1.0), (4, 2.0))
    assert collect_sorted(store.require_snapshot(spark, str(tmp_path)).read()) == [
        (3, None)
    ]


def test_station_picker_order_uses_alphabetical_collation(spark):
    names = ["alder", "Birch", "Ebro", "Ébro", "Elm", "Zara", "Zara"]
    rows = [(rank, rank, name, None) for rank, name in enumerate(names, 1)][::-1]
    schema = "nlc bigint, first_row_id bigint, unique_name string, station_name string"
    ranked_df = stations.rank_by_collation(constant_table(spark, rows, schema))
    assert collect_sorted(ranked_df) == [
        (rank, name, rank, 7) for rank, name in enumerate(names, 1)
    ]


def test_merge_reports_changes_without_rewriting_base_files(inputs, fact):
    merged, report = fact.merge(inputs.read("entry_revisions"), inputs.dimension)
    assert report == {"applied": 7, "replaced": 2, "inserted": 1, "deleted": 3}
    assert merged.snapshot.folders() == fact.snapshot.folders()
    remerged, report = merged.merge(inputs.read("entry_revisions"), inputs.dimension)
    assert remerged.snapshot.version == merged.snapshot.version and not any(
        report.values()
    )
    ordered_nlcs = [
        nlc for _, nlc in collect_sorted(merged.stations(), "first_row_id", "nlc")
    ]
    assert (
        ordered_nlcs[:2] == [1000, 502]
        and ordered_nlcs[-1] == 777
        and 508 not in ordered_nlcs
    )


def test_merge_result_is_independent_of_batching_and_compaction(
    inputs, fact, odd_dir, either_join
):
    revisions_df = inputs.read("entry_revisions")
    fact, _ = fact.merge(revisions_df.filter("revision_id % 2 = 1"), inputs.dimension)
    fact, _ = fact.compact().merge(
        revisions_df.filter("revision_id % 2 = 0"), inputs.dimension
    )
    columns = "slot, nlc, station_name, passengers"
    expected = run_sql(
        f"SELECT source_id, {columns} FROM ({UPSERT_SHEET_REVISIONS_SQL})", odd_dir
    )
    for fact_version in (fact, fact.compact()):
        actual_df = fact_version.rows().withColumn(
            "source_id", coalesce("revision_id", "row_id")
        )
        assert_same_rows(actual_df.select(expected.column_names), expected)


def test_deleted_row_is_reinserted_with_original_row_id(spark, inputs, fact):
    def merge_revisions(fact_version, *revisions):
        return fact_version.merge(
            make_dataframe(spark, "entry_revisions", revisions), inputs.dimension
        )

    key_filter = "nlc = 502 AND survey_year = 2024 AND day_type = 'TWT'"
    after_delete, _ = merge_revisions(fact, make_revision(1, 1, 502, 0.0))
    restored, report = merge_revisions(
        after_delete.compact(), make_revision(2, 2, 502, 4.0)
    )
    assert report["inserted"] == 1
    columns = ("row_id", "slot", "unique_name")
    before_df, after_df = (
        fact_version.rows().filter(key_filter) for fact_version in (fact, restored)
    )
    assert collect_sorted(after_df, *columns) == collect_sorted(before_df, *columns)


def test_refreshed_quartiles_match_full_recompute(spark, inputs, fact, tmp_path):
    quartiles_path = str(tmp_path / "quartiles")
    fact_root = fact.snapshot.root
    revise.store_quartiles(inputs.lines, quartiles_path)
    revise.revise_fact(
        inputs.read("entry_revisions"), inputs.dimension, fact_root, quartiles_path
    )
    refreshed_df = store.require_snapshot(spark, quartiles_path).read()
    assert_same_rows(
        refreshed_df, daytime_quartiles(open_fact(spark, fact_root).lines())
    )
    assert refreshed_df.filter("nlc = 508").isEmpty()
