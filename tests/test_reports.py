"""Check stored reports against the reference SQL of the corresponding queries."""

from stationload.demand.inputs import Inputs
from stationload.jobs import prepare, report
from stationload.plans import crowding, exploration, preparation, raw_sheets
from tests.compare import assert_same_rows, run_sql


def assert_parts_match_sql(
    stored_report, sql_by_part: dict[str, str], data_dir: str
) -> None:
    assert set(stored_report.parts) == set(sql_by_part)
    for part, sql in sql_by_part.items():
        assert_same_rows(stored_report.read(part), run_sql(sql, data_dir))


def test_audit_sheets_matches_reference_sql(spark, odd_dir, tmp_path):
    stored_report = report.audit_sheets(Inputs(spark, odd_dir), str(tmp_path))
    sql_by_part = {
        "sheets": raw_sheets.AUDIT_RAW_SHEETS_SQL,
        "nulls": raw_sheets.SHEET_NULL_PROFILE_SQL,
        "rows_without_traffic": raw_sheets.UNMEASURED_STATIONS_SQL,
        "zero_slots_per_row": raw_sheets.ZERO_SLOTS_PER_STATION_SQL,
        "zero_rows_per_slot": raw_sheets.ZERO_STATIONS_PER_SLOT_SQL,
        "busiest_rows": raw_sheets.TOP_STATIONS_PER_SHEET_SQL,
        "first_names": raw_sheets.SHEET_NAME_PREVIEW_SQL,
        "recovery": raw_sheets.DEMAND_RECOVERY_SQL,
        "repeated_keys": preparation.DEFINITION_DUPLICATES_SQL,
    }
    assert_parts_match_sql(stored_report, sql_by_part, odd_dir)
    assert stored_report.properties == {"n_slot_columns": 96}


def test_explore_fact_matches_reference_sql(spark, odd_dir, tmp_path):
    prepare.prepare_fact(
        Inputs(spark, odd_dir), str(tmp_path / "fact"), with_report=False
    )
    stored_report = report.explore_fact(
        spark, str(tmp_path / "fact"), str(tmp_path / "report")
    )
    map_columns = "nlc, latitude, longitude, num_lines"
    sql_by_part = {
        "shape": exploration.FACT_SHAPE_SQL,
        "columns": exploration.PROFILE_DEMAND_FACT_SQL,
        "block_balance": exploration.BLOCK_BALANCE_SQL,
        "coverage_gaps": exploration.STATION_COVERAGE_GAPS_SQL,
        "zero_share": exploration.ZERO_SHARE_SQL,
        "distribution": exploration.DEMAND_DISTRIBUTION_SQL,
        "histograms": exploration.FACT_HISTOGRAMS_SQL,
        "box_stats": exploration.DEMAND_BOX_STATS_SQL,
        "correlations": exploration.DEMAND_CORRELATIONS_SQL,
        "hourly_by_day_type": exploration.HOURLY_BY_DAY_TYPE_SQL,
        "hourly_by_year": exploration.HOURLY_BY_YEAR_SQL,
        "busiest_slots": exploration.BUSIEST_SLOTS_SQL,
        "volume_extremes": exploration.VOLUME_EXTREMES_SQL,
        "line_and_mode_counts": exploration.STATION_VALUE_COUNTS_SQL,
        "stations_without_mode": exploration.STATIONS_WITHOUT_MODE_SQL,
        "map_points": f"SELECT {map_columns} FROM ({crowding.CROWDING_MAP_SQL})",
    }
    assert_parts_match_sql(stored_report, sql_by_part, odd_dir)
