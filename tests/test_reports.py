"""Tests that warehouse reports match the catalog queries of the same name."""

import pytest

from tests.compare import assert_matches_sql
from tests.rows import FEBRUARY, values
from tripmarts.operators.conform import conform
from tripmarts.plans.build import build_staging
from tripmarts.plans.reports import REPORTS, run_report
from tripmarts.plans.warehouse import RAW, Warehouse
from tripmarts.queries.catalog import discover_queries, get_reference_sql
from tripmarts.queries.inputs import ZONES_TABLE, read_table
from tripmarts.sources.tables import MissingTableError


@pytest.fixture(scope="module")
def stored(spark, odd_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("stored")))
    warehouse[RAW].append(conform(read_table(spark, odd_dir)))
    build_staging(warehouse)
    return warehouse


def test_reports_are_named_after_queries():
    assert set(REPORTS) <= set(discover_queries())


@pytest.mark.parametrize(
    "name", ["staging_funnel", "near_duplicate_trips", "unknown_zone_ids"]
)
def test_report_matches_reference_sql(spark, stored, odd_dir, name):
    report_df = run_report(stored, name, zones=read_table(spark, odd_dir, ZONES_TABLE))
    assert_matches_sql(report_df, get_reference_sql(discover_queries()[name]), odd_dir)


def test_report_month_filter_prunes_partitions(stored):
    kpis_df = run_report(stored, "monthly_weighted_kpis", [FEBRUARY])
    assert sorted(values(kpis_df, "report_period")) == ["2024-02", "all"]
    for report_df in (kpis_df, run_report(stored, "late_row_audit", [FEBRUARY])):
        assert report_df.inputFiles() and all(
            "folder_date=2024-02-" in path for path in report_df.inputFiles()
        )


def test_report_raises_when_required_zone_lookup_is_missing(stored):
    with pytest.raises(MissingTableError, match="zone lookup"):
        run_report(stored, "district_flows")
