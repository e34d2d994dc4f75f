"""Queries must handle a batch with no flows by returning empty results instead of failing."""

import pytest

from flowsieve.catalog import discover_queries
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    tables = {
        name: table.slice(0, 0) for name, table in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("silver_job", 0),
        ("stream_gold", 0),
        ("stream_bronze_ingest", 0),
        ("duration_percentiles", 0),
        ("attack_components", 0),
        ("attack_clusters", 0),
        ("feature_components", 0),
        ("column_means", 120),
        ("column_profile", 13),
        ("feature_drift", 13),
        ("late_flow_audit", 4),
    ],
)
def test_empty_input_returns_only_data_independent_rows(spark, empty_dir, name, rows):
    assert len(discover_queries()[name](spark, empty_dir).collect()) == rows
