"""Tests for flattening without a declared schema. All exports, even malformed ones, are synthetic."""

import pyarrow.parquet as pq
import pytest

from clickvalue.operators import undeclared
from clickvalue.plans.ingestion import flatten_all_fields
from clickvalue.sources.csv_files import export_csv
from tests.builders import make_raw_session, raw_sessions
from tests.support import get_latest_stage_path


def collect_flattened_rows(spark, output_dir, *rows) -> list[tuple]:
    path = export_csv(raw_sessions(spark, *rows), str(output_dir), "export")
    flattened_df = flatten_all_fields(spark, path, str(output_dir)).select(
        "visitor_id", "field", "value"
    )
    return [tuple(row) for row in flattened_df.orderBy(flattened_df.columns).collect()]


def test_flattens_every_key_to_column_and_preserves_raw_values(spark, tmp_path, caplog):
    rows = [
        make_raw_session(
            "01", device="{\n'browser': ' a\"b', 'Browser': True, 'odd `key.': 2.50}"
        ),
        make_raw_session(
            "02", totals='{"hits": 1e3, "gone": null, "list": [1.0, "x: 2.50,", {}]}'
        ),
        make_raw_session(
            "03",
            geo_network={"a": {"b": {"c": {"d": {"e": -0.5}}}}, "city": "(not set)"},
        ),
        make_raw_session(
            "04", traffic_source="{u'medium': '{not an object', 'share': .50}"
        ),
        *[make_raw_session("05", device='{"cut": ', totals="[1]")] * 2,
    ]
    with caplog.at_level("INFO", "clickvalue"):
        assert collect_flattened_rows(spark, tmp_path, *rows) == [
            ("01", "device_Browser", "true"),
            ("01", "device_browser", ' a"b'),
            ("01", "device_odd `key.", "2.50"),
            ("02", "totals_hits", "1e3"),
            ("02", "totals_list", '[1.0,"x: 2.50,",{}]'),
            ("03", "geo_network_a.b.c.d.e", "-0.5"),
            ("04", "traffic_source_medium", "{not an object"),
            ("04", "traffic_source_share", ".50"),
            *[("05", None, None)] * 2,
        ]
    table = pq.read_table(get_latest_stage_path(tmp_path, "all_fields"))
    assert (len(table), table["geo_network_city"].null_count) == (6, 6)
    assert "totals_gone" not in table.column_names and "channel" in table.column_names
    assert "device_Browser" in caplog.text and "device_browser" not in caplog.text
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_preserves_rows_when_export_has_no_nested_fields(spark, tmp_path):
    assert collect_flattened_rows(
        spark, tmp_path, make_raw_session("1", device="{}")
    ) == [("1", None, None)]


def test_raises_when_field_count_exceeds_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(undeclared, "MAX_FIELDS", 2)
    with pytest.raises(ValueError, match="more than 2 fields"):
        collect_flattened_rows(
            spark, tmp_path, make_raw_session(device=dict.fromkeys("abc", 1))
        )
