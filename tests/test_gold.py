"""Tests for star schema validation and the restartable full refresh."""

from itertools import islice

import pytest

from penstock.plans import refresh
from penstock.plans.silver import build_silver_timeline
from penstock.plans.star import build_star_schema, validate_star_schema
from penstock.sources.csv_files import write_csv
from penstock.sources.tables import load_table
from tests.compare import assert_rows
from tests.samples import MIXED_MESSAGES, make_message, messages

EXPECTED_LAYER_STATS = [
    ("bronze", 14, 2, None),
    ("silver", 6, 2, 1),
    ("hourly_risk", 3, 2, 1),
    ("site_risk", 2, 2, None),
]


def test_rebuild_overwrites_star_schema_and_validation_detects_key_violations(
    spark, small_dir, tmp_path
):
    register_df = load_table(spark, small_dir, "site_register").limit(0)
    for rows in ([make_message(1, 99_999, site="Z")], MIXED_MESSAGES):
        star = build_star_schema(
            build_silver_timeline(messages(spark, *rows)).rows,
            register_df,
            str(tmp_path),
        )
    assert [table.count() for table in star] == [6, 2, 1, 4]

    invalid_star = star._replace(
        dim_site=star.dim_site.where("site_id = 'A'"),
        dim_date=star.dim_date.union(star.dim_date),
    )
    expected_error = "date_key has 1 repeated and 0 absent values; site_key has 0 repeated and 1 absent"
    with pytest.raises(ValueError, match=expected_error):
        validate_star_schema(invalid_star)


def test_failed_validation_preserves_existing_star_schema(
    spark, small_dir, tmp_path, monkeypatch
):
    register_df = load_table(spark, small_dir, "site_register")
    silver_df = build_silver_timeline(messages(spark, *MIXED_MESSAGES)).rows
    old_star = build_star_schema(silver_df, register_df, str(tmp_path))
    old_files = set(tmp_path.rglob("*"))
    monkeypatch.setattr(
        "penstock.plans.star.event_dimension", lambda _: old_star.dim_event.limit(0)
    )
    with pytest.raises(ValueError, match="event_key"):
        build_star_schema(silver_df, register_df, str(tmp_path))
    assert set(tmp_path.rglob("*")) == old_files


def test_refresh_resumes_from_first_incomplete_layer(spark, tmp_path):
    csv_path = f"{tmp_path}/csv"
    lake_path = tmp_path / "lake"
    write_csv(messages(spark, *MIXED_MESSAGES), csv_path)

    def list_files(layer):
        return set((lake_path / layer).glob("*.parquet"))

    list(islice(refresh.refresh_layers(spark, csv_path, str(lake_path), "monday"), 2))
    completed_files = list_files("bronze") | list_files("silver")
    # Simulate the partial output of an interrupted write.
    (lake_path / "hourly_risk").mkdir()
    (lake_path / "hourly_risk" / "part-0.parquet").write_text("half a file")

    assert_rows(
        refresh.run_full_refresh(spark, csv_path, str(lake_path), "monday"),
        EXPECTED_LAYER_STATS,
    )
    assert list_files("bronze") | list_files("silver") == completed_files
    assert_rows(
        refresh.run_full_refresh(spark, csv_path, str(lake_path), "tuesday"),
        EXPECTED_LAYER_STATS,
    )
    assert not list_files("bronze") & completed_files


def test_refresh_fails_on_invalid_input(spark, tmp_path):
    raw_df = messages(spark, *MIXED_MESSAGES)
    csv_path = f"{tmp_path}/csv"
    for df, expected_error in (
        (raw_df.limit(0), "is empty"),
        (raw_df.drop("level_m"), r"\['level_m'\]"),
    ):
        write_csv(df, csv_path)
        with pytest.raises(ValueError, match=expected_error):
            refresh.run_full_refresh(spark, csv_path, f"{tmp_path}/lake", "monday")
    assert not (tmp_path / "lake").exists()
