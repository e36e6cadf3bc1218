"""Tests for fetching and parsing station API responses. The responses are synthetic."""

import io
import json
import urllib.error

import pytest

from penstock.plans.deliveries import iter_daily_batches
from penstock.plans.stations import (
    CurrentStations,
    ingest_stations,
    standardise_extract,
    parse_station_items,
)
from penstock.queries import stations
from penstock.sources import station_json, station_service
from penstock.sources.station_json import RESPONSE_SCHEMA
from penstock.sources.tables import load_table, create_literal_table
from tests.compare import assert_rows, collect_rows, fetch_sql_rows
from tests.samples import at


@pytest.fixture(params=["small_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def classify_response(status, body):
    if status is None or status >= 400:
        return ("no_answer" if status is None else "http_error"), []
    try:
        items = json.loads(body).get("items")
    except (TypeError, ValueError, AttributeError):
        return "bad_json", []
    return ("ok", items) if isinstance(items, list) and items else ("no_items", [])


def parse_responses(data_dir):
    sql = "SELECT response_id, url, http_status, body FROM station_responses"
    for response_id, url, status, body in fetch_sql_rows(sql, data_dir):
        yield response_id, url, body, *classify_response(status, body)


def get_response_items(data_dir):
    return {
        (response_id, item_no): item
        for response_id, *_, items in parse_responses(data_dir)
        for item_no, item in enumerate(items)
    }


def test_fetch_classifies_response_outcomes(spark, folder):
    assert_rows(
        stations.station_api_fetch(spark, folder),
        [
            (response_id, url, outcome, len(items), body if items else None)
            for response_id, url, body, outcome, items in parse_responses(folder)
        ],
    )


def test_extracted_items_match_source_json(spark, folder):
    actual = collect_rows(
        stations.station_items(spark, folder), "response_id", "item_no", "item_json"
    )
    assert {row[:2]: json.loads(row[2]) for row in actual} == get_response_items(folder)


def test_flattens_nested_fields(spark, folder):
    def iter_leaves(value, path):
        if isinstance(value, dict):
            for key, child in value.items():
                yield from iter_leaves(child, [*path, key])
            return
        json_types = {str: "string", bool: "boolean", list: "list", type(None): "null"}
        json_type = json_types.get(type(value), "number")
        text = {"string": value, "boolean": str(value).lower()}.get(json_type)
        number = float(value) if json_type == "number" else None
        yield ".".join(path), (
            json_type,
            text,
            number,
            len(value) if json_type == "list" else None,
        )

    assert_rows(
        stations.station_fields_flatten(spark, folder),
        [
            (*key, path, *leaf)
            for key, item in get_response_items(folder).items()
            if isinstance(item, dict)
            for path, leaf in dict(iter_leaves(item, [])).items()
        ],
    )


def test_preserves_items_in_bodies_exceeding_spark_json_limits(spark):
    depth, long_key = 1100, "k" * 60_000
    items = [
        '{"stationReference":"deep",' + '"a":{' * depth + '"b":1' + "}" * (depth + 1),
        f'{{"stationReference":"wide","{long_key}":true}}',
        '{"stationReference":10.0,"lat":1e400}',
        '{"stationReference":1e3,"label":{"z":[1.50],"a":null}}',
        '{"stationReference":10}',
    ]
    bodies = [f'{{"items": [{item}]}}' for item in items]
    rows = [(n, at(0), 200, body) for n, body in enumerate([*bodies, bodies[0][:-1]])]
    responses_df = create_literal_table(spark, RESPONSE_SCHEMA, rows)
    classified_df = station_json.classify_responses(responses_df)
    assert [
        row.outcome
        for row in classified_df.sort("response_id").select("outcome").collect()
    ] == [
        *["ok"] * 5,
        "bad_json",
    ]
    items_df = station_json.explode_items(classified_df)
    assert_rows(
        items_df.select("response_id", station_json.item_json()), enumerate(items)
    )
    assert collect_rows(items_df.where("item.text IS NULL"), "response_id") == [(4,)]
    ids = ["deep", "wide", "10.0", "1e3", "10"]
    assert_rows(
        parse_station_items(responses_df).select("response_id", "station_id"),
        enumerate(ids),
    )
    flattened_df = station_json.flatten_items(classified_df).where(
        "path != 'stationReference'"
    )
    assert dict(collect_rows(flattened_df, "path", "json_type")) == {
        "a." * depth + "b": "number",
        long_key: "boolean",
        "lat": "number",
        "label.z": "list",
        "label.a": "null",
    }


def test_each_request_is_sent_once_with_limit_and_timeout(spark):
    call_count = spark.sparkContext.accumulator(0)

    def echo_request(request, timeout):
        call_count.add(1)
        return 200, f"{request['url']} {timeout}"

    urls = [
        (1, "https://gauges.example/a"),
        (2, "https://gauges.example/a?_limit=9&x=%20#top"),
    ]
    requests_df = create_literal_table(spark, "response_id bigint, url string", urls)
    responses_df = station_service.fetch_responses(
        requests_df, echo_request, limit=50, timeout=2
    )
    assert collect_rows(responses_df, "response_id", "url") == urls
    assert collect_rows(responses_df, "body") == [
        ("https://gauges.example/a?_limit=50 2",),
        ("https://gauges.example/a?x=%20&_limit=50 2",),
    ]
    assert call_count.value == 2


def test_http_failures_are_returned_instead_of_raised(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        if url.endswith("busy"):
            raise urllib.error.HTTPError(url, 503, "busy", None, None)
        if url.endswith("slow"):
            raise TimeoutError
        return FakeResponse("é".encode())

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    expected = {
        "https://gauges.example/fine": (200, "é"),
        "https://gauges.example/busy": (503, None),
        "https://gauges.example/slow": (None, None),
        "file:///fine": (None, None),
    }
    assert {
        url: station_service.over_http({"url": url}, 1) for url in expected
    } == expected


def test_ingest_logs_unusable_responses_and_raises_without_stations(
    spark, tmp_path, caplog
):
    unusable_rows = [
        (1, at(0), 200, '{"items": []}'),
        (2, at(0), 500, '{"items": [{}]}'),
    ]
    valid_row = (
        3,
        at(0),
        200,
        '{"items": [{"label": "first", "label": "last"}, {"label": "other"}]}',
    )
    with caplog.at_level("INFO", "penstock"):
        ingest_stations(
            create_literal_table(spark, RESPONSE_SCHEMA, [*unusable_rows, valid_row]),
            str(tmp_path),
        )
    assert (
        "Skipped 2 unusable responses" in caplog.text
        and "'station_id': 1" in caplog.text
    )

    with pytest.raises(ValueError, match="no station record"):
        ingest_stations(
            create_literal_table(spark, RESPONSE_SCHEMA, unusable_rows), str(tmp_path)
        )
    assert collect_rows(spark.read.parquet(str(tmp_path)), "station_name") == [
        ("last",)
    ]


def test_standardise_extract_selects_only_available_fields(spark):
    schema = "n int, stationReference string, `measures.latestReading.dateTime` string, other int"
    rows = [(2, "a", "bad", 0), (1, "a", "2026-01-01T01:00:00+01:00", 0)]
    extract_df = create_literal_table(spark, schema, rows)
    cleaned_df = standardise_extract(extract_df, "n")
    assert cleaned_df.columns == ["station_id", "latest_reading_time"]
    assert_rows(cleaned_df, [("a", at(0))])
    assert standardise_extract(extract_df.drop("stationReference"), "n").count() == 2
    with pytest.raises(ValueError, match="is empty"):
        standardise_extract(extract_df.limit(0), "n")


def test_station_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    responses_df = load_table(spark, awkward_dir, "station_responses")
    full_load_table = CurrentStations(spark, f"{tmp_path}/a")
    full_load_table.merge(responses_df)
    incremental_table = CurrentStations(spark, f"{tmp_path}/b")
    batches = [
        batch_df for _, batch_df in iter_daily_batches(responses_df, "fetched_at")
    ]
    for batch_df in [
        *reversed(batches),
        batches[1],
        responses_df.where("http_status >= 400"),
    ]:
        incremental_table.merge(batch_df)
    assert_rows(incremental_table.read(), collect_rows(full_load_table.read()))
