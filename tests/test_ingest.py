"""Decoding, validation, enrichment and encoding against plain-Python oracles,
on whole test tables and on made-up payloads."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb
import pytest

from heatwatch.operators import ingest
from heatwatch.plans import jobs
from heatwatch.schemas import MESSAGE_LOG_SCHEMA
from heatwatch.sources.messages import distinct_records
from tests.oracle import enriched_reason, heat, level, raw_reason, same_json, utc_keys

FOLDERS = ["small_dir", "odd_dir"]


def _distinct(folder, table):
    return duckdb.sql(
        f"SELECT DISTINCT source_partition, source_offset, received_at, payload "
        f"FROM read_parquet('{folder}/{table}.parquet')").fetchall()


def _by_key(df):
    return {(r.source_partition, r.source_offset): r for r in df.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_records(spark, request, folder):
    data = request.getfixturevalue(folder)
    records = _distinct(data, "raw_messages")
    decoded = _by_key(jobs.decode_readings(spark, data))
    rejected = _by_key(jobs.reject_raw_payloads(spark, data))
    enriched = _by_key(jobs.enrich_readings(spark, data))
    encoded = _by_key(jobs.encode_readings(spark, data))
    forwarded, _ = ingest.relay(jobs.raw_records(spark, data))
    relayed = _by_key(forwarded)
    assert len(decoded) == len(records)
    for sp, so, received_at, payload in records:
        key = (sp, so)
        reason, v = raw_reason(payload)
        if reason == "unreadable":
            assert key not in relayed
        else:
            assert same_json(json.loads(relayed[key].payload), v), relayed[key].payload
        row = decoded[key]
        if reason is not None:
            assert not row.valid and row.location is None and row.temperature is None
            assert rejected[key].reason == reason, (payload, rejected[key].reason)
            assert bytes(rejected[key].payload) == bytes(payload) if payload is not None else rejected[key].payload is None
            assert key not in enriched and key not in encoded
            continue
        assert key not in rejected
        loc = v.get("location") if isinstance(v.get("location"), str) else None
        t, h = float(v["temperature"]), float(v["humidity"])
        assert row.valid and row.location == loc
        assert same_json(row.temperature, t) and same_json(row.humidity, h)
        e = enriched[key]
        f = heat(t, h)
        day, minute = utc_keys(received_at)
        assert same_json(e.feels_like_temperature, f) and e.warning_level == level(f)
        assert e.date_id == day and e.time_id == minute
        expected = dict(v)
        expected.update(feels_like_temperature=f, warning_level=level(f),
                        time_id=minute, date_id=day.isoformat())
        assert same_json(json.loads(encoded[key].payload), expected), encoded[key].payload


@pytest.mark.parametrize("folder", FOLDERS)
def test_enriched_records(spark, request, folder):
    data = request.getfixturevalue(folder)
    records = _distinct(data, "enriched_messages")
    facts = _by_key(jobs.fact_rows(spark, data))
    rejected = _by_key(jobs.reject_enriched_messages(spark, data))
    assert len(facts) + len(rejected) == len(records)
    for sp, so, _, payload in records:
        key = (sp, so)
        reason, v = enriched_reason(payload)
        if reason is not None:
            assert rejected[key].reason == reason, (payload, rejected[key].reason)
            continue
        row = facts[key]
        assert row.location_id == v["location"] and row.time_id == v["time_id"]
        assert row.warning_level == v["warning_level"]
        assert row.date_id == (dt.date.fromisoformat(v["date_id"]) if v["date_id"] else None)
        for m in ("temperature", "humidity", "feels_like_temperature"):
            assert (getattr(row, m) is None) == (v[m] is None)
            if v[m] is not None:
                assert same_json(getattr(row, m), float(v[m]))


# Made-up payloads covering each rule; positions are arbitrary.
PAYLOADS = [
    (b'{"location":"F","temperature":30,"humidity":55.5}', None),
    (b'{"location":"F","temperature":30,"humidity":70,"battery":{"v":3.1}}', None),
    (b'{"location":"F","temperature":30,"humidity":70,"warning_level":9}', None),
    (b'{"location":"X","temperature":20,"humidity":50}', None),
    (b'{"location":"F","temperature":30}', "missing_field"),
    (b'{"temperature":30,"humidity":55}', None),
    (b'{"location":"F","temperature":null,"humidity":55}', "missing_field"),
    (b'{"location":"F","temperature":"30","humidity":55}', "wrong_type"),
    (b'{"location":"F","temperature":true,"humidity":55}', "wrong_type"),
    (b'{"location":"F","temperature":NaN,"humidity":55}', None),
    (b'{"location":"F","temperature":-Infinity,"humidity":55}', None),
    (b'{"location":"A","location":"B","temperature":1,"humidity":2}', None),
    (b'[1,2]', "not_object"),
    (b'42', "not_object"),
    (b'null', "not_object"),
    (b'{bad', "unreadable"),
    (b'{"location":"F","temperature":1,"humidity":2}}', "unreadable"),
    (b'{"location":"F","temperature":1,"humidity":2} x', "unreadable"),
    (b"{'location':'F','temperature':1,'humidity':2}", "unreadable"),
    (b'{"location":"F","temperature":1,"humi\xff\xfe"}', "unreadable"),
    (b'1],[2', "unreadable"),
    (b'{"location":"F","temperature":1,"humidity":2,"battery":{"v":NaN,"w":[1,-Infinity]}}', None),
    (b'{"location":"NaN","temperature":1,"humidity":2,"battery":{"v":NaN}}', None),
    (b'{"location":"F","temperature":+INF,"humidity":2}', "unreadable"),
    (b'{"location":"\\u004eaN","temperature":-1,"humidity":2,"a":[{"b":[-Infinity,"-Infinity","x\\"NaN",NaN,-2]}]}', None),
    (b'{"location":"F","temperature":1,"humidity":-INF}', "unreadable"),
    (b'{"location":"F","temperature":+Infinity,"humidity":2}', "unreadable"),
    (b'{"location":"F","temperature":1,"humidity":2,"note":"x \\" +INF +Infinity"}', None),
    (b'', "unreadable"),
    (None, "unreadable"),
]


def _log(spark, payloads):
    ts = dt.datetime(2024, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    rows = [(0, i, ts, p) for i, (p, _) in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA)


def test_payload_rules(spark):
    log = distinct_records(_log(spark, PAYLOADS))
    reasons = {r.source_offset: r.reason for r in ingest.reject_raw(log).collect()}
    for i, (payload, reason) in enumerate(PAYLOADS):
        assert reasons.get(i) == reason, payload
    encoded = {r.source_offset: r.payload for r in ingest.encode_readings(log).collect()}
    assert '"battery":{"v":3.1}' in encoded[1].replace(" ", "")
    assert json.loads(encoded[2])["warning_level"] == 2
    assert json.loads(encoded[11])["location"] == "B"
    assert "NaN" in encoded[9] and '"NaN"' not in encoded[9]
    assert json.loads(encoded[10])["temperature"] == float("-inf")
    assert "location" not in json.loads(encoded[5])
    first = json.loads(encoded[0])
    assert first["date_id"] == "2024-12-31" and first["time_id"] == "23:59:00"
    nested = json.loads(encoded[21])
    assert math.isnan(nested["battery"]["v"]) and nested["battery"]["w"] == [1, float("-inf")]
    assert json.loads(encoded[22])["location"] == "NaN" and math.isnan(json.loads(encoded[22])["battery"]["v"])


def test_relay_forwards_any_readable_value(spark):
    log = distinct_records(_log(spark, PAYLOADS))
    forwarded, rejected = ingest.relay(log)
    fwd = {r.source_offset: r.payload for r in forwarded.collect()}
    rej = {r.source_offset for r in rejected.collect()}
    for i, (payload, reason) in enumerate(PAYLOADS):
        if reason == "unreadable":
            assert i in rej and i not in fwd
        else:
            assert same_json(json.loads(fwd[i]), json.loads(payload)), fwd[i]
    assert len(fwd) + len(rej) == len(PAYLOADS)


def _enriched(**overrides) -> bytes:
    # made-up enriched message text with the given members replaced
    fields = {"location": '"F"', "temperature": "30", "humidity": "70", "feels_like_temperature": "35.03",
              "warning_level": "2", "time_id": '"09:05:00"', "date_id": '"2024-12-31"'}
    fields.update(overrides)
    return ("{" + ",".join(f'"{k}":{v}' for k, v in fields.items() if v is not None) + "}").encode()


ENRICHED_CASES = [
    (_enriched(), None),
    (_enriched(warning_level="2.0"), "wrong_type"),
    (_enriched(warning_level="true"), "wrong_type"),
    (_enriched(warning_level="3000000000"), "wrong_type"),
    (_enriched(warning_level="null"), None),
    (_enriched(location="null"), None),
    (_enriched(location=None), "missing_field"),
    (_enriched(date_id='"01/05/2024"'), "wrong_type"),
    (_enriched(date_id='"2024-02-30"'), "wrong_type"),
    (_enriched(date_id='"2024-02-29"'), None),
    (_enriched(time_id="905"), "wrong_type"),
    (_enriched(humidity='"70"'), "wrong_type"),
    (_enriched(feels_like_temperature="NaN"), None),
    (b"[1]", "not_object"),
    (b'{"location":"F"', "unreadable"),
]


def test_enriched_rules(spark):
    log = distinct_records(_log(spark, ENRICHED_CASES))
    reasons = {r.source_offset: r.reason for r in ingest.reject_enriched(log).collect()}
    for i, (payload, reason) in enumerate(ENRICHED_CASES):
        assert reasons.get(i) == reason, payload
        assert enriched_reason(payload)[0] == reason, payload
    rows = {r.source_offset: r for r in ingest.fact_rows(log).collect()}
    assert rows[9].date_id == dt.date(2024, 2, 29) and rows[4].warning_level is None
    assert rows[5].location_id is None and math.isnan(rows[12].feels_like_temperature)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_quality_counts(spark, request, folder):
    data = request.getfixturevalue(folder)
    expected = {}
    for table, classify in [("raw_messages", raw_reason), ("enriched_messages", enriched_reason)]:
        for _, _, _, payload in _distinct(data, table):
            key = (table, classify(payload)[0] or "accepted")
            expected[key] = expected.get(key, 0) + 1
    got = {(r.log, r.outcome): r.records for r in jobs.ingest_quality(spark, data).collect()}
    assert got == expected


def test_decoding_does_not_depend_on_partitioning(spark, odd_dir):
    from heatwatch.sources.messages import read_message_log
    log = read_message_log(spark, f"{odd_dir}/raw_messages.parquet")
    base = sorted(map(tuple, ingest.encode_readings(distinct_records(log)).collect()))
    for n in (1, 5):
        again = sorted(map(tuple, ingest.encode_readings(distinct_records(log.repartition(n))).collect()))
        assert again == base
