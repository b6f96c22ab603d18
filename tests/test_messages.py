import math
from datetime import datetime, timezone

import pytest

from stationwatch.operators.requests import BAD_VALUE_ERROR, MISSING_FIELDS_ERROR, score_requests, validate_requests
from stationwatch.sources.messages import decode_messages, encode_messages, quarantine_malformed, stamp_record_time


def records(spark, payloads):
    rows = [(i, 0, i, datetime(2025, 3, 1, 0, 0, i), None if p is None else bytearray(p.encode("utf-8") if isinstance(p, str) else p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "ingest_id bigint, topic_partition int, partition_offset bigint, broker_time timestamp, payload binary")


# Payloads below are made up for the test, in the shapes a station producer sends.
CASES = [
    ("{'station_id': 's1', 'humidity': 60, 'noise_level': 5e1, 'temperature': 25.5}", ("s1", 60.0, 50.0, 25.5, False)),
    ('{"station_id": "s2", "humidity": 61.5, "temperature": null, "firmware": "x"}', ("s2", 61.5, None, None, False)),
    ("{'station_id': 's3', 'humidity': '60.5', 'noise_level': 1, 'temperature': 2}", ("s3", None, 1.0, 2.0, True)),
    ("{'station_id': 's4', 'humidity': 'NaN', 'noise_level': 1, 'temperature': 2}", ("s4", None, 1.0, 2.0, True)),
    ("{'station_id': 's5', 'humidity': true, 'noise_level': 1, 'temperature': 2}", ("s5", None, 1.0, 2.0, True)),
    ("{'station_id': 's6', 'humidity': NaN, 'noise_level': 1, 'temperature': 2}", ("s6", "nan", 1.0, 2.0, False)),
    ("{'station_id': 's7', 'humidity': nan, 'noise_level': 1, 'temperature': 2}", (None, None, None, None, True)),
    ("{'station_id': 's8', 'humidity': np.float64(60.5)}", (None, None, None, None, True)),
    ("{'station_id': 's9', 'humidity': None}", (None, None, None, None, True)),
    ("{'station_id': 's10', 'humidity': 1", (None, None, None, None, True)),
    ("{} trailing junk", (None, None, None, None, True)),
    ("{'station_id': 's11'}{'station_id': 's12'}", (None, None, None, None, True)),
    ("{'station_id': 's13'}, {'station_id': 's14'}", (None, None, None, None, True)),
    ("{'station_id': 's15'} junk }", (None, None, None, None, True)),
    ("{'station_id': 's16', 'humidity': 1}\n", ("s16", 1.0, None, None, False)),
    ("{'station_id': 's17', 'humidity': Infinity}", (None, None, None, None, True)),
    ("""{'station_id': 's18', 'humidity': 1, 'debug': "'humidity': '2'"}""", ("s18", 1.0, None, None, False)),
    ("{'station_id': 's19', 'humidity': 1, 'debug': {'humidity': '2'}}", ("s19", 1.0, None, None, False)),
    ("", (None, None, None, None, True)),
    (None, (None, None, None, None, True)),
    (b"\xff\xfe\x00junk", (None, None, None, None, True)),
    ("{'station_id': ' Station_ÄB ', 'humidity': 1, 'noise_level': 2, 'temperature': 3}", (" Station_ÄB ", 1.0, 2.0, 3.0, False)),
]


def test_decode_cases(spark):
    out = {r.ingest_id: r for r in decode_messages(records(spark, [c[0] for c in CASES])).collect()}
    assert len(out) == len(CASES)
    for i, (_payload, (station, h, n, t, bad)) in enumerate(CASES):
        r = out[i]
        got_h = "nan" if r.humidity is not None and r.humidity != r.humidity else r.humidity
        assert (r.station_id, got_h, r.noise_level, r.temperature, r.malformed) == (station, h, n, t, bad), i


def test_event_time_and_lateness(spark):
    payloads = [
        "{'station_id': 'a', 'timestamp': 1740787445, 'humidity': 1}",
        "{'station_id': 'b', 'humidity': 1}",
        "{'station_id': 'c', 'timestamp': '1740787445', 'humidity': 1}",
        "{'station_id': 'd', 'timestamp': 1740787445.5, 'humidity': 1}",
    ]
    decoded = decode_messages(records(spark, payloads), keep=("ingest_id", "broker_time"))
    rows = {r.ingest_id: r for r in stamp_record_time(decoded).collect()}
    assert rows[0].event_time == datetime(2025, 3, 1, 0, 4, 5)
    assert rows[0].record_time == rows[0].event_time
    assert rows[0].lateness_seconds == pytest.approx((datetime(2025, 3, 1, 0, 0, 0) - datetime(2025, 3, 1, 0, 4, 5)).total_seconds())
    assert rows[1].event_time is None and rows[1].lateness_seconds == 0.0
    assert rows[2].event_time is None and rows[3].event_time is None


def test_quarantine_covers_exactly_the_malformed_records(spark):
    recs = records(spark, [c[0] for c in CASES])
    bad = quarantine_malformed(recs).collect()
    decoded = decode_messages(recs).collect()
    assert {r.ingest_id for r in bad} == {r.ingest_id for r in decoded if r.malformed}
    raw = {r.ingest_id: r.raw_payload for r in bad}
    payloads = [c[0] for c in CASES]
    assert raw[payloads.index(None)] is None
    assert "�" in raw[payloads.index(b"\xff\xfe\x00junk")]
    assert raw[2] == CASES[2][0]


def test_encode_then_decode_round_trips(spark):
    rows = [("s1", 60.123456789012345, 1e-7, -999.0), ("S 2", float("nan"), None, float("inf")), ("s3", 0.1 + 0.2, 123456789.125, 25.0)]
    df = spark.createDataFrame(rows, "station_id string, humidity double, noise_level double, temperature double")
    encoded = encode_messages(df).collect()
    assert encoded[1].value == '{"station_id":"S 2","humidity":null,"noise_level":null,"temperature":null}'
    back = decode_messages(records(spark, [r.value for r in encoded])).collect()
    for src, got in zip(rows, sorted(back, key=lambda r: r.ingest_id)):
        assert got.malformed is False and got.station_id == src[0]
        for a, b in zip(src[1:], (got.humidity, got.noise_level, got.temperature)):
            if a is not None and a == a and abs(a) != float("inf"):
                assert a == b
            else:
                assert b is None


# Request bodies below are made up for the test.
REQUESTS = [
    ('{"humidity": 60.5, "noise_level": 45, "temperature": 22.1}', None),
    ('{"humidity": 60.5, "temperature": 22.1}', MISSING_FIELDS_ERROR),
    ('{"noise_level": null, "humidity": 1, "temperature": "x"}', BAD_VALUE_ERROR.format("noise_level")),
    ('{"humidity": "60", "noise_level": 1, "temperature": 2}', BAD_VALUE_ERROR.format("humidity")),
    ('{"humidity": 1, "noise_level": true, "temperature": 2}', BAD_VALUE_ERROR.format("noise_level")),
    ('{"humidity": 1, "noise_level": 2, "temperature": 1e999}', BAD_VALUE_ERROR.format("temperature")),
    ('{"humidity": 1, "noise_level": 2, "temperature": {"v": 1}}', BAD_VALUE_ERROR.format("temperature")),
    ('{"Humidity": 1, "noise_level": 2, "temperature": 3}', MISSING_FIELDS_ERROR),
    ("{'humidity': 1, 'noise_level': 2, 'temperature': 3}", MISSING_FIELDS_ERROR),
    ('{"humidity": NaN, "noise_level": 2, "temperature": 3}', MISSING_FIELDS_ERROR),
    ('{"humidity": 1, "noise_level": 2', MISSING_FIELDS_ERROR),
    ("[1, 2, 3]", MISSING_FIELDS_ERROR),
    ("", MISSING_FIELDS_ERROR),
    (None, MISSING_FIELDS_ERROR),
    ('{"humidity": 1, "noise_level": 2, "temperature": 3, "note": "extra"}', None),
]


def test_validate_requests(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _e) in enumerate(REQUESTS)], "request_id bigint, body string")
    got = {r.request_id: r.error for r in validate_requests(df).collect()}
    assert got == {i: e for i, (_b, e) in enumerate(REQUESTS)}


def _python_error(body):
    """The validation rules written out in plain Python, for comparison."""
    import json
    import math

    def reject(token):
        raise ValueError(token)

    if body is None:
        return MISSING_FIELDS_ERROR
    try:
        data = json.loads(body, parse_constant=reject)
    except ValueError:
        return MISSING_FIELDS_ERROR
    names = ("humidity", "noise_level", "temperature")
    if not isinstance(data, dict) or not all(n in data for n in names):
        return MISSING_FIELDS_ERROR
    for n in names:
        v = data[n]
        if v is None or isinstance(v, bool) or not isinstance(v, (int, float)) or (isinstance(v, float) and not math.isfinite(v)):
            return BAD_VALUE_ERROR.format(n)
    return None


def test_validation_matches_plain_python_on_the_request_table(spark, data_dir):
    import os

    import pandas as pd

    path = os.path.join(data_dir, "sf0.01", "predict_requests.parquet")
    got = {r.request_id: r.error for r in validate_requests(spark.read.parquet(path)).collect()}
    table = pd.read_parquet(path)
    assert got == {rid: _python_error(body) for rid, body in zip(table.request_id, table.body)}


# A plain-Python reading of the payload rules, for comparison: one object
# whose names and strings use single or double quotes, with NaN as a number.
class NotAnObject(Exception):
    pass


class PayloadParser:
    LITERALS = (("true", True), ("false", False), ("null", None), ("NaN", float("nan")))

    def __init__(self, text):
        self.text = text
        self.i = 0

    def parse(self):
        value = self.value()
        self.skip_space()
        if self.i != len(self.text):
            raise NotAnObject("trailing text")
        return value

    def skip_space(self):
        while self.i < len(self.text) and self.text[self.i] in " \t\r\n":
            self.i += 1

    def peek(self):
        self.skip_space()
        if self.i >= len(self.text):
            raise NotAnObject("unexpected end")
        return self.text[self.i]

    def expect(self, char):
        if self.peek() != char:
            raise NotAnObject(f"expected {char}")
        self.i += 1

    def value(self):
        c = self.peek()
        if c == "{":
            return self.members("}", keyed=True)
        if c == "[":
            return self.members("]", keyed=False)
        if c in "'\"":
            return self.string()
        for token, value in self.LITERALS:
            if self.text.startswith(token, self.i):
                self.i += len(token)
                return value
        return self.number()

    def members(self, close, keyed):
        self.i += 1
        out = {} if keyed else []
        if self.peek() == close:
            self.i += 1
            return out
        while True:
            if keyed:
                if self.peek() not in "'\"":
                    raise NotAnObject("name")
                name = self.string()
                self.expect(":")
                out[name] = self.value()
            else:
                out.append(self.value())
            c = self.peek()
            self.i += 1
            if c == close:
                return out
            if c != ",":
                raise NotAnObject("separator")

    def string(self):
        quote = self.text[self.i]
        self.i += 1
        chars = []
        while self.i < len(self.text) and self.text[self.i] != quote:
            if self.text[self.i] == "\\":
                self.i += 1
            if self.i < len(self.text):
                chars.append(self.text[self.i])
            self.i += 1
        if self.i >= len(self.text):
            raise NotAnObject("unterminated string")
        self.i += 1
        return "".join(chars)

    def number(self):
        start = self.i
        while self.i < len(self.text) and self.text[self.i] in "+-0123456789.eE":
            self.i += 1
        token = self.text[start : self.i]
        try:
            return int(token) if token.lstrip("-").isdigit() else float(token)
        except ValueError:
            raise NotAnObject("number") from None


MESSAGE_FEATS = ["humidity", "noise_level", "temperature"]


def expected(payload):
    """(station_id, event seconds, readings..., malformed) by the rules."""
    nothing = (None, None, None, None, None, True)
    if payload is None:
        return nothing
    try:
        obj = PayloadParser(payload.decode("utf-8")).parse()
    except (NotAnObject, UnicodeDecodeError):
        return nothing
    if not isinstance(obj, dict):
        return nothing
    station = obj.get("station_id")
    station = station if station is None or isinstance(station, str) else str(station)
    malformed = False
    readings = []
    for name in MESSAGE_FEATS:
        v = obj.get(name)
        if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
            malformed = True
            v = None
        readings.append(None if v is None else float(v))
    ts = obj.get("timestamp")
    event = ts if isinstance(ts, int) and not isinstance(ts, bool) else None
    return (station, event, *readings, malformed)


def _norm(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def test_decoding_matches_plain_python_on_the_message_table(spark, data_dir):
    import os

    import pandas as pd

    path = os.path.join(data_dir, "sf0.01", "sensor_messages.parquet")
    got = {
        r.ingest_id: (
            r.station_id,
            None if r.event_time is None else int(r.event_time.replace(tzinfo=timezone.utc).timestamp()),
            r.humidity, r.noise_level, r.temperature, r.malformed,
        )
        for r in decode_messages(spark.read.parquet(path)).collect()
    }
    table = pd.read_parquet(path)
    for rid, payload in zip(table.ingest_id, table.payload):
        assert tuple(map(_norm, got[rid])) == tuple(map(_norm, expected(payload))), rid


def test_text_after_the_object_is_no_request(spark):
    from stationwatch.operators.requests import MISSING_FIELDS_ERROR, validate_requests

    good = '{"humidity": 1, "noise_level": 2, "temperature": 3}'
    bodies = [(0, good), (1, good + "xyz"), (2, good + "{}"), (3, good + "," + good)]
    found = validate_requests(spark.createDataFrame(bodies, "request_id long, body string")).collect()
    assert {r.request_id: r.error for r in found} == {0: None, **dict.fromkeys((1, 2, 3), MISSING_FIELDS_ERROR)}


def test_a_timestamp_out_of_range_is_no_event_time(spark):
    # Made-up payload whose time is in microseconds.
    payload = b'{"station_id": "s", "timestamp": 1742000000000000, "humidity": 1, "noise_level": 2, "temperature": 3}'
    row = decode_messages(spark.createDataFrame([(1, payload)], "ingest_id long, payload binary")).first()
    assert row.event_time is None and row.humidity == 1.0


def test_keys_inside_other_values_never_count(spark):
    # Payloads made up for the test.
    payloads = [
        "{'timestamp': 1740000000, 'humidity': NaN, 'meta': {'timestamp': '2025', 'humidity': 'NaN'}}",
        "{'humidity': NaN, 'raw': {'humidity': '7'}, 'note': \"'timestamp': '1'\"}",
        "{'meta': {'timestamp': 5, 'temperature': 3, 'humidity': 'x'}, 'temperature': 2}",
        "{'timestamp': '1740000000', 'humidity': 'NaN'}",
    ]
    df = spark.createDataFrame([(i, p.encode()) for i, p in enumerate(payloads)], "ingest_id long, payload binary")
    first, second, third, fourth = decode_messages(df).orderBy("ingest_id").collect()
    assert first.event_time is not None and math.isnan(first.humidity) and not first.malformed
    assert second.event_time is None and math.isnan(second.humidity) and not second.malformed
    assert (third.event_time, third.humidity, third.temperature, third.malformed) == (None, None, 2.0, False)
    assert (fourth.event_time, fourth.humidity, fourth.malformed) == (None, None, True)
