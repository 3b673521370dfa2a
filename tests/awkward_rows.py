"""Synthetic test rows covering boundary values and deliberately malformed input."""

import base64
import json
from datetime import date
from decimal import Decimal
from math import inf, nan

import pyarrow as pa

from tests.builders import at, make_notification, make_parquet_bytes, trip

_TRIPS = [
    {},
    trip(None),
    trip(seconds=None),
    trip("1969-12-31 23:59:59.5"),
    trip("2023-12-31 23:59:59.999999"),
    trip("2024-01-01 00:00:00"),
    trip("2024-01-31 23:59:59.999999", store_and_fwd_flag=' a,"b"\\\nc '),
    trip("2024-02-29 23:59:59.999999"),
    trip("2024-03-01 00:00:00", pulocationid=999),
    trip("2024-03-10 01:59:00", 3700),
    trip("2024-03-10 02:30:00.900000", 60.2),
    trip("2024-03-15 23:59:59"),
    trip("2024-03-16 00:00:00"),
    trip("2024-04-01 00:00:00"),
    *[trip(seconds=seconds) for seconds in (-1, 0, 0.5, 59.999, 60, 10_800.9, 10_801)],
    *[trip(trip_distance=miles) for miles in (None, nan, inf, -1.0, 0.0, 99.99, 100.0)],
    *[trip(fare_amount=fare) for fare in (None, nan, 0.0, 2.49, 2.5, 500.0, 500.01)],
    *[trip(tip_amount=tip) for tip in (None, nan, -0.01, 0.0, 199.99, 200.0)],
    *[trip(payment_type=9, tip_amount=tip) for tip in (1.0, 1.01)],
    *[trip(payment_type=10, tip_amount=tip) for tip in (-0.28, -0.29)],
    trip(payment_type=11, tip_amount=nan, total_amount=nan),
    trip(payment_type=2**32 + 1),
    trip(
        passenger_count=2**31,
        ratecodeid=-(2**40),
        tolls_amount=nan,
        store_and_fwd_flag="",
    ),
    trip(tolls_amount=-1.0, extra=nan),
    *[trip(pulocationid=None, dolocationid=zone) for zone in (None, 1, 2)],
    *[trip("2024-02-02 08:00:00")] * 45,
]

_VALID_CSV_LINE = "1,2024-01-05 10:00:00,2024-01-05 10:09:00.5,1.0,2.5,1.0,N,7,8,1,12.0,0,.5,2.,0,1e0,+15.5,2.5,0.0"
_CSV_TEXTS = [
    "",
    _VALID_CSV_LINE,
    "",
    "   ",
    "," * 18,
    "," * 30_000,
    _VALID_CSV_LINE + ",surplus",
    _VALID_CSV_LINE[:45],
    "#" + _VALID_CSV_LINE,
    '"' + _VALID_CSV_LINE,
    _VALID_CSV_LINE.replace(",N,", ',"N,Y",'),
    _VALID_CSV_LINE.replace(",N,", ", é\\ ,"),
    _VALID_CSV_LINE.replace("2024-01-05", "2024-02-05"),
    *[
        _VALID_CSV_LINE.replace(",7,", f",{value},")
        for value in ("7.0", "7.5", "7e1", " 7", "9" * 20)
    ],
    *[
        _VALID_CSV_LINE.replace("12.0", value)
        for value in ("NaN", "Infinity", "12d", "0x1p3", "12.0 ", "1_2")
    ],
    *[
        _VALID_CSV_LINE.replace("2024-01-05 10:00:00", value)
        for value in (
            "2024-01-32 10:00:00",
            "2024-01-05T10:00:00",
            "2024-01-05",
            "2024-01-05 24:00:00",
        )
    ],
]

_VALID_PARQUET_FILE = make_parquet_bytes(
    2, VendorID=pa.array([1, 2, 2], pa.int32()), tip_amount=pa.array([nan, None, 1.5])
)
_FILES = {
    "raw/yellow/sound.parquet": _VALID_PARQUET_FILE,
    "raw/yellow/[ERROR] 100% é.parquet": _VALID_PARQUET_FILE,
    "raw/yellow/_folder/visible.parquet": _VALID_PARQUET_FILE,
    "raw/yellow/.hidden.parquet": _VALID_PARQUET_FILE,
    "raw/yellow/cut.parquet": _VALID_PARQUET_FILE[:-3],
    "raw/yellow/tiny.parquet": b"PAR1",
    "raw/yellow/long_footer.parquet": b"PAR1 padding \xff\xff\xff\xffPAR1",
    "raw/yellow/junk_footer.parquet": b"PAR1\xff\xfe\xfd\xfc\x04\x00\x00\x00PAR1",
    "raw/yellow/junk_pages.parquet": b"PAR1" + b"\xff" * 60 + _VALID_PARQUET_FILE[64:],
    "raw/yellow/foreign.parquet": make_parquet_bytes(
        point=pa.array([{"x": 1, "y": 2}])
    ),
    "raw/yellow/narrow.parquet": make_parquet_bytes(
        fare_amount=pa.array([1.0], pa.float32())
    ),
    "raw/yellow/zoned.parquet": make_parquet_bytes(
        tpep_pickup_datetime=pa.array([0], pa.timestamp("us", "UTC"))
    ),
}

_NOTIFICATIONS = [
    None,
    "[]",
    '{"Records": {"s3": {"object": {"key": "raw/lone"}}}}',
    make_notification("raw/yellow/sound.parquet")[:-1],
    make_notification("raw/yellow/sound.parquet") + " and more",
    '{"Records": [5, null, {"s3": 1}, {"s3": {"object": {"key": "raw/a+b%3D1%2525%zz%4.csv"}}}]}',
    make_notification(
        None, "raw/yellow/%5BERROR%5D+100%25+%C3%A9.parquet", "raw/yellow/tiny.parquet"
    ),
    make_notification(
        "raw/yellow/tiny.parquet", "raw/yellow/cut.parquet", "elsewhere/gone.parquet"
    ),
]

_JSON_BODIES = [
    None,
    "",
    "{}",
    "null",
    '{"fare_amount": -1, "zone_tip_rate": -1}',
    '{"fare_amount": -10}',
    '{"fare_amount": " 1e1 ", "zone_tip_rate": true, "zone_trips": "", "avg_mph": null, "Fare_Amount": "x"}',
    '{"fare_amount": "true"}',
    '{"fare_amount": " "}',
    '{"fare_amount": "NaN"}',
    '{"trips": "[{}]"}',
    '{"trips": []}',
    '{"trips": [{}, null]}',
    '{"trips": [{"fare_amount": 5}], "fare_amount": "ignored"}',
    json.dumps({"trips": [{"fare_amount": fare} for fare in range(1000)]}),
    json.dumps({"trips": [{}] * 1001}),
]
_CSV_BODIES = [
    None,
    "\r\n\n",
    "1,2,3,-1.0\r\n\r\n,,,-4\n" + "1," * 15,
    "1," * 16,
    "1,2,3, 4",
    "1,2,3,4\r",
    "1\nNaN",
]
_API_REQUESTS = [
    *[("json", None, None, body) for body in _JSON_BODIES],
    *[
        ("json", None, True, base64.b64encode(body).decode())
        for body in (b'{"fare_amount": 8}', b'{"\xff": 1}')
    ],
    *[("csv", "text/csv", True, body) for body in _CSV_BODIES],
    ("csv", None, False, "1,2,3,4"),
]

_PREDICTIONS = {
    "halves": ["1.00,2.305", "1.01,2.315"],
    "on the bar": ["0.1,1.4"],
    "a/b=c é%": [
        "-1,1",
        ",2",
        "2",
        "10,12,surplus",
        " 1,1",
        "1d,NaN",
        " ",
        '"1,2"',
        "#5,5",
    ],
    "": ["0,2", "0,2"],
    "007": ["x,y"],
    "blank": [""],
}


def _make_entries(*pairs: tuple) -> list[dict]:
    return [{"name": name, "value": value} for name, value in pairs]


def _make_poll_row(
    job: str,
    minute: int,
    status: str,
    params: list | None,
    metrics: list | None,
    seconds: int | None,
) -> tuple:
    return (
        job,
        at(f"2024-04-30 23:{minute:02}"),
        status,
        at("2024-04-30 23:00"),
        params,
        metrics,
        seconds,
        None,
    )


_HYPERPARAMETERS = _make_entries(
    ("max-iter", "1"),
    ("max-iter", " 2e2 "),
    ("max-rows", '"5"'),
    ("learning-rate", ".5"),
    ("max-leaf-nodes", "true"),
)
_POLLS = [
    _make_poll_row(
        "my-sk-tips-deep-a",
        5,
        "Completed",
        _HYPERPARAMETERS,
        _make_entries(("validation:mae", 0.50004)),
        90,
    ),
    _make_poll_row(
        "my-sk-tips-deep-B",
        5,
        "Completed",
        [None],
        _make_entries(("validation:mae", 0.5), (None, 1.0)),
        None,
    ),
    _make_poll_row(
        "sk-tips-nan",
        5,
        "Completed",
        None,
        _make_entries(("validation:mae", 0.1), ("validation:mae", nan)),
        270,
    ),
    _make_poll_row("sk-tips-revoked", 9, "Failed", None, None, None),
    _make_poll_row(
        "sk-tips-revoked", 5, "Completed", [], _make_entries(("validation:mae", 0.1)), 1
    ),
] * 2

_LOG_MESSAGES = [
    ("1969-12-31 23:59:59.5", None, "[ERROR] before the epoch"),
    ("2024-03-10 01:59:59.999999", None, "[ERROR] [ERROR]"),
    ("2024-03-10 02:00:00", None, "x\n[ERROR]"),
    ("2024-03-10 02:00:01", None, "[ERROR] é"),
    ("2024-03-10 02:01:00", None, "[error]"),
    ("2024-03-10 02:02:00", None, "[ERROR]"),
    ("2024-03-10 02:04:59", None, "REPORT Duration: 1 ms Init Duration:  7.5ms"),
    ("2024-03-10 02:04:59", None, "REPORT Duration: 1 ms Init Duration: 3 ms"),
    ("2024-03-10 02:04:59", None, "REPORT Duration: 1 ms Init Duration"),
    ("2024-03-10 02:05:00", None, "REPORT Duration: fast ms Billed Duration: 4 ms"),
    ("2024-03-10 02:05:00", None, "REPORT Duration: 2 ms"),
    ("2024-03-10 02:05:00", None, "REPORT Duration: 3 ms"),
    (
        "2024-04-01 00:00:00",
        "job",
        "validation:mae=2;validation:mae=3.; validation:mae=1.4.2; baseline:mae=-1;",
    ),
    ("2024-04-01 00:00:00", "job", "xvalidation:r2=-.5; validation:rmse=.;"),
    ("2024-04-01 00:00:00", "job", "[1]\ttrain-mae:1\tvalidation-mae:0.5"),
    ("2024-04-01 00:00:00", "job", "[01]\ttrain-mae:1\tvalidation-mae:2"),
    ("2024-04-01 00:00:00", "job", "[2]\ttrain-mae:0.5\tvalidation-mae:2.0"),
    ("2024-04-01 00:00:00", "job", "[3]\ttrain-mae:1\tvalidation-mae:0.1\n"),
    ("2024-04-01 00:00:00", "job", "[9999999999]\ttrain-mae:1\tvalidation-mae:0.1"),
]

_DETAILS = [
    '{"userIdentity": {"arn": "root"}, "sourceIPAddress": "a.b.c.d", "requestParameters": {"z": [1, {}], "a": "é 🚕"}}',
    '{"userIdentity": {"arn": "user/"}, "sourceIPAddress": "1.2.3.4.5", "requestParameters": null}',
    '{"userIdentity": {"arn": null}, "sourceIPAddress": "...", "requestParameters": {"path": "\\\\uD83D\\\\uDE95"}}',
    '{"userIdentity": {"arn": "user/cut"}, "sourceIPAddress": "192.0.2.1", ',
    None,
]

_PROJECT_TAG = ("project", "fare-study")
_RESOURCES = [
    ("arn:cloud:fn", None, _make_entries(_PROJECT_TAG)),
    ("arn:cloud:store:::", None, None),
    (
        "arn:cloud:iam::1:role/a",
        None,
        [
            None,
            *_make_entries(
                _PROJECT_TAG, (None, "x"), ("Project", None), ("project", "")
            ),
        ],
    ),
    ("arn:cloud:iam::1:roles", None, []),
    (
        "arn:cloud:ml:r:1:notebook-instance/a",
        "InService",
        _make_entries(_PROJECT_TAG, _PROJECT_TAG),
    ),
    (
        "arn:cloud:ml:r:1:notebook-instance/b",
        None,
        _make_entries(_PROJECT_TAG, ("project", None)),
    ),
    ("arn:cloud:ml:r:1:training-job/a", "InProgress", _make_entries(_PROJECT_TAG)),
    ("arn:cloud:ml:r:1:training-job/b", None, _make_entries(_PROJECT_TAG)),
]

EDGE_CASE_ROWS = {
    "yellow_trips": _TRIPS,
    "trip_csv_lines": [
        ("Z é/#1.csv", line_no, text) for line_no, text in enumerate(_CSV_TEXTS, 1)
    ],
    "landed_files": [
        (key, at("2024-03-10 02:30"), content) for key, content in _FILES.items()
    ],
    "landing_events": [
        (-index, at("2024-03-10 02:30"), body)
        for index, body in enumerate(_NOTIFICATIONS, 1)
    ]
    * 2,
    "score_requests": [
        (
            -index,
            at("2024-04-30 23:59:59.9"),
            "edge",
            *request,
            nan if index > 20 else float(index),
        )
        for index, request in enumerate(_API_REQUESTS, 1)
    ]
    * 2,
    "prediction_lines": [
        (job, "out", line_no, text)
        for job, texts in _PREDICTIONS.items()
        for line_no, text in enumerate(texts, 1)
    ],
    "training_runs": _POLLS,
    "log_lines": [
        *[
            (-index, at(time), "edge", job, text)
            for index, (time, job, text) in enumerate(_LOG_MESSAGES, 1)
        ],
        (-999, at("2024-03-31 23:59:59.999999"), "silent", None, None),
    ],
    "audit_events": [
        *[
            (-index, at("2024-04-30 23:59:59.9"), "DeleteEndpoint", text)
            for index, text in enumerate(_DETAILS, 1)
        ],
        (-999, at("2024-05-01 00:00"), "DeleteEndpoint", "{}"),
    ]
    * 2,
    "cloud_resources": _RESOURCES,
    "billing_lines": [
        (date(2023, 12, 31), "edge", None, Decimal(100)),
        (date(2024, 1, 1), "edge", "arn:cloud:iam::1:role/a", None),
        (
            date(2024, 4, 30),
            None,
            "arn:cloud:ml:r:1:notebook-instance/b",
            Decimal("-999999999999.000005"),
        ),
        (date(2024, 5, 1), "edge", None, Decimal(100)),
    ]
    * 2,
    "object_versions": [
        ("outputs/on-the-day", "a", 1, True, False, at("2024-04-01 00:00")),
        (
            "outputs/just-older",
            "a",
            None,
            True,
            False,
            at("2024-03-31 23:59:59.999999"),
        ),
        ("outputs/winter/", "a", 128_000_000, True, False, at("2024-03-01 00:00")),
        ("outputs/marker", "a", 77, True, True, at("2024-01-01 00:00")),
        ("loose", "a", 5, True, False, at("2024-01-01 00:00")),
        ("loose", "b", None, False, False, at("2024-01-01 00:00")),
        *[
            ("images/tied", version, 1, False, version == "z", at("2024-01-01 00:00"))
            for version in "aBcDéz"
        ],
    ],
}
