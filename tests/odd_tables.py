"""Generate edge-case rows and append them to a copy of the source tables.

All rows, including the malformed payloads, are synthetic. Transactions are skewed towards a few
cards, with time gaps at and around every threshold used by the analyses.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import make_payload, make_txn
from tillstream.schema import SPACED, UNDERSCORE

_MINUTES_PER_DAY = 1440
_GAP_MINUTES = [
    0,
    0,
    1,
    1,
    5,
    9,
    10,
    10,
    11,
    14,
    15,
    59,
    60,
    61,
    _MINUTES_PER_DAY - 1,
    _MINUTES_PER_DAY,
    _MINUTES_PER_DAY + 1,
]
_WINDOW_BOUNDARY_MINUTES = [
    days * _MINUTES_PER_DAY + delta for days in (1, 7, 30, 90) for delta in (-1, 0, 1)
]
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded\t",
    'a "quoted", one',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#é市😀",
]
_DIRTY_VALUES = {
    "user_id": [None, "", " 9"],
    "card": [None, ""],
    "txn_year": [
        None,
        "",
        "-1",
        "22",
        "unknown",
        " 2022",
        "1899",
        "1900",
        "2022\n",
        "20/22",
        "a%41+b",
    ],
    "txn_month": [None, "", "09", "13", "0", "Sep", "009", " "],
    "txn_day": [None, "", "0", "31", "07", "1 "],
    "txn_time": [None, "", "07:05", "7:05:30", "24:00", "7:5", "23:59", "0:00", "2:30"],
    "amount": [
        None,
        "",
        "$",
        "12.50",
        "€3.00",
        "$1,234.50",
        "$12,34.50",
        "$.5",
        "$1e3",
        " $2.00 ",
        "$0.00",
        "$5.00\n",
    ],
    "use_chip": [None, "", "chip", "Online"],
    "merchant_name": _EDGE_CASE_STRINGS,
    "merchant_city": [*_EDGE_CASE_STRINGS, "ONLINE"],
    "merchant_state": [None, "", "aa", "ßé", " AA"],
    "mcc": [None, ""],
    "errors": [*_EDGE_CASE_STRINGS, "Bad PIN, Bad PIN,,Late", "trace; " * 3000],
    "is_fraud": [None, None, "", "no", "YES", "No ", "Pending"],
}
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"{}",
    b"[]",
    b"plain\rtext\r\nin\nlines\r",
    b"\xff\xfe",
    make_payload()[:-1],
    make_payload() + b" trailing",
    make_payload() + make_payload(),
    make_payload() + b'],"x":[1',
    make_payload() + b'],"whole":true} junk',
    make_payload() + b',{"x":""}] junk',
    b"[" + make_payload() + b"]",
    make_payload().replace(b'"', b"'"),
    make_payload().replace(b"Town", b"T\xfcwn"),
    make_payload().replace(b'"2022"', b"2022").replace(b'"Shop"', b"true"),
    make_payload(is_fraud="Yes").replace(b"Yes", b"Y\\u0065s"),
    make_payload(is_fraud="Yes").replace(b"Is_Fraud?", b"IsFraud"),
    make_payload().lower(),
]


def make_edge_case_transactions(count: int, seed: int) -> list[dict]:
    rng = random.Random(seed)
    rows = []
    event_time = datetime(2021, 11, 20, 23, 50)
    for _ in range(count):
        event_time += timedelta(minutes=rng.choice(_GAP_MINUTES))
        row = make_txn(
            event_time,
            user_id=rng.choice(["9001", "9001", "9001", "10001"]),
            amount=rng.choice(
                ["$9.99"] * 6
                + ["$-9.99", "($9.99)", "-$25.00", f"${rng.expovariate(0.03):.2f}"]
            ),
            merchant_name=rng.choice(["Shop", "Shop", "shop", "Mart"]),
            merchant_state=rng.choice(["AA", "AA", "BB"]),
            is_fraud=rng.choice(["No"] * 7 + ["Yes"]),
        )
        if rng.random() < 0.35:
            field = rng.choice(list(_DIRTY_VALUES))
            row[field] = rng.choice(_DIRTY_VALUES[field])
        rows += [row] * rng.choice([1, 1, 1, 2])
    for index, gap_minutes in enumerate(_WINDOW_BOUNDARY_MINUTES):
        user_id = f"edge{index}"
        start_time = datetime(2022, 3, 13, 2, 30) + timedelta(days=index)
        rows.append(make_txn(start_time, user_id=user_id, merchant_name="Edge"))
        for step, flag in ((1, "Yes"), (2, "No"), (2, "Yes")):
            refund_time = start_time + timedelta(minutes=step * gap_minutes)
            rows.append(
                make_txn(
                    refund_time,
                    user_id=user_id,
                    merchant_name="Edge",
                    amount="($10.00)",
                    is_fraud=flag,
                )
            )
    return [
        *rows,
        dict.fromkeys(make_txn()),
        *(
            make_txn(**{name: value})
            for name in _DIRTY_VALUES
            for value in _DIRTY_VALUES[name]
        ),
    ]


def _make_message_rows(payloads: list[bytes | None]) -> list[tuple]:
    rng = random.Random(len(payloads))
    rows, offset = [], (1 << 18) - 40
    for value in payloads:
        offset += rng.choice([1] * 30 + [2, 1 << 20])
        sent_at = datetime(2022, 3, 1, tzinfo=timezone.utc) + timedelta(
            seconds=rng.choice([-0.5, 0, 1e5, 3e7])
        )
        rows.append((100, offset, sent_at, None, value))
    return rows


def _to_csv_line(values) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def _make_line_rows(lines_by_file: dict[int, list[str | None]]) -> list[tuple]:
    numbered_lines = (
        (file_id, *line)
        for file_id, lines in lines_by_file.items()
        for line in enumerate(lines, start=1)
    )
    return [line for line in numbered_lines if line[2] is not None]


def _make_export_lines(rows: list[dict]) -> list[tuple]:
    header = _to_csv_line(UNDERSCORE.keys.values())
    records = [_to_csv_line(row.values()) for row in rows] + [
        "",
        "1,0,2022",
        _to_csv_line([*make_txn().values(), "surplus"]),
    ]
    return _make_line_rows(
        {
            9001: [header, *records],
            9002: [header, *records],
            9003: [header, *reversed(records)],
            9004: [None, header, *records],
            9005: ['a,"b,""c""",a', "1,2,3", "1,2", ",", '"",""""'],
            9006: ["", "1,2"],
            9007: [header],
        }
    )


def _make_report_tables() -> tuple[list[tuple], list[tuple]]:
    amounts = [
        "0.005",
        "-0.005",
        "1.3416E7",
        " 7 ",
        ".5",
        "1e16",
        "9999999999999999",
        "n/a",
        "",
        "1e-30",
        "٣",
    ]
    dates = [
        "29/2/2021",
        "29/2/2024",
        "1/1/1899",
        "1/2/2022/3",
        "2/2022",
        "05/03/2022",
        "31/12/2021",
    ]
    unpartitioned = [f"5/3/2022,2022,3,6:26:00,{amount},Town,,No" for amount in amounts]
    unpartitioned += [f"{day},2021,09,23:59:00,1.0,ONLINE,AA,No" for day in dates]
    unpartitioned += [
        "",
        "5/3/2022",
        '5/3/2022, 2022 ,9,00,1," a\\"b\\\\,\nc ","",No,surplus',
        "#,-1,9,7:05:30:00",
    ]
    partitioned = [
        "5/9/2023,7:05:00,2.5,Town,AA,No",
        "5/9/2023",
        "5/9/2023,24:00:00,2.5,Town,AA,No,x,y,z",
    ]
    partition_dirs = [
        "",
        "Year=2023/Month=03",
        "Year=__HIVE_DEFAULT_PARTITION__/Month=9",
        "Year=2021",
        "",
        "Year=2020",
    ]
    written_at = datetime(2022, 1, 1, tzinfo=timezone.utc)
    files = [
        (9001 + index, partition_dir, written_at, index != 4)
        for index, partition_dir in enumerate(partition_dirs)
    ]
    lines_by_file = {
        9001: unpartitioned,
        9002: partitioned,
        9003: partitioned,
        9004: partitioned,
        9005: unpartitioned,
        9099: unpartitioned,
    }
    return files, _make_line_rows(
        {file_id: ["any,header", *lines] for file_id, lines in lines_by_file.items()}
    )


def _make_rate_quotes() -> list[tuple]:
    issued_at = datetime(2030, 1, 1, tzinfo=timezone.utc)
    rate_date = date(2022, 3, 5)
    quotes = [(rate_date, 25_000), (rate_date, 2**62), (rate_date, 0), (None, 1)]
    return [
        (rate_id, *quote, issued_at)
        for rate_id, quote in enumerate(quotes, start=900_001)
    ]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    sample_txns = make_edge_case_transactions(150, seed=2)
    delimited_payloads = [
        ",".join(value or "" for value in row.values()).replace("$", "", 1).encode()
        for row in sample_txns
    ]
    report_files, report_lines = _make_report_tables()
    feed_lines = [
        'Yes,2022,3,5/3/2022,6:26," A \\"B\\", C ",, 1e2 ',
        "",
        "Yes",
        ",,,,,,,",
        "a,b,c,d,e,f,g,$5,surplus",
    ]
    rows_by_table = {
        "card_transactions": [
            tuple(row.values()) for row in make_edge_case_transactions(1500, seed=0)
        ],
        "txn_messages": _make_message_rows(
            [make_payload(**row) for row in make_edge_case_transactions(600, seed=1)]
            + _MALFORMED_PAYLOADS
        ),
        "spaced_messages": _make_message_rows(
            [make_payload(dialect=SPACED, **row) for row in sample_txns]
            + _MALFORMED_PAYLOADS
        ),
        "delimited_messages": _make_message_rows(
            [*delimited_payloads, None, b"", b"," * 13, b"," * 14, b"\xff," * 15]
        ),
        "export_lines": _make_export_lines(sample_txns),
        "report_files": report_files,
        "report_lines": report_lines,
        "feed_lines": _make_line_rows({9001: feed_lines}),
        "recreated_messages": _make_message_rows(
            [make_payload(user_id="after the reset")] * 3
        )[2:],
        "exchange_rates": _make_rate_quotes(),
        "loaded_report": [
            ("x", year, month, *[None] * 5)
            for year in (None, "", "2022 ", "2")
            for month in ("", "0223")
        ],
    }
    for name, rows in rows_by_table.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.table(
            list(map(list, zip(*rows))), schema=source_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            target_dir / f"{name}.parquet",
        )
