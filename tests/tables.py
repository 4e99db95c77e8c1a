"""Small test tables. All names, addresses and malformed values are synthetic."""

import csv
import io
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
HEADER = "event_id,user_id,event_type,product,amount,event_ts"

EDGE_CASE_NAMES = [
    *(
        "x._COPYING_",
        "é" * 300,
        "é" * 301,
        "__HIVE_DEFAULT_PARTITION__",
        "_hidden",
        ".",
        "a/b=%41",
    ),
    *("007", "7", " 7"),
]
EDGE_CASE_AMOUNTS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "$9.50",
        "$$1",
        "$-2",
        "9,50",
        "9.5d",
        "0x10",
        "1_000",
    ),
    *(
        "١٢",
        "5\n",
        "\t5",
        "1e",
        "0",
        "-3.00",
        "0.004",
        "0.005",
        "1.005",
        " 7.25 ",
        "+2",
        "5.",
    ),
    *(".5", "9.5E+00", "1e-400", "1e400", "10000000000000000"),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "pending",
        "2025-02-30 10:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 10:00:60",
    ),
    *("0000-00-00 00:00:00", "2025-1-5 10:00:00", " 2025-01-05 10:00:00", "2025-01-05"),
    *("2025-01-05 10:00:00\n", "2025-01-05 10:00:00.5", "2025-01-05T10:00:00Z"),
    *("2025-02-30T10:00:00Z", "2024-02-29 23:59:59", "1969-12-31 23:59:59"),
    # DST transitions in New York: the first time does not exist and the second is ambiguous.
    *("2025-03-09 02:30:00", "2024-11-03 01:30:00"),
]
EDGE_CASE_DESCRIPTIONS = [
    *(
        None,
        "",
        "-",
        "---",
        "PURCHASE",
        "PURCHASE-TOYS",
        "REFUND-TOYS--5.00",
        "REFUND--5",
    ),
    *(
        "PURCHASE-TOYS-NaN",
        "PURCHASE-TOYS-9,50",
        "PURCHASE-TOYS- +1e2 ",
        "PURCHASE-TOYS-1.005",
    ),
    *(
        "purchase-TOYS-1",
        " REFUND-TOYS-1",
        "PURCHASE—TOYS—1",
        "REFUND-TOYS-0",
        "HOLD-TOYS-1e999",
    ),
    *(
        "HOLD-A-1-",
        "HOLD-A-1-QTY",
        "HOLD-A-1-NOTE",
        "HOLD-A-1-NOTE-",
        "HOLD-NOTE-1-QTY-2",
    ),
    *(
        "HOLD-A-1-QTY-NOTE-NOTE-x-ADDR-y",
        "HOLD-A-1-QTY-x-QTY-3",
        "HOLD-A-1-QTY-1234567890",
    ),
    *(
        "HOLD-A-1-REF-QTY-7-REF-b",
        "HOLD-A-x-PCT-10",
        "HOLD-A-1-REF-",
        "HOLD-A-1-XQTY-1-QTYX-2",
    ),
    *(
        "HOLD-A-1-NOTE-#AB/007 #ABCDE/1 #ab/2 #AB/007",
        "HOLD-A-1-QTY-3\n",
        "HOLD-\n-1-\n-REF-a\nb",
    ),
    *("HOLD-A-1-NOTE- Große  Ｂox\n café ", "HOLD-A-1-ADDR-12 Mill Lane, Eastby Q101"),
    "HOLD-A-1" + "-GIFT-SHIP-2.50" * 100,
]


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write each table as a directory of up to three Parquet files and return ``data_dir``."""
    for name, rows in tables.items():
        for part in range(min(3, len(rows)) or 1):
            write_file(
                data_dir / f"{name}.parquet" / f"{part}.parquet", name, rows[part::3]
            )
    return str(data_dir)


def write_file(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def event(arrival_id: int, arrived: str = "2025-01-20", **changes: str | None) -> tuple:
    """Build a ``raw_events`` row, applying ``changes`` as column overrides.

    Defaults to a valid purchase whose ``event_id`` is derived from ``arrival_id``.
    """
    row = {
        "arrival_id": arrival_id,
        "event_id": f"e{arrival_id}",
        "user_id": "ann",
        "event_type": "purchase",
        "product": "kettle",
        "amount": "10.00",
        "event_ts": "2025-01-10 12:00:00",
        "source_file": "daily.csv",
        "arrived_at": datetime.fromisoformat(arrived),
    }
    return tuple((row | changes).values())


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for all tables, including nulls, ties, duplicates and skewed keys."""
    rng = random.Random(7)
    return {
        "raw_events": _generate_raw_events(rng),
        "event_lines": _generate_event_lines(rng),
        "product_catalogue": [
            ("kettle", "kitchen", "Brisk"),
            ("pan", "kitchen", "brisk"),
            ('tent, 2" pole', "camping", None),
            ("épée", None, "Brisk"),
            ("", "blank", ""),
            ("never sold", "garden", "Moss"),
        ],
        "server_logs": _generate_server_logs(rng),
        "region_txns": [
            (
                n,
                rng.choice(["c1", "c2", None]),
                rng.choice([1, 1, 2, 3, -4, None]),
                _generate_amount(rng),
            )
            for n in range(90)
        ],
        "employee_sales": _generate_employee_sales(rng),
        "regional_managers": [
            *(("North", "Ada"), ("North", "Ada"), ("North", "Bo"), ("North", None)),
            *(("South", "Ada"), ("north", None), ("Nowhere", "Cy")),
        ],
        "packed_txns": _generate_packed_txns(rng),
        "txn_codes": [
            *(
                ("QTY", "text", 0),
                ("NOTE", "rest", 0),
                ("GIFT", "flag", 0),
                ("SHIP", "amount", 1),
            ),
            *(("PTS", "cents", -1), ("PCT", "percent", -1), ("NEW", "colour", 1)),
        ],
        "region_revenue": _generate_region_revenue(rng),
        "return_orders": _generate_return_orders(rng),
        "new_orders": [
            *[("n1", "toys", "guest", 20.0, 1, None, "kettle")] * 4,
            ("n2", "toys", "guest", 20.0, 1, 1, None),
            ("n3", "unheard of", None, 5.0, 0, None, "pan"),
            ("n4", None, "trial", NAN, 0, None, "pan"),
            ("n5", "", "member", 7.0, None, None, "pan"),
            ("n6", "tools", "member", None, 2, None, "pan"),
            ("n7", "tools", "member", -INF, 2, None, "pan"),
        ],
    }


def _generate_amount(rng: random.Random) -> float | None:
    return rng.choice(
        [None, NAN, INF, 0.0, -5.0, 0.1, 0.2, 0.3, 1.005, 100.0, 100.004, 250.75]
    )


def _generate_source_fields(rng: random.Random, base_time: datetime) -> tuple:
    delay = timedelta(days=rng.choice([0, 0, 0, 30, 31]), minutes=rng.randrange(9) * 5)
    amount = rng.choice(
        EDGE_CASE_AMOUNTS if rng.random() < 0.3 else ["0.10", "0.20", "19.99"]
    )
    return (
        rng.choice(
            [None, "", "E1", "hot", "hot", "hot", *[f"e{rng.randrange(400)}"] * 12]
        ),
        rng.choice([None, "", *["guest"] * 3, "Guest", *[f"u{rng.randrange(40)}"] * 3]),
        rng.choice(
            [None, "Purchase", "basket_add", "refund", "refund", *["purchase"] * 5]
        ),
        rng.choice(
            [None, "", "kettle", "kettle", "Kettle", "pan", 'tent, 2" pole', "épée"]
        ),
        amount,
        (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.2
            else str(base_time - delay)
        ),
    )


def _generate_raw_events(rng: random.Random) -> list[tuple]:
    arrival_times = [
        "2024-12-31 23:59:59",
        "2025-01-01",
        "2025-01-31 12:20",
        "2025-03-09 02:30",
    ]
    arrival_times += ["2025-03-31 23:00", "2025-04-01"]
    rows = []
    for arrival_id in rng.sample(range(1000), 700):
        arrived_at = datetime.fromisoformat(rng.choice(arrival_times))
        source = (
            f"manual {arrival_id % 4}.csv"
            if rng.random() < 0.04
            else f"{arrived_at:%m}.csv"
        )
        rows.append(
            (arrival_id, *_generate_source_fields(rng, arrived_at), source, arrived_at)
        )
    return rows


def _generate_event_lines(rng: random.Random) -> list[tuple]:
    headers_by_file = {
        "plain.csv": HEADER,
        "_a b+c%20/é=1.csv.gz": HEADER,
        "a:b*[c]{d}?#.csv": HEADER,
        "": HEADER,
        "extra.csv": f"{HEADER},till,,till",
        "swapped.csv": "user_id,event_id,event_type,product,amount,event_ts",
        "doubled.csv": f"{HEADER},amount",
        "padded.csv": f" {HEADER}",
        "blank first.csv": "",
    }
    lines = [*headers_by_file.items(), ("header only.csv", HEADER)]
    for _ in range(400):
        buffer = io.StringIO()
        fields = [
            (text or "").strip("\n")
            for text in _generate_source_fields(rng, datetime(2025, 2, 1))
        ]
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        invalid_lines = [
            "",
            " ",
            HEADER,
            "cut,off",
            ",,,,,",
            ",,,,,,",
            "#1,2,3,4,5,a\\b",
        ]
        line = rng.choice(invalid_lines) if rng.random() < 0.15 else buffer.getvalue()
        lines.append((rng.choice(["plain.csv", "plain.csv", *headers_by_file]), line))
    corrupt_lines = [
        "," * 30_000,
        '"',
        'a,"b,c,d,e,f',
        'a,b"c,d,e,f,g',
        "a\r,b\uffff,c,d,e,f\r",
        "\0",
    ]
    lines += [("plain.csv", line) for line in corrupt_lines]
    rows = [(index * 3 - 20, *line) for index, line in enumerate(lines)]
    rng.shuffle(rows)
    return rows


def _generate_server_logs(rng: random.Random) -> list[tuple]:
    timestamps = [
        "2025-01-01 10:59:59",
        "2025-01-01 11:00:00",
        "2025-01-04 00:00:00",
    ] * 10 + EDGE_CASE_TIMESTAMPS
    rows = [
        (
            rng.choice([None, "gate", "gate", "Gate", "db", ""]),
            rng.choice([None, "ERROR", "ERROR", "error", "ERROR ", "INFO"]),
            rng.choice(timestamps),
            rng.choice([None, -1, 0, 5, 5, 2**40]),
        )
        for _ in range(300)
    ]
    return [*rows, ("silent", "ERROR", "2025-01-04 08:00:00", None)]


def _generate_employee_sales(rng: random.Random) -> list[tuple]:
    months = [
        None,
        "2023-11",
        "2023-12",
        "2024-01",
        "2024-02",
        "2024-04",
        "2024-13",
        "2024/03",
    ]
    rows = [
        (
            rng.choice([None, "hot", "hot", *[f"s{rng.randrange(25)}"] * 3]),
            rng.choice([None, "North", "North", "north", "South", "East"]),
            rng.choice(months),
            _generate_amount(rng),
        )
        for _ in range(300)
    ]
    return [
        *rows,
        *[("hot", "North", "2024-01", 0.1)] * 150,
        ("idle", "North", "2024-01", None),
    ]


def _generate_packed_txns(rng: random.Random) -> list[tuple]:
    tokens = [
        "QTY",
        "REF",
        "NOTE",
        "ADDR",
        "GIFT",
        "SHIP",
        "PTS",
        "PCT",
        "NEW",
        "qty",
        "",
        "2",
        "x",
    ]
    random_descriptions = [
        "-".join(
            [
                rng.choice(["PURCHASE", "REFUND"]),
                "TOYS",
                "12.50",
                *rng.choices(tokens, k=n % 7),
            ]
        )
        for n in range(200)
    ]
    return [
        (rng.choice([None, "t1", f"t{n}"]), rng.choice([None, "c1", "c2"]), description)
        for n, description in enumerate(
            EDGE_CASE_DESCRIPTIONS * 2 + random_descriptions
        )
    ]


def _generate_region_revenue(rng: random.Random) -> list[tuple]:
    regions = [None, "", "A", "A_B", "a", "007", "Bré vik/2 ", *["Hot"] * 12]
    products = [None, "kettle", "pan", "épée", "Zed", "unlisted", "😀", "ｚ"]
    rows = [
        (rng.choice(regions), rng.choice(products), _generate_amount(rng))
        for _ in range(400)
    ]
    ties = [("Tie 1", "pan", 0.1), ("Tie 1", "pan", 0.2), ("Tie 2", "pan", 0.3)]
    return [*rows, *ties, *[("Hot", "pan", 100.0)] * 200, ("Void", None, NAN)]


def _generate_return_orders(rng: random.Random) -> list[tuple]:
    rows = []
    for index in range(500):
        prior_returns = rng.randrange(4)
        returned = int(rng.random() < 0.1 + 0.25 * prior_returns)
        rows.append(
            (
                f"r{index}",
                rng.choice([None, "", "__unknown", *["toys", "tools"] * 4]),
                rng.choice([None, "Member", *["member", "guest"] * 4]),
                rng.choice([None, NAN, INF, *[5.0, 20.0, 99.5] * 6]),
                rng.choice([None, *[prior_returns] * 12]),
                rng.choice([None, 2, *[returned] * 12]),
                rng.choice([None, "kettle", "pan", f"p{index}"]),
            )
        )
    # These two categories tie, and they sort differently by code point than by UTF-16 code unit.
    return [
        *rows,
        ("a", "😀", "guest", 1.0, 0, 0, None),
        ("b", "ｚ", "guest", 1.0, 3, 1, None),
    ]
