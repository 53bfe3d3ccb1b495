"""Generate a synthetic test extract with edge cases and deliberately malformed values.

Values are sampled from short lists so that ties, duplicate IDs and boundary cases are common.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.feeds import FEEDS, POS, WEB, Feed

CUSTOMERS = [
    *["C1"] * 9,
    *"C2 C3 C4 C5 C6 C7 c1".split(),
    "",
    "CUST-GUEST",
    "WALK-IN",
    None,
    None,
]
SPELLINGS = ["Ann Lee", " lee,ANN ", "Ann\tLee\n", "Straße", "STRASSE"]
NAMES = [*SPELLINGS, 'B "b" \\', "𐐀", "ｷ", "", ",", None]
STORES = ["S1", "S1", "S1", "S2, Hall", "s1", "Pop-up", None]
COUNTRIES = [
    *["US"] * 9,
    "DE",
    "DE",
    " us ",
    "US\t",
    "all",
    "",
    " unknown ",
    "UNKNOWN",
    "XX",
    None,
]
PRODUCTS = [*["P1"] * 5, "P2", "P2", "P3", "P4", "P5", "p1", "", None]
LABELS = ["Books", "books", "Décor", "Toys", "", None]
QUANTITIES = [*[1] * 8, 2, 2, 3, 3, 40, 0, -1, -2, None]
PRICES = [
    *["10.00"] * 4,
    "9.99",
    "1.115",
    "0.005",
    "0.004",
    "20.00",
    "250.5",
    "0",
    "-1.005",
    None,
]
PAYMENTS = ["Card", "Card", "card", "Cash", "Credit Card", None]
STATUSES = ["Completed", "Completed", "Returned", "Cancelled", "returned", None]
DAYS = [
    *(date(2024, 11, 3), date(2024, 12, 31), date(2025, 3, 9), date(2025, 3, 31)),
    *(date(2025, 5, day) for day in (1, 2, 31)),
    *(date(2025, 6, day) for day in (1, 1, 2, 15, 16, 30, 30)),
    *(date(2025, 7, day) for day in (1, 7, 8)),
]
# Seconds since midnight: edge cases for the session gap, the as-of time and the hour DST skips.
TIMES = [0, 0, 900, 1800.5, 1801, 9000, 9000, 64_800, 64_800.000001, 86_399]

_VALID_CSV_LINES = {
    WEB: "W1,2025-06-01,C1,Ann,US,P1,Books,1,1.5,Card,Completed,Browser",
    POS: "R1,2025-03-09 02:30:00,M1,S1,US,P1,Books,1,1.5,Card,TILL-1,STAFF-1",
}
_EDGE_CASE_FIELDS = {
    1: [
        "",
        "2025-02-29",
        "2025-6-1",
        "2025-06-01 24:00:00",
        "2025-06-01T10:00:00",
        "01/06/2025",
    ],
    3: [
        '"a, ""b"""',
        '""',
        " a ",
        "a\\",
        '"open',
        'a"b',
        '"a"b',
        '""""',
        '"' + "x," * 5000 + '"',
    ],
    7: ["-3", '"2"', "+1", " 1", "1.0", "two", "007", "1234567890", "١"],
    8: ["-0.0001", "1.", ".5", "1.23456", '"12,50"', "1e3", "999999999.9999"],
}


def _random_sale(rng: random.Random, feed: Feed) -> list[object]:
    day = rng.choice([*DAYS, *DAYS, None])
    midnight = day and datetime.combine(day, datetime.min.time())
    price = rng.choice(PRICES)
    return [
        rng.choice(
            [None, "", "STUCK", "STUCK", *(f"O{rng.randrange(400)}" for _ in range(20))]
        ),
        (
            day
            if feed is WEB
            else midnight and midnight + timedelta(seconds=rng.choice(TIMES))
        ),
        rng.choice([*CUSTOMERS, *(f"D{rng.randrange(60)}" for _ in range(8))]),
        rng.choice(NAMES if feed is WEB else STORES),
        *map(rng.choice, (COUNTRIES, PRODUCTS, LABELS, QUANTITIES)),
        price and Decimal(price),
        rng.choice(PAYMENTS),
        rng.choice(STATUSES if feed is WEB else ["TILL-1", "TILL-1", "TILL-2", None]),
        rng.choice(
            ["Browser", "App", None] if feed is WEB else ["STAFF-1", "STAFF-2", None]
        ),
    ]


def _generate_csv_lines() -> list[tuple[str, int, str]]:
    files = {"other/notes.csv": [",".join(WEB.columns), _VALID_CSV_LINES[WEB]]}
    for feed in FEEDS:
        header, valid_line = ",".join(feed.columns), _VALID_CSV_LINES[feed]
        edge_cases = [
            ",".join(
                [
                    *valid_line.split(",")[:index],
                    field,
                    *valid_line.split(",")[index + 1 :],
                ]
            )
            for index, fields in _EDGE_CASE_FIELDS.items()
            for field in fields
        ]
        malformed = [
            "",
            header,
            valid_line + ",extra",
            valid_line[:20],
            valid_line + '"',
            "," * 11,
        ]
        files[f"{feed.name}/mixed.csv"] = [
            "\ufeff" + header,
            valid_line,
            *edge_cases,
            *malformed,
        ]
        files[f"{feed.name}/clean.csv"] = [header, valid_line, valid_line]
        files[f"{feed.name}/empty.csv"] = [header]
        files[f"{feed.name}/headless.csv"] = [valid_line, header]
        files[f"{feed.name}/renamed.csv"] = [header.upper(), valid_line]
    return [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]


def write_edge_case_extract(folder: Path, seed: int = 1, size: int = 500) -> str:
    """Write every table of an extract to ``folder``, and return its path."""
    rng = random.Random(seed)

    def write_table(name: str, schema: pa.Schema, rows: list) -> None:
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")

    for feed in FEEDS:
        sales = [_random_sale(rng, feed) for _ in range(size)]
        write_table(
            feed.raw_table,
            to_arrow_schema(feed.schema),
            [*sales, *sales[:40], [None] * 12],
        )
        load_times = [
            datetime(2025, 7, day, hour) for day in (1, 4, 7) for hour in (0, 6, 7)
        ]
        incremental_sales = [
            *sales[:20],
            *(_random_sale(rng, feed) for _ in range(size // 3)),
        ]
        updates = [[*sale, rng.choice(load_times)] for sale in incremental_sales]
        write_table(
            feed.updates_table,
            to_arrow_schema(feed.updates_schema),
            updates + updates[:10],
        )

    string_type = pa.string()
    long_type = pa.int64()
    price_type = pa.decimal128(10, 2)
    customer_ids = [
        None,
        "C1",
        "C1",
        "C2",
        "WALK-IN",
        *(f"D{number}" for number in range(70)),
    ]
    write_table(
        "account_links",
        pa.schema(
            {"link_id": long_type, "customer_id": string_type, "linked_id": string_type}
        ),
        [
            (link_id, rng.choice(customer_ids), rng.choice(customer_ids))
            for link_id in range(size // 10)
        ],
    )
    write_table(
        "feed_csv_lines",
        pa.schema(
            {"file_name": string_type, "line_no": long_type, "line": string_type}
        ),
        _generate_csv_lines(),
    )
    price_fields = {"base_price_min": price_type, "base_price_max": price_type}
    write_table(
        "product_catalog",
        pa.schema(
            {
                "product_id": string_type,
                "web_category": string_type,
                "pos_department": string_type,
                **price_fields,
            }
        ),
        [
            (name, "Books", "Reading", Decimal(10), Decimal(20))
            for name in ("P1", "P2", "Unsold")
        ],
    )
    write_table(
        "pos_stores",
        pa.schema({"store_location": string_type, "country": string_type}),
        [("S1", "US"), ("S2, Hall", "US"), ("Closed", "US"), ("Abroad", "DE")],
    )
    return str(folder)
