"""Small tables that crowd every awkward case together.

All rows, including the deliberately broken CSV text, are made up for the tests. Values come from
short lists, so ties and exact boundaries are common rather than rare.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.sources.schemas import TABLES

# New York's clocks skip the hour after this moment.
DST_GAP_START = datetime(2024, 3, 10, 2)
MICROSECOND = timedelta(microseconds=1)
ACCOUNTS = ["", "a", "A ", "Ａ", "😀", *[f"A{number:02}" for number in range(20)]]
CUSTOMERS = [f"C{number}" for number in range(9)]
SEGMENTS = [None, "retail", "student"]
CURRENCIES = [None, "usd", *["USD"] * 9]
BOOKING_DELAYS = [
    -MICROSECOND,
    0 * MICROSECOND,
    timedelta(1),
    timedelta(1) + MICROSECOND,
    timedelta(25),
]
AMOUNTS = [
    None,
    0.0,
    -0.49,
    -7.5,
    0.1,
    0.2,
    2.5,
    10.0,
    10.01,
    25.0,
    25.0,
    400.0,
    1500.0,
    3000.01,
]
CHANNELS = [None, "", "POS", "pos ", "pos", "pos", "pos", "atm", "ecom", "ecom", "wire"]
COUNTRIES = [None, "", "us", " US ", "fr", "é", "FR", "FR", "US", "US", "US", "US"]
LABELS = [None, -1, 2, 1, 1, 1, 0, 0, 0, 0, 0, 0]
MERCHANTS = [
    None,
    "",
    " ",
    "M1",
    "M1",
    "M1",
    "M1",
    "m1",
    "Ｍ",
    "😀",
    'a, "b"',
    "null",
    "#1",
    "x\\",
]
HOME_COORDINATES = (40.71, -74.0)
POINTS = [
    *[(None, None), (None, 3.0), (0.0, 0.0), (0.0, 5.0), (-122.0, 37.0), (90.0, 180.0)],
    *[
        (-90.0, -180.0),
        (-40.71, 106.0),
        (48.85, 2.35),
        (-0.01, -0.01),
        (0.01, 0.01),
        HOME_COORDINATES,
        HOME_COORDINATES,
    ],
    *[
        (HOME_COORDINATES[0] + step / 16, HOME_COORDINATES[1] - step / 16)
        for step in (1, 2, 3, 5)
    ],
]
INVALID_TIMESTAMPS = [
    *[
        None,
        "",
        "n/a",
        "2024-02-30 10:00:00",
        "2024-03-01 24:00:00",
        "2024-3-1 10:00:00",
    ],
    *[
        "2024-03-01T10:00:00",
        "2024-03-01 10:00:00Z",
        "2024-03-01 10:00:00.5",
        "2024-03-01",
    ],
]
INVALID_CSV_FIELDS = [
    *[
        "",
        " ",
        "n/a",
        "$5.00",
        '"5,00"',
        "1e3",
        "+1",
        "1.",
        ".5",
        "１",
        "99999999999",
        "9" * 400,
    ],
    *[
        '"open',
        'a"b',
        '"a"b',
        ' "1"',
        '" 1 "',
        " 007 ",
        "-0",
        '""',
        "1\t",
        "2025-02-03",
    ],
]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    """The rows of every table."""
    rng = random.Random(seed)
    ledger = _with_fraud_only_merchant(_generate_transactions(rng))
    rows = {
        "bank_transactions": _shuffle_with_duplicates(rng, ledger),
        "bank_customers": [
            (
                customer,
                *rng.choice([HOME_COORDINATES, HOME_COORDINATES, (None, 1.0)]),
                rng.choice(SEGMENTS),
            )
            for customer in [*CUSTOMERS[1:], "without accounts"]
        ],
        "bank_accounts": [
            (
                account,
                rng.choice(CUSTOMERS),
                rng.choice([None, -20.5, 0.0, 100.0, 9000.0]),
            )
            for account in [*ACCOUNTS[:-2], "idle"]
        ]
        + [("busy", "C1", 500.0)],
        "fraud_verdicts": _shuffle_with_duplicates(
            rng, _generate_verdicts(rng, ledger)
        ),
        "risk_rule_sets": [
            ("usual", 28, 22, 18, 14, 10, 8, 1500.0, 500.0, 5, 50),
            ("over a hundred", 90, 90, 90, 0, -5, 1, 5000.0, 0.0, 2, 170),
            ("everything", 0, 0, 0, 0, 0, 0, 0.0, 0.0, 0, 0),
        ],
        "card_transactions": _shuffle_with_duplicates(
            rng, _generate_card_transactions(rng)
        ),
        "card_export_lines": _generate_card_exports(rng),
        "monthly_sales": _shuffle_with_duplicates(rng, _generate_monthly_sales(rng)),
        "stores": [
            (
                store,
                rng.choice([None, 'Café "北" </script><!-- \\ 🍵', "Plain"]),
                _get_store_region(store),
            )
            for store in range(2, 32)
        ],
        "sales_restatements": _shuffle_with_duplicates(
            rng, _generate_restatements(rng)
        ),
        "sales_uploads": _generate_uploads(rng),
        "lineitem": _generate_order_lines(rng),
        "refund_notices": _shuffle_with_duplicates(
            rng, _generate_refund_notices(rng, ledger)
        ),
    }
    return {name: as_dicts(name, table) for name, table in rows.items()}


def as_dicts(table: str, rows: Sequence[tuple]) -> list[dict]:
    """Name the values of rows that are given in a table's column order."""
    names = [column.split()[0] for column in TABLES[table].split(",")]
    return [dict(zip(names, row, strict=True)) for row in rows]


def write_parquet_file(path: Path, table: str, rows: Sequence[dict]) -> str:
    """Write rows as one Parquet file of a table's schema; omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLES[table]))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def write_tables(folder: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write a folder of tables."""
    for name, rows in tables.items():
        write_parquet_file(folder / f"{name}.parquet", name, rows)
    return str(folder)


def _shuffle_with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    delivered = rows + rng.choices(rows, k=len(rows) // 8) + [rows[len(rows) // 2]] * 40
    return rng.sample(delivered, len(delivered))


def _random_timestamp(rng: random.Random) -> datetime:
    days = rng.choice([0, 0, 0, 0, 1, 14, 30, rng.randrange(-25, 45)])
    minutes = rng.choice([0, 0, 2, 4, 30, 60, 90, 240, 600])
    return (
        DST_GAP_START
        + timedelta(days=days, minutes=minutes)
        + rng.choice([0, 0, 1, -1]) * MICROSECOND
    )


def _generate_transactions(rng: random.Random) -> list[tuple]:
    rows = []
    for tx_id in range(2**32, 2**32 + 900):
        account = rng.choice(["busy", rng.choice(ACCOUNTS)])
        place = ACCOUNTS.index(account) if account in ACCOUNTS else 0
        # Neighbouring accounts share a device, except at every ninth: chains of linked accounts.
        devices = [None, "", f"D{place}", f"D{place}", f"D{place + (place % 9 != 8)}"]
        moment = _random_timestamp(rng)
        booked = moment + rng.choice(BOOKING_DELAYS)
        rows.append(
            (
                tx_id,
                rng.choice([None, *[moment] * 15]),
                account,
                rng.choice([None, *CUSTOMERS]),
                rng.choice(CHANNELS),
                rng.choice([None, "", *map(str, range(12))]),
                rng.choice(MERCHANTS),
                rng.choice(AMOUNTS),
                rng.choice(CURRENCIES),
                *rng.choice(POINTS),
                rng.choice(devices),
                *rng.choices(COUNTRIES, k=2),
                rng.choice(LABELS if place % 6 == 0 or rng.random() < 0.3 else [0]),
                booked,
            )
        )
    return rows


def _with_fraud_only_merchant(ledger: list[tuple]) -> list[tuple]:
    """Move a dozen frauds to a merchant that has no other payments."""
    raided = [row[0] for row in ledger if row[-2] == 1][:12]
    return [
        (*row[:6], "raided", *row[7:]) if row[0] in raided else row for row in ledger
    ]


def _generate_verdicts(rng: random.Random, ledger: list[tuple]) -> list[tuple]:
    delays = [
        -MICROSECOND,
        0 * MICROSECOND,
        *[timedelta(days) + n * MICROSECOND for days in (1, 7, 30) for n in (0, 1)],
    ]
    rows = []
    for verdict_id in range(300):
        tx_id, ts, *_ = rng.choice([*ledger[::6], (7, None), (8, None)])
        decided_at = (ts or DST_GAP_START) + rng.choice(delays)
        rows.append((verdict_id, tx_id, decided_at, rng.choice([*LABELS, 1, 1]), None))
    return rows


def _generate_refund_notices(rng: random.Random, ledger: list[tuple]) -> list[tuple]:
    rows = []
    for refund_id in range(2**32, 2**32 + 400):
        _, ts, account, _, _, _, merchant, amount, *_ = rng.choice(ledger)
        refunded_at = rng.choice(
            [None, ts, ts, _random_timestamp(rng), _random_timestamp(rng)]
        )
        rows.append(
            (
                refund_id,
                account,
                merchant,
                refunded_at,
                rng.choice([amount] * 9 + [1.0]),
            )
        )
    return rows


def _generate_card_transactions(rng: random.Random) -> list[tuple]:
    return [
        (
            rng.randrange(600),
            rng.choice(
                [
                    rng.choice(INVALID_TIMESTAMPS),
                    *[f"{_random_timestamp(rng):%Y-%m-%d %H:%M:%S}"] * 9,
                ]
            ),
            rng.choice(AMOUNTS),
            rng.choice([*MERCHANTS, "two\nlines", f"M{rng.randrange(20)}"]),
            rng.choice(CHANNELS),
            rng.choice(COUNTRIES),
            *rng.choices(LABELS, k=2),
        )
        for _ in range(700)
    ]


def _generate_csv_lines(
    rng: random.Random, cells: Mapping[str, list[str]], spoil_rate: float
) -> list[str]:
    names = rng.sample(list(cells), len(cells))
    header = rng.choice(
        [
            *[names] * 12,
            [f'" {name}"' for name in names],
            [name.upper() for name in names],
            [names[1], *names[1:]],
            [*names[:-1], '"open'],
            [*names, ""],
        ]
    )
    lines = [",".join(header)]
    for _ in range(rng.randrange(6)):
        fields = [
            rng.choice(INVALID_CSV_FIELDS if rng.random() < spoil_rate else cells[n])
            for n in names
        ]
        lines.append(
            ",".join(rng.choice([*[fields] * 16, [], fields[:-1], [*fields, "extra"]]))
        )
    return lines


def _generate_card_exports(rng: random.Random) -> list[tuple]:
    cells = {
        "tx_id": ["1", "-2", "9223372036854775807"],
        "timestamp": ["2024-03-10 02:30:00", " 2024-02-29 23:59:59 ", ""],
        "amount": ["12.5", "-3", '"4.25"', ""],
        "merchant": ['"a, ""b"""', "é", " M1 ", '""""'],
        "channel": ["pos", "ECOM"],
        "country": ["US", ""],
        "card_present": ["0", "1"],
        "is_fraud": ["0", "1", "-2147483648"],
        "note": ["", '"' + 'long, ""quoted"" ' * 2000 + '"'],
    }
    return [
        (file_id, line_no, line)
        for file_id in range(120)
        for line_no, line in enumerate(_generate_csv_lines(rng, cells, 0.08), start=1)
        if line_no > 1 or file_id % 20
    ]


def _generate_uploads(rng: random.Random) -> list[tuple]:
    cells = {
        "month": ["2025-01", " 2025-12", '"2025-02"'] * 9
        + ["2025-13", "2025-01-31 10:00:00"],
        "marketing_spend": ["100", "20.5"],
        "online_sales": ["-3", "0"],
        "in_store_sales": ["7.25"],
        "note": ["", '"a, ""b"""'],
    }
    contents = [None, "", "\n\r\n"] + [
        rng.choice(["", "\n"])
        + rng.choice(["\n", "\r\n"]).join([*_generate_csv_lines(rng, cells, 0.03), ""])
        for _ in range(150)
    ]
    return [
        (number, number % 7, DST_GAP_START, text)
        for number, text in enumerate(contents)
    ]


def _get_store_region(store: int) -> str | None:
    return {3: "steady", 4: "rising"}.get(
        store, [None, "North", "north", "South"][store % 4]
    )


def _generate_monthly_sales(rng: random.Random) -> list[tuple]:
    def figure() -> float:
        return rng.randrange(100_000, 200_000) / 100

    rows = []
    for store in range(30):
        for index in range({1: 1, 2: 2, 5: 14}.get(store, 26)):
            figures = {
                3: [1234.1, figure(), figure()],
                4: [100.0 + index, figure(), figure()],
                5: [figure(), 0.0, 0.1 * 2**index],
                6: [figure(), *rng.choice([(0.1, 0.2), (0.3, 0.0)])],
                7: [figure(), 0.0, 0.0],
                8: [figure(), rng.choice([-900.0, -500.0, 10.0]), 500.0],
                9: [figure(), figure(), 90_000.0 if index == 7 else figure()],
            }.get(store, [figure(), figure(), figure()])
            if store >= 24 and rng.random() < 0.2:
                figures[rng.randrange(3)] = None
            if store < 20 or rng.random() < 0.8:
                rows.append(
                    (store, f"{2022 + index // 12}-{index % 12 + 1:02}", *figures)
                )
    bad_months = ["2023-14", "03/2023", "2023-1", "2022-05 ", "", "2022-05-01"]
    return rows + [
        (store, month, 1.0, 2.0, 3.0) for store in (19, 40) for month in bad_months
    ]


def _generate_restatements(rng: random.Random) -> list[tuple]:
    kinds = [
        None,
        "upsert ",
        "upſert",
        "UPSERT",
        "Delete",
        "upsert",
        "upsert",
        "delete",
    ]
    return [
        (
            number,
            rng.randrange(17, 33),
            rng.choice(["2022-01", "2023-14", "2025-01"]),
            DST_GAP_START + rng.randrange(3) * MICROSECOND,
            rng.choice(kinds),
            *rng.choices(AMOUNTS, k=3),
        )
        for number in range(150)
    ]


def _generate_order_lines(rng: random.Random) -> list[tuple]:
    odd_numbers = [None, float("nan"), float("inf"), float("-inf")]
    return [
        (
            rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
            rng.choice([*odd_numbers, *AMOUNTS]),
            rng.choice([*odd_numbers, 0.0, 0.05, 0.1]),
            rng.choice([None, "O", "F", "o"]),
            rng.choice([None, "A", "R"]),
        )
        for _ in range(200)
    ]
