"""Generate a small synthetic portfolio with a wide range of data quality issues for tests."""

from __future__ import annotations

import random
from datetime import date, timedelta

from atrium.dictionary import SOURCE_TABLES
from atrium.functions.fields import MISSING_TOKENS

MALL_IDS = [-3, 1, 2, 3, 4, 5, 6, 7, 2**40]
STORE_CODES = [*range(-4, 76), 2**53 + 1]
NAMES = [
    "Côté",
    'Chez "Léo"',
    "a,b",
    " padded ",
    "back\\slash\\",
    "a\nb",
    "NA",
    "",
    "#1",
    "\r",
]
SCORES = [-1.0, 0.0, 37.5, 50.0, 50.0, 81.25, 100.0, 101.0]
LABELS = ["Food", "food", "Food ", "Mode", "Éco", ""]
INVALID_DATES = [
    "31/02/2024",
    "01/02/24",
    "2024-02-01",
    " 1/2/2024",
    "1/2/2024\n",
    "1/1/0000",
    "",
    "x",
]
EDGE_CASE_NUMBERS = [
    "12",
    "12.0",
    " 12 ",
    "+12.",
    "1.2e1",
    "120E-1",
    "12.5",
    ".5",
    "-0.0",
    "1e400",
    "1e18",
    "1e19",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808.00",
    "1 200",
    "1,5",
    "12d",
    "0x1F",
    "Infinity",
    " NA",
    ".",
    "-",
    "e5",
    " ",
    "12\n",
]


def generate_portfolio(seed: int) -> dict[str, list[tuple]]:
    """Return random rows for every table, keyed by table name."""
    rng = random.Random(seed)
    mall_by_store = {
        store: 1 if rng.random() < 0.35 else rng.choice(MALL_IDS)
        for store in STORE_CODES
    }
    blocks = [
        _random_block(rng, mall_by_store, store)
        for store in [*STORE_CODES, *rng.choices(STORE_CODES, k=30)]
    ]
    tables = {
        "dim_malls": [
            (mall, "FR", rng.choice([None, *NAMES]), "09:00", "20:00")
            for mall in [*MALL_IDS[1:], 1, 2, 99]
        ],
        "dim_blocks": [
            *blocks,
            (8, 1, "CELL", None, None, None, None, None, None, None, None),
        ],
        "fact_stores": [_random_store_reading(rng, mall_by_store) for _ in range(1500)],
        "fact_malls": [_random_mall_reading(rng) for _ in range(700)],
        "fact_sri_scores": [
            (rng.choice([*STORE_CODES, 999]), rng.choice(SCORES)) for _ in range(110)
        ],
        "store_financials": [_random_financials(rng) for _ in range(130)],
        "cross_visits": [_random_visit_pair(rng, mall_by_store) for _ in range(320)],
        "fact_stores_updates": [
            _random_store_reading(rng, mall_by_store) for _ in range(300)
        ],
        "mix_changes": [_random_change(rng, mall_by_store) for _ in range(170)],
    }
    tables = {name: _add_dirty_rows(rng, rows) for name, rows in tables.items()}
    # In v2, remove mall 7, drop some blocks from mall 1, duplicate one in mall 2, and add mall 50.
    remaining = [row for row in tables["dim_blocks"] if row[0] != 7]
    tables["dim_blocks_v2"] = [
        *(row for row in remaining if row[0] != 1 or rng.random() < 0.9),
        next(row for row in tables["dim_blocks"] if row[0] == 2),
        (50, *blocks[0][1:]),
    ]
    tables["mix_rules"] = [(rule_id, *_random_rule(rng)) for rule_id in range(90)]
    tables["raw_csv_records"] = _generate_raw_records(rng, tables)
    return tables


def _add_dirty_rows(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = [
        tuple(None if rng.random() < 0.06 else value for value in row) for row in rows
    ]
    rows += rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_date(rng: random.Random, n_days: int) -> str:
    if rng.random() < 0.05:
        return rng.choice(INVALID_DATES)
    day = date(2023, 12, 20) + timedelta(rng.randrange(n_days))
    return (
        f"{day:%d/%m/%Y}" if rng.random() < 0.7 else f"{day.day}/{day.month}/{day.year}"
    )


def _random_block(rng: random.Random, mall_by_store: dict, store: int) -> tuple:
    return (
        mall_by_store[store] if rng.random() < 0.95 else rng.choice(MALL_IDS),
        rng.randrange(150),
        "CELL",
        store,
        rng.choice(NAMES),
        rng.randrange(40),
        *rng.choices(LABELS, k=3),
        rng.choice([0.0, -5.0, 25.25, 50.0, 50.0, 100.0, 100.0, 750.0, 1500.0]),
        rng.choice(["SMALL", "MEDIUM", "LARGE"]),
    )


def _random_store_reading(rng: random.Random, mall_by_store: dict) -> tuple:
    store = rng.choice([*STORE_CODES[:70], 999])
    counts = rng.choice([-1, 0, 4, 5, 5, 6, 8, 90]), rng.choice([-1, 0, 20, 40])
    minutes = rng.choices([2.5, 4.0, 10.0], k=4)
    return (
        _random_date(rng, 20),
        mall_by_store.get(store),
        rng.randrange(2),
        store,
        1,
        *counts,
        *minutes,
    )


def _random_mall_reading(rng: random.Random) -> tuple:
    mall = rng.choices([*MALL_IDS, 77], weights=[1, 30, 20, 20, 10, 10, 3, 0, 5, 5])[0]
    entries = 500 if mall == 3 else rng.choice([0, -1, rng.randrange(1000)])
    day = _random_date(rng, 80)
    return (
        day,
        mall,
        entries,
        rng.choice([30.0, 45.5]),
        rng.choice([-1, 0, 7, 20]),
        1.0,
    )


def _random_financials(rng: random.Random) -> tuple:
    return (
        rng.choice([*STORE_CODES, 999]),
        rng.choice(["EUR", "EUR", "EUR", "SEK", "eur"]),
        rng.choice([0.0, -100.0, 1000.0, 1000.0, 2500.5, 80000.0]),
        rng.choice([0.0, 100.0, 250.0, 4000.0]),
    )


def _random_visit_pair(rng: random.Random, mall_by_store: dict) -> tuple:
    store = rng.choice(STORE_CODES)
    same_mall_stores = [
        other for other in STORE_CODES if mall_by_store[other] == mall_by_store[store]
    ]
    paired_store = rng.choice(
        same_mall_stores if rng.random() < 0.8 else [*STORE_CODES, 999]
    )
    return (store, paired_store, rng.choice([-2, 0, 1, 1, 2, 3, 40]))


def _random_change(rng: random.Random, mall_by_store: dict) -> tuple:
    store = rng.choice([*STORE_CODES, 999])
    mall = (
        mall_by_store.get(store) if rng.random() < 0.6 else rng.choice([*MALL_IDS, 99])
    )
    return (
        rng.randrange(6),
        mall,
        rng.choice(["add", "add", "remove", "remove", "ADD"]),
        store,
    )


def _random_rule(rng: random.Random) -> tuple:
    thresholds = {
        "max_gla": [0.0, 1000.0, 3000.0, 9000.0],
        "min_anchors": [1.0, 2.0],
        "min_sri": [37.5, 50.0, 60.0],
        "min_stores": [0.0, 1.0, 1.5, 2.0],
        "max_stores": [-1.0, 1.0, 2.0, 5.0, None],
        "MAX_GLA": [1.0],
    }
    rule_type = rng.choice(list(thresholds))
    label = rng.choice([*LABELS, None])
    return (
        rng.choice([*MALL_IDS, 99, None]),
        rule_type,
        label,
        rng.choice(thresholds[rule_type]),
    )


def _generate_raw_records(rng: random.Random, tables: dict) -> list[tuple]:
    """Generate raw CSV records for each table's files, with valid, wrong, blank or no headers."""
    files = [("notes.csv", "unknown_table", ["a,,a", "1,,x", "2,,3"])]
    for table, columns in SOURCE_TABLES.items():
        header = ",".join(columns)
        headers = {
            "a": header,
            "b c+50%": ",".join(f'"{name.upper()}, ""x"""' for name in columns),
            "wide": header + ",extra,extra",
            "blank": "",
            "headless": None,
        }
        for batch, first_line in headers.items():
            rows = rng.choices(tables[table][:40], k=50 if len(batch) in (1, 7) else 3)
            lines = [
                first_line,
                *(_format_csv_record(rng, row) for row in rows),
                "",
                header,
                '""',
                " ",
            ]
            files.append((f"{batch}/{table}_v1.csv", table, lines))
        files.append((f"bare/{table}_v1.csv", table, [header]))
    records = [
        (name, table, line_number, line.encode("latin-1"))
        for name, table, lines in files
        for line_number, line in enumerate(lines)
        if line is not None
    ]
    rng.shuffle(records)
    return records


def _format_csv_record(rng: random.Random, row: tuple) -> str:
    fields = [
        rng.choice(MISSING_TOKENS) if value is None else str(value) for value in row
    ]
    if rng.random() < 0.4:
        fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_NUMBERS)
    fields = rng.choices([fields, fields[:-1], [*fields, ""]], weights=[18, 1, 1])[0]
    quote_all = rng.random() < 0.3
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or set(field) & set('",\r\n')
            else field
        )
        for field in fields
    )
