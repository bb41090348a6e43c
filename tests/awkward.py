"""Small synthetic test tables with deliberately invalid and edge-case data.

Values have low cardinality, so ties, duplicates, zero sums and orphaned keys are common.
"""

from __future__ import annotations

import csv
import io
import itertools
import json
import random
from datetime import date, timedelta

from starmart import model
from tests.rows import make_calendar_row, entry, make_fact_row, line, note

INVALID_DATES = [
    "2/30/2016",
    "2/29/2019",
    "13/1/2016",
    "1/1/16",
    "2016-01-08",
    " 1/8/2016",
]
INVALID_DATES += [
    "1/8/2016\n",
    "1/8/0000",
    "001/8/2016",
    "١/8/2016",
    "0/0/2016",
    "1/8/2016 0:00",
]
INVALID_NUMBERS = [
    "$4",
    "20%",
    "NaN",
    "1e3",
    "+1",
    ".5",
    "5.",
    "1,000",
    " 1",
    "1\n",
    "٣",
    "-",
    "--1",
]
EDGE_CASE_NUMBERS = ["-1.00005", "1.00005", "-0", "-0.5", "007", "0.00004" + "9" * 37]
OVERFLOW_VALUES = {
    "sales": "99999999.99995",
    "quantity": "32768",
    "discount": "10",
    "profit": "-100000000",
}

_LARGE_KEY_OFFSET = 2**40
_SALES = ["0", "10", "-10", "0.0001", "99999999.9999"]
_DAYS = [
    date(year, 12, 20) + timedelta(weeks=n)
    for year in (2014, 2015, 2016)
    for n in range(9)
]
_CUSTOMERS = [
    (_LARGE_KEY_OFFSET + n, f"C-{n}", f"Name {n % 3}", ("Consumer", "NA")[n % 2])
    for n in range(8)
]
_PRODUCTS = [
    (
        n * 40 - 70,
        f"P-{n // 2}",
        name,
        ("Furniture", "furniture ")[n % 2],
        "AB"[n % 3 == 0],
    )
    for n, name in enumerate(
        ["Desk", "desk", "desk", "Café", "Café", "\U0001f600", "～", "Desk"]
    )
]
_LOCATIONS = [
    (1, "01234", "Elmby", "Norland", "East", "United States"),
    (2, "01234", "Oakby", "Norland", "East", "United States"),
    (3, "1234", "Elmby", "Sudland", "West", "United States"),
    (9, "99", "Freeport", "Isles", "Overseas", "Elsewhere"),
]
_URLS = ["https://A.example:80/x", "a.example?q", "HTTP://É.example#f"]
_URLS += ["://x", "git+ssh://b.example"]


def _generate_fact_rows(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(260):
        order_date = rng.choice(_DAYS)
        ship_date = order_date + timedelta(rng.choice([-7, 0, 0, 3, 7, 14, 400]))
        geography_key = rng.choice([1, 1, 2, 3, 9, 77])
        rows.append(
            make_fact_row(
                _LARGE_KEY_OFFSET + 3 * index,
                source_row_id=index - 5,
                order_id=rng.choice(
                    ["hot", "Hot", "hot ", *(f"O-{n}" for n in range(50))]
                ),
                order_date_key=int(f"{order_date:%Y%m%d}"),
                ship_date_key=int(f"{ship_date:%Y%m%d}"),
                customer_key=rng.choice([77, *(row[0] for row in _CUSTOMERS[:6])]),
                product_key=rng.choice([77, *(row[0] for row in _PRODUCTS[:7])]),
                geography_key=geography_key,
                ship_mode_key=rng.choice([1, 1, 5, 77]),
                sales="0" if geography_key == 9 else rng.choice(_SALES),
                quantity=rng.choice([1, 2, -1, 32767, -32768]),
                discount=rng.choice(["0", "0.8", "0.8001", "-0.1", "0.0005"]),
                profit=rng.choice(["0", "5", "-5", "-0.0001"]),
                days_to_ship=(ship_date - order_date).days,
            )
        )
    return rows


def _generate_order_line(rng: random.Random, row_id: int, dirty: bool) -> dict:
    day = rng.choice([*_DAYS, date(2018, 12, 31), date(2020, 2, 29), date(1500, 3, 1)])
    ship_date = day + timedelta(rng.choice([-7, 0, 7]))
    product = rng.choice(_PRODUCTS)
    location = rng.choice(_LOCATIONS)
    record = line(
        row_id,
        order_id=f"O-{rng.randrange(60)}",
        order_date=rng.choice([f"{day.month}/{day.day}/{day.year}", f"{day:%m/%d/%Y}"]),
        ship_date=f"{ship_date:%m/%d/%Y}",
        ship_mode=rng.choice(["First Class"] * 6 + ["first class", " "]),
        customer_id=rng.choice([f"C-{rng.randrange(10)}", "C-1", "C-1 "]),
        customer_name=f"Name {rng.randrange(2)}",
        product_id=rng.choice([product[1]] * 5 + ["P-new"]),
        product_name=rng.choice([product[2]] * 5 + ['Lamp, 24" wide\n\\']),
        sub_category=rng.choice("ABC"),
        postal_code=location[1],
        city=rng.choice([location[2]] * 5 + ["NA"]),
        region=rng.choice(["East", "West"]),
        **{name: rng.choice(EDGE_CASE_NUMBERS) for name in OVERFLOW_VALUES},
    )
    while dirty and rng.random() < 0.4:
        name, value = rng.choice(
            [
                (rng.choice(model.ORDER_COLUMNS), None),
                (rng.choice(model.ORDER_COLUMNS[1:]), ""),
                (
                    rng.choice(["order_date", "ship_date"]),
                    rng.choice([*INVALID_DATES, "1/1/9999"]),
                ),
                (rng.choice(list(OVERFLOW_VALUES)), rng.choice(INVALID_NUMBERS)),
                rng.choice(list(OVERFLOW_VALUES.items())),
            ]
        )
        record[name] = value
    return record


def _generate_order_feed(rng: random.Random) -> list[dict]:
    """Generate out-of-order batches: dirty, clean, clean with duplicates, and fully invalid."""
    lines = []
    for month, dirty, has_duplicates in [
        (7, 1, 1),
        (2, 0, 0),
        (1, 1, 1),
        (5, 0, 1),
        (4, 0, 0),
    ]:
        sampler = rng.choices if has_duplicates else rng.sample
        for row_id in sampler(range(200, 320), k=90):
            lines.append(
                _generate_order_line(rng, row_id, dirty)
                | {"batch_date": date(2020, month, 1)}
            )
    lines += [lines[0], line(None, batch_date=date(2020, 3, 1))]
    return [
        row | {"line_no": (index - 100) * _LARGE_KEY_OFFSET}
        for index, row in enumerate(lines)
    ]


def _generate_order_csv(rng: random.Random) -> bytes:
    headers = dict(model.ORDER_HEADERS, remark="Remark")
    columns = [name for name in headers if name != "country" or rng.random() < 0.6]
    rng.shuffle(columns)
    buffer = io.StringIO()
    dialect = {
        "lineterminator": rng.choice(["\n", "\r\n"]),
        "quoting": rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    }
    writer = csv.writer(buffer, **dialect)
    writer.writerow(headers[name] for name in columns)
    for _ in range(rng.choice([0, 25, 25])):
        record = _generate_order_line(
            rng, rng.choice([*range(-2, 40), "1.0", "+3", 2**63]), dirty=True
        )
        writer.writerow(
            [record.get(name) for name in columns][: rng.choice([0, 5, *[99] * 12])]
        )
    return buffer.getvalue().encode("latin-1", "replace")


def _generate_product_document(rng: random.Random) -> dict:
    def add_noise(text: str) -> str | None:
        dirty_variants = [f"\u00a0\x1f{text}\n\u3000", f"{text}\u200b", "\t\x85", None]
        return rng.choice([text] * 6 + dirty_variants)

    types = [*model.RECOMMENDATION_TYPES, "Other"]
    recommendations = [
        (
            entry(
                add_noise(f"Note {rng.randrange(99)}"),
                add_noise(rng.choice(types)),
                add_noise(rng.choice(_URLS)),
            )
            if rng.random() < 0.9
            else None
        )
        for _ in range(rng.randrange(5))
    ]
    return {
        "product_key": rng.choice([None, None, *(row[0] for row in _PRODUCTS[:3])]),
        "product_name": rng.choice(
            [None, "Desk", "desk", " Desk", "Café", 'Lamp, 24" wide\n\\']
        ),
        "recommendations": recommendations if rng.random() < 0.9 else None,
    }


def _generate_product_documents(rng: random.Random) -> list[dict]:
    run_dates = [date(2020, month, 1) for month in (3, 1, 2, 4)]
    return [
        *(
            _generate_product_document(rng) | {"run_date": day}
            for day in run_dates
            for _ in range(20)
        ),
        note(0, entry(), product_name="Desk", run_date=date(2020, 2, 1)),
        note(77, entry(text=" "), run_date=date(2020, 3, 1)),
        note(None, run_date=date(2020, 5, 1)),
    ]


def _generate_document_files(rng: random.Random) -> list[str]:
    payloads = [
        json.dumps(
            [_generate_product_document(rng) for _ in range(9)], indent=n or None
        )
        for n in range(4)
    ]
    return [*payloads, payloads[0], payloads[1][:-9], "[]", "[{}]", "<html>", ""]


def tables(seed: int = 1) -> dict[model.Table, list]:
    rng = random.Random(seed)
    key_combos = list(
        itertools.product((-70, -30, 77), (*model.RECOMMENDATION_TYPES, "x"), _URLS)
    )
    return {
        model.DIM_DATE: [make_calendar_row(day) for day in _DAYS if day.day != 10],
        model.DIM_CUSTOMER: _CUSTOMERS,
        model.DIM_PRODUCT: _PRODUCTS,
        model.DIM_GEOGRAPHY: _LOCATIONS,
        model.DIM_SHIP_MODE: [(1, "First Class"), (5, "Drone"), (6, "Never used")],
        model.FACT_ORDER_LINES: _generate_fact_rows(rng),
        model.DIM_RECOMMENDATIONS: [
            (
                _LARGE_KEY_OFFSET - n,
                product_key,
                date(2019 + n % 3, 1, 1),
                f"Stored {n}",
                kind,
                url,
            )
            for n, (product_key, kind, url) in enumerate(rng.sample(key_combos, 22))
        ],
        model.ORDER_FEED: _generate_order_feed(rng),
        model.PRODUCT_NOTES: _generate_product_documents(rng),
        model.ORDER_FILES: [(10 - 3 * n, _generate_order_csv(rng)) for n in range(8)]
        + [(99, b"")],
        model.NOTE_FILES: [
            (10 - 3 * n, text) for n, text in enumerate(_generate_document_files(rng))
        ],
    }
