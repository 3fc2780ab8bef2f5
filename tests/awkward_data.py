"""Small input tables covering the edge cases that the schemas allow.

All values are synthetic, including the deliberately corrupted ones. Values are sampled from short
lists so that keys, timestamps and prices tie often.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from math import inf, nan
from random import Random

from forecourt.functions.times import SHORT_MONTH_NAMES
from forecourt.schemas import SALES_MEASURES
from tests.building import HEADER, make_landed_file, page, place

# The last two sort differently by code point and by UTF-16 code unit.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "N/A",
    'a "b", c',
    "a\\",
    "two\nlines",
    "a\r\nb\rc",
    "#1",
    "Ａ",
    "😀",
)
EDGE_CASE_NUMBERS = (
    None,
    "",
    "n.p.",
    "-",
    "NaN",
    "12d",
    "1e999",
    "1 0",
    "0x10",
    "١٨٠",
    ", 90",
    "0",
)
EDGE_CASE_PRICES = (
    "49.9",
    "50",
    "3e2",
    "300.01",
    "1,80.5",
    "+.1805E3",
    "\u00a0180.\t",
    *EDGE_CASE_NUMBERS,
)
EDGE_CASE_DATES = (
    *(None, "", " ", "--", "N/A", "na", "0", "2024-02-30", "2024-1-5", "05/01/2024"),
    *("2024-02-29", "2024-01-05T23:59:59", "2024-01-05 24:00:00", "2024-01-05 10:00"),
    *(
        "\u30002024-03-01\n",
        "2024-10-06 02:30:00",
        "2024-01-05 10:00:00Z",
        "2019-07-01",
    ),
)
FILE_NAMES = (
    *("p-jan-2024.csv", "P_FEB_2024.CSV", " p-jan-2024.csv\t", "summary-dec2024.csv"),
    *("p-feb25.xlsx", "2024/p-mar25.csv", "latest.csv", "p-jan-2023.csv", ""),
)
SUBURBS = ("Ashby", "ASHBY", "Birchip", "Éden", "éden", "Nowhere")
ADDRESSES = tuple(
    f"{number} High St, {suburb}" for suburb in SUBURBS for number in (1, 2, 30, 44)
)
BRANDS = ("Acme", "Bolt", "acme", "Crest")
FUEL_CODES = ("U91", "U91", "U91", "P98", "P98", "LPG", "PDL", "E85")
EDGE_CASE_COORDINATES = (
    (0.0, 0.0),
    (90.0, 5.0),
    (89.995, -170.0),
    (-16.0, 180.0),
    (-16.0, -179.995),
)
INVALID_COORDINATES = (
    (None, None),
    (None, 140.0),
    (-33.0, nan),
    (91.0, 140.0),
    (-33.0, inf),
)


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    months = [
        f"{name.title()} {year}"
        for year in range(2021, 2026)
        for name in SHORT_MONTH_NAMES
    ]
    edge_case_months = [
        "MAR 2024",
        "jan 2025",
        "Jan-24",
        " Jan 2024",
        "Jan 2024\n",
        "June 2024",
        None,
    ]
    area_sales = [
        {
            "area_id": rng.choice([1, 1, 1, 2, -3]),
            "published_on": date(2023, 12, 30) + timedelta(days=rng.randrange(4)),
            **_generate_sales_row(
                rng, _sample_with_edge_cases(rng, months, edge_case_months)
            ),
        }
        for _ in range(400)
    ]
    return {
        "price_reports": _add_duplicates(
            rng, [_generate_report(rng) for _ in range(1500)]
        ),
        "price_updates": _add_duplicates(
            rng, [_generate_update(rng, update_id) for update_id in range(1500)]
        ),
        "area_sales": _add_duplicates(rng, area_sales),
        "product_sales": [
            _generate_sales_row(rng, label) for label in (*months[30:49], "Note: x", "")
        ],
        "gazetteer": [
            place(name, *_generate_coordinates(rng))
            for name in (*ADDRESSES[3:], *SUBURBS[:4], "", "😀")
        ],
        "address_coords": [
            {"address": _sample_with_edge_cases(rng, ADDRESSES, EDGE_CASE_TEXTS)}
            | place("", *_generate_coordinates(rng))
            for _ in range(30)
        ],
        "catalog_pages": [
            page(1, "a/p-jan2024.csv", "p-feb2024.csv", "p-mar2024.csv"),
            page(2),
        ],
        "landed_files": [
            make_landed_file(
                "p-jan2024.csv",
                f"{HEADER}\nA, ,Ashby,1,B,,,99\nA,{ADDRESSES[0][:6]},,,,x,,99",
            ),
            make_landed_file("p-feb2024.csv", b""),
        ],
    }


def _sample_with_edge_cases(
    rng: Random,
    typical_values: Sequence,
    edge_cases: Sequence,
    edge_case_rate: float = 0.15,
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_station(rng: Random) -> dict:
    address = _sample_with_edge_cases(
        rng, ADDRESSES + ADDRESSES[5:6] * 12, EDGE_CASE_TEXTS
    )
    name = f"Stop {ADDRESSES.index(address) // 2}" if address in ADDRESSES else "STOP 1"
    return {
        "servicestationname": _sample_with_edge_cases(
            rng, [name], EDGE_CASE_TEXTS, 0.02
        ),
        "address": address,
        "suburb": _sample_with_edge_cases(rng, SUBURBS, EDGE_CASE_TEXTS),
        "brand": _sample_with_edge_cases(
            rng, BRANDS, (*EDGE_CASE_TEXTS, " Acme\u2003")
        ),
        "fuelcode": _sample_with_edge_cases(
            rng, FUEL_CODES, (None, "", "u91", "U91 ", *"abcdefg")
        ),
    }


def _generate_report(rng: Random) -> dict:
    if rng.random() < 0.02:
        return {"source_file": rng.choice(FILE_NAMES)}
    start = rng.choice(
        [datetime(2024, 1, 20), datetime(2024, 1, 20), datetime(2025, 1, 25)]
    )
    event_time = start + timedelta(hours=12 * rng.randrange(70))
    return _generate_station(rng) | {
        "postcode": _sample_with_edge_cases(
            rng, ["5321", "5322"], ("5321.0", " 0", "-1", "1" * 10, "", None)
        ),
        "priceupdateddate": _sample_with_edge_cases(
            rng, [str(event_time)], EDGE_CASE_DATES, 0.25
        ),
        "price": _sample_with_edge_cases(
            rng, ["170.5", "175.25", "180", "181.75"], EDGE_CASE_PRICES
        ),
        "source_file": rng.choice(FILE_NAMES),
    }


def _generate_update(rng: Random, update_id: int) -> dict:
    # Daylight saving time in Sydney ends on 6 April 2025 and starts on 5 October.
    days = [
        (2025, 2, 28),
        (2025, 3, 1),
        (2025, 3, 8),
        (2025, 3, 15),
        (2025, 4, 6),
        (2025, 10, 5),
    ]
    event_time = datetime(*rng.choice(days)) + timedelta(minutes=30 * rng.randrange(9))
    event_time += timedelta(microseconds=_sample_with_edge_cases(rng, [0], [-1, 1]))
    delay_seconds = _sample_with_edge_cases(
        rng, [0, 5], [-7200, 86_400, 86_400.000001, 2_000_000]
    )
    return _generate_station(rng) | {
        "update_id": update_id - 100,
        "published_at": event_time + timedelta(seconds=delay_seconds),
        "postcode": _sample_with_edge_cases(rng, [5321], [None]),
        "priceupdateddate": _sample_with_edge_cases(rng, [event_time], [None], 0.03),
        "price": _sample_with_edge_cases(
            rng, [160.1, 170.1, 175.1, 185.1], [None, nan, inf, 49.9, 50.0, 300.0]
        ),
    }


def _generate_coordinates(rng: Random) -> tuple:
    grid_point = (
        -33.01 + 0.0117 * rng.randrange(6),
        140.0000005 + 0.0171 * rng.randrange(5),
    )
    return _sample_with_edge_cases(
        rng, [grid_point], EDGE_CASE_COORDINATES + INVALID_COORDINATES, 0.35
    )


def _generate_sales_row(rng: Random, month: str | None) -> dict:
    valid_numbers = ("1.5", "3", "6.0", " 1,001.25\u00a0", "-2")
    measures = {
        name: _sample_with_edge_cases(rng, valid_numbers, EDGE_CASE_NUMBERS)
        for name in SALES_MEASURES
    }
    return measures | {"sales_month": month, "diesel_premium": "n.p."}
