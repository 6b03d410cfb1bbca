"""A small synthetic retail dataset in which nearly every row is an edge case."""

import csv
import io
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import purchase

# Synthetic, deliberately malformed text values.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "  padded\t",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\n",
    "# no comment",
    "café 🎬",
    "007",
    ",",
]
REVIEWS = [
    *EDGE_CASE_TEXTS,
    "good",
    "GOOD  film ",
    "not good",
    "good, the, goodness",
    "a\tgood\x0bone\f",
    "not good",
    "great great LOVED it",
    "bad and boring",
    "ÉTÉ good été",
    "dull " * 3000 + "good",
]
RAW_CUSTOMER_IDS = [
    *("1", "1", "1", "01", " 2\t", "+3", "-4", "0", "5", "6", "7", "99"),
    *(
        None,
        "",
        "guest",
        "1.0",
        "1e0",
        "١",
        "- 4",
        "9223372036854775807",
        "9223372036854775808",
    ),
]
DATE_STRINGS = [
    *(
        "4/8/2025 8:05",
        "04/08/2025 08:05",
        " 3/9/2025 2:30\t",
        "2/29/2024 23:59",
        "1/1/2024 0:00",
    ),
    *(None, "", "2/30/2025 10:15", "13/1/2025 1:00", "4/8/2025 24:00", "4/8/2025 8:60"),
    *(
        "4/8/25 8:05",
        "4/8/2025  8:05",
        "4/8/2025 8:5",
        "2025-04-08 08:05",
        "4/8/2025 8:05:00",
    ),
]
HEADER = "invoice_number,stock_code,detail,quantity,invoice_date_str,unit_price,customer_id,country"
EDGE_CASE_LINES = [
    ",,,,,,,",
    '"","","",+1,"",-.5,-0,""',
    '1,A,"a ""b"", c", 2 ,x,1.0005, 7 , Norland ',
    "1,A,mug,-2147483648,x,-99999.9994,9223372036854775807,Norland",
]
INVALID_LINES = [
    "",
    HEADER,
    "1,A,mug",
    "1,A,mug,1,x,1,1,Norland,extra",
    '1,A,"open,1,x,1,1,Norland',
    '1,A,5" mug,1,x,1,1,Norland',
    "12345678901,A,mug,1,x,1,1,Norland",
    "1,A,mug,2147483648,x,1,1,Norland",
    '1,A,mug,"",x,1,1,Norland',
    "1,A,mug,1,x,99999.9995,1,Norland",
    "1,A,mug,1,x,1e2,1,Norland",
    "1,A,mug,1,x,1,7.0,Norland",
    f"1,A,{'é' * 1001},1,x,1,1,Norland",
]

_CUSTOMERS = [1] * 8 + [None, 2, 3, -4, 0, 5, 8, 9, 10, 11, 2**63 - 1]
_CODES = ["A"] * 6 + [
    "B",
    "B",
    "C",
    "C",
    "a",
    " A",
    "007",
    "7",
    "",
    "é",
    "￮",
    "🎬",
    None,
]
_COUNTRIES = ["Norland"] * 4 + ["norland", "Norland ", "", "NULL", None]
# New York DST transitions: the first date skips 02:00 to 03:00, and the last repeats an hour.
_DAYS = [
    datetime(2024, 3, 10) + timedelta(days) for days in (0, 1, 29, 30, 31, 60, 149, 238)
]
_MINUTES = [0, 30, 61, 90, 150, 1410, 1439]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate the rows of every table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        return choice(_DAYS) + timedelta(
            minutes=choice(_MINUTES), microseconds=choice([0, 0, 0, 1])
        )

    def random_purchase() -> dict:
        return purchase(
            choice(_CUSTOMERS),
            choice([1, 1, 1, 2, 12, 0, -1, -3, None]),
            choice(["0.001", "2.5", "19.999", "150", "0", "-4.25", None]),
            choice([random_timestamp()] * 9 + [None]),
            choice(_CODES),
            choice([str(rng.randrange(30))] * 9 + [None, "", "C1"]),
            choice(_COUNTRIES),
            choice(EDGE_CASE_TEXTS),
        )

    def random_staging_row() -> dict:
        return random_purchase() | {
            "customer_id": choice([*_CUSTOMERS, 7]),
            "invoice_date_str": choice(DATE_STRINGS),
            "load_date": date(2025, 4, choice([9, 10, 12])),
        }

    purchases = [random_purchase() for _ in range(500)] + [
        purchase(6, price=None),
        purchase(12, quantity=-1),
    ]
    staging_rows = [random_staging_row() for _ in range(90)]
    feed_rows = [
        (
            review_id,
            choice(_CUSTOMERS),
            choice(REVIEWS),
            choice([posted_at] * 9 + [None]),
            posted_at + delay,
        )
        for review_id in range(80)
        for posted_at, delay in [
            (random_timestamp(), timedelta(hours=choice([-1, 0, 48, 49, 400])))
        ]
    ]
    amounts = [None, "-5", "9999.5", "10000", "89999.9999", "90000"]
    return {
        "user_purchase": purchases + purchases[:25],
        "landed_purchase": purchases[3:] + purchases[:30] + [purchase(at="2020-01-01")],
        "purchase_staging": staging_rows + staging_rows[:10],
        "purchase_csv_lines": _with_line_ids(
            {
                "raw/user_purchase/clean.csv": [
                    HEADER,
                    *(_to_csv_line(row) for row in staging_rows),
                ],
                "raw/user_purchase/web/a b+é%.csv": [HEADER, *EDGE_CASE_LINES],
                "raw/user_purchase/_header only.csv": ["one,,three"],
                "archive/user_purchase/broken.csv": [
                    HEADER,
                    *EDGE_CASE_LINES,
                    *INVALID_LINES,
                ],
            }
        ),
        "movie_review": [
            (choice(RAW_CUSTOMER_IDS), choice(REVIEWS)) for _ in range(150)
        ]
        + [(None, None)] * 2,
        "review_csv_records": _with_line_ids(
            {
                "raw/movie_review/a.csv": [
                    "cid,review_str",
                    *(
                        _to_csv_record([choice(RAW_CUSTOMER_IDS), choice(REVIEWS)])
                        for _ in range(80)
                    ),
                ],
                "archive/movie_review/b.csv": [
                    "cid,review_str",
                    "",
                    "2",
                    "3,good,more",
                    ",",
                ],
            }
        ),
        "review_feed": feed_rows + feed_rows[:9] + feed_rows[:1] * 70,
        "labelled_review": [
            (
                review_id,
                choice(REVIEWS),
                choice([True, False, None]),
                review_id % 4 == 0,
            )
            for review_id in range(60)
        ],
        "warehouse_metrics": [
            (customer_id, amount and Decimal(amount), 1, 2)
            for customer_id, amount in zip([1, 3, 50, 51, 52, 53], amounts, strict=True)
        ],
        "stop_words": [("the",), ("not",), ("a",), ("it",)],
        "term_weights": [
            (term, Decimal(weight))
            for term, weight in {
                "good": "1.5",
                "dull": "-0.001",
                "not": "-9",
                "été": "2",
            }.items()
        ],
    }


def _with_line_ids(files: dict[str, list[str]]) -> list[tuple]:
    rows = [
        (path, *numbered_line)
        for path, lines in files.items()
        for numbered_line in enumerate(lines, start=1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _to_csv_record(values: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def _to_csv_line(row: dict) -> str:
    record = _to_csv_record([row[name] for name in HEADER.split(",")])
    return record.replace("\r", " ").replace("\n", " ")
