"""Small input tables covering source data quality edge cases.

All data is synthetic, and the malformed values are intentional. Keys and IDs come from narrow
ranges, so ties and conflicts are common, and a third of the rows are duplicates of a single row.
"""

import random
from datetime import timedelta
from pathlib import Path

from tests.support.rows import (
    BASE_TIMESTAMP,
    make_csv_text,
    make_exports,
    make_sale,
    write_tables,
)
from tillhouse.schema import SALE_COLUMNS, TEXT_COLUMNS

# The last two values sort in opposite order by code point and by UTF-16 code unit.
_TEXTS = [
    "x",
    "X",
    "x ",
    " ",
    'a "b", c',
    "two\nlines",
    "\\",
    "é",
    "e\u0301",
    "\ufffd",
    "🐟",
]
_INTEGERS = [
    " 2 ",
    "+003",
    "-1",
    "0",
    "1.0",
    "1e1",
    "0x10",
    "n/a",
    "\t2",
    "٣",
    "2147483648",
]
_NUMBERS = [
    "5.",
    ".5",
    "1e3",
    "2E-1",
    "-7.25",
    "0",
    "1.0000005",
    "1e12",
    "NaN",
    "1,5",
    "1.5d",
]
_DATES = [
    " 05/04/2021 ",
    "1/1/1900",
    "1/1/0001",
    "2/30/2022",
    "1/1/0000",
    "2021-05-04",
    "5/4/21",
]
_LABELS = {
    "country": ["Arvia", "Borsk", "Unknown", "*"],
    "city": ["Eastby", "Westby"],
    "category": ["Food", "Toys", "N/A"],
    "pet_type": ["cat", "dog"],
    "store_name": ["Paws", "Fins"],
    "supplier_name": ["Acme", "ACME ", "Acne", "Acnes", "Amce", "Zed"],
}


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all input tables and return the directory path."""
    rng = random.Random(seed)
    duplicate_row = make_sale(
        id=7, sale_customer_id=3, sale_product_id=3, store_name="Paws"
    )
    long_text_row = make_sale(
        id=-5, sale_product_id=99, product_description="long, " * 8_000
    )
    all_null_row = dict.fromkeys(SALE_COLUMNS)
    shared_rows = (
        [duplicate_row] * 150
        + [long_text_row, all_null_row]
        + _random_rows(rng, 10, keys=12)
    )
    rows_a = [
        _to_source_format("a", row)
        for row in shared_rows + _random_rows(rng, 300, keys=12)
    ]
    rows_b = [
        _to_source_format("b", row)
        for row in shared_rows + _random_rows(rng, 300, keys=12)
    ]
    feed = _random_feed(rng, -3, keys=16)
    files = _files(rng)
    next_feed = _random_feed(rng, 130, keys=20)
    return write_tables(output_dir, rows_a, rows_b, feed, files, next_feed, pieces=2)


def _random_rows(rng: random.Random, count: int, keys: int) -> list[dict]:
    ids = [None, -(2**63), 2**63 - 1, *range(60)]
    return [
        {
            "id": rng.choice(ids),
            **{
                column: _random_field_value(rng, column, keys)
                for column in TEXT_COLUMNS
            },
        }
        for _ in range(count)
    ]


def _random_field_value(rng: random.Random, column: str, keys: int) -> str | None:
    if column.endswith(("_id", "_age", "_quantity", "_reviews")):
        typical_value = str(rng.randint(1, keys))
        edge_cases = _INTEGERS
    elif column.endswith(("_price", "_rating")):
        typical_value = rng.choice(["5.00", "5.01", "2.345", "10", "19.99"])
        edge_cases = _NUMBERS
    elif column.endswith("_date"):
        month = rng.choice([1, 2, 12])
        day = rng.choice([1, keys])
        year = rng.randint(21, 23)
        typical_value = f"{month}/{day}/20{year}"
        edge_cases = _DATES
    elif column.endswith("_email"):
        typical_value = f"n{rng.randrange(20_000)}@mail.example"
        edge_cases = ["none", " N1@MAIL.example"]
    else:
        labels = next(
            (values for suffix, values in _LABELS.items() if column.endswith(suffix)),
            ["p", "q"],
        )
        typical_value = rng.choice(labels)
        edge_cases = [*_TEXTS, f"new {keys}"]
    return rng.choices(
        [typical_value, rng.choice(edge_cases), None], weights=[8, 1, 1]
    )[0]


def _to_source_format(source: str, row: dict) -> dict:
    if source == "a":
        return row
    return {
        column: value or (0 if column == "id" else "") for column, value in row.items()
    }


def _random_feed(rng: random.Random, first_id: int, keys: int) -> list[dict]:
    messages = []
    for message_id, row in enumerate(_random_rows(rng, 150, keys), first_id):
        source = rng.choice("ab")
        sent_at = BASE_TIMESTAMP + timedelta(days=-14, minutes=30 * rng.randrange(200))
        envelope = {"message_id": message_id, "sent_at": sent_at, "source": source}
        messages.append(envelope | _to_source_format(source, row))
    deliveries = messages + rng.choices(messages, k=20) + [messages[0]] * 80
    rng.shuffle(deliveries)
    return deliveries


def _files(rng: random.Random) -> list[dict]:
    def make_random_csv(**csv_options) -> str:
        return make_csv_text(_random_rows(rng, 15, keys=6), **csv_options)

    duplicate_csv = make_random_csv()
    contents = [
        duplicate_csv,
        duplicate_csv,
        "\ufeff" + make_random_csv(line_end="\r\n") + "\r\n",
        make_random_csv(header=("id", *reversed(TEXT_COLUMNS))),
        make_random_csv(header=sorted(SALE_COLUMNS)),
        make_random_csv().replace("sale_date", "Sale_Date"),
        make_random_csv()[:-40],
        make_random_csv() + "1,short\n",
        make_csv_text([make_sale(), make_sale(id="1.5"), make_sale(id=2**63)]),
        make_csv_text([]),
        "",
        None,
    ]
    return make_exports(
        *((source, content) for source in "ab" for content in contents),
        ("A", duplicate_csv),
    )
