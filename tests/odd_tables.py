"""Small test tables of edge-case values. All names and malformed text are synthetic.

Values are sampled from short lists with a fixed seed to produce many ties and duplicates.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import make_feed_line, make_feed_rows, add_row_ids

_random = random.Random(7)
_pick = _random.choice
LARGE_ID = 2**40

_NBSP = "\N{NO-BREAK SPACE}"
_FIRST_NAMES = ["Ann", "ann", "Anna", " Ann", "Mary Ann", "Mary"]
_FIRST_NAMES += ["Zoë", "Zoe\N{COMBINING DIAERESIS}"]
_FIRST_NAMES += [
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}nn",
    "\N{MATHEMATICAL BOLD CAPITAL A}nn",
]
_LAST_NAMES = [
    "Lee",
    " Lee",
    "Le",
    "Ann Lee",
    "van der Berg",
    f"Lee{_NBSP}",
    "O'Ne\til",
]
_ADDRESSES = [
    "",
    "",
    "1 Mill Lane",
    "2 Mill Lane",
    '"Yard\\',
    "3 Quay;\r\nDoor 4",
    "#5\0",
]
_CITIES = ["Oakton", "Oakton", "oakton", ""]
_PRODUCTS = ["Tea", "Tea", "tea", "Rye; sliced", "Jam", "", 'Oil 9"', "Figs", "Salt"]
_CATEGORIES = ["Drinks", "Drinks", "Bakery", "Épices", "drinks", ""]
_DAYS = [
    date(2023, 12, 31) + timedelta(days)
    for days in (0, 1, 2, 7, 8, 28, 31, 61, 92, 366, 460)
]

_CUSTOMERS = [
    (
        customer_id,
        _pick(_FIRST_NAMES),
        _pick(_LAST_NAMES),
        _pick(_ADDRESSES),
        _pick(_CITIES),
        _pick([1, 1, 1, 1, 2, 3, 4, LARGE_ID, 99]),
    )
    for customer_id in [-3, 0, *range(1, 70), LARGE_ID]
]
_PRODUCT_ROWS = [
    (
        product_id,
        _pick(_PRODUCTS),
        _pick(["0", "0.005", "0.5", "0.5", "2.5", "-1.125", "10.4", "123456.7891"]),
        _pick([1, 2, 3, LARGE_ID, 99]),
    )
    for product_id in [-2, *range(1, 13), LARGE_ID]
]
_CUSTOMER_IDS = [row[0] for row in _CUSTOMERS[:40]] + [LARGE_ID] * 20 + [404]
_PRODUCT_IDS = [row[0] for row in _PRODUCT_ROWS] + [1] * 7 + [404]


def _generate_order_values() -> tuple:
    quantity = _pick([1, 1, 1, 1, 2, 3, 0, -1, 10, 11, 5_000])
    return _pick(_CUSTOMER_IDS), _pick(_PRODUCT_IDS), _pick(_DAYS), quantity


def _generate_orders() -> list[tuple]:
    single_order = [(60, 1, _DAYS[0], 1)]
    same_day_orders = [(61, 2, _DAYS[3], 1)] * 3
    values = (
        [_generate_order_values() for _ in range(700)] + single_order + same_day_orders
    )
    return [
        (LARGE_ID * (row_id % 2) + 3 * row_id - 30, *row)
        for row_id, *row in add_row_ids(values)
    ]


def _generate_inbox(orders: list[tuple]) -> list[tuple]:
    messages = []
    start = datetime(2025, 3, 30, 1, 59, 59, 999_999)
    for delivery_id in _random.sample(range(-20, 500), 220):
        received_at = start + timedelta(hours=_pick([0, 1, 22, 190]))
        existing = _pick(orders[-60:])
        order = _pick(
            [
                existing,
                (existing[0], *_generate_order_values()),
                (_pick([1, 2, 4]), *_generate_order_values()),
            ]
        )
        order_with_nulls = [
            None if _random.random() < 0.04 else value for value in order
        ]
        messages += [(delivery_id, received_at, *order_with_nulls)] * _pick(
            [1, 1, 1, 2, 5]
        )
    _random.shuffle(messages)
    return messages


def _generate_feed_line() -> str:
    num_items = _pick([1, 2, 3, 6])

    def make_list_field(*choices: str) -> str:
        length = max(num_items + _pick([0] * 8 + [-1, 1]), 1)
        return ";".join(
            _pick(["", "", " ", _NBSP]) + _pick(choices) for _ in range(length)
        )

    name = (
        _pick(_FIRST_NAMES) + _pick([" ", " ", "  ", _NBSP]) + _pick(_LAST_NAMES[:-1])
    )
    line = make_feed_line(
        name=_pick([name] * 9 + ["", "Cher"]),
        address=_pick(_ADDRESSES[:5]),
        city=_pick(_CITIES),
        country=_pick(["Arden", "Arden", "Brill", "arden", ""]),
        region=_pick(["North", "North", "South", " West ", ""]),
        product_names=make_list_field("Tea", "Tea", "tea", "Jam", "", "Figs", "Kale"),
        categories=make_list_field(*_CATEGORIES),
        descriptions=make_list_field("Hot", "Cold", "", '"Fresh'),
        unit_prices=make_list_field(
            "2.5", "2.50", ".5", "5.", "1.25e1", "-0.00005", "4,50", "inf", "1e15"
        ),
        quantities=make_list_field(
            "1", "2", "+3", "007", "-2", "0", "3.0", "", str(2**63)
        ),
        order_dates=make_list_field(
            "20240229", "20231231", "20240105", "20230229", "2024229", "00000101"
        ),
    )
    truncated = "\t".join(
        line.split("\t")[: _pick([11] * 12 + [1, 3, 4, 5, 7, 8, 9, 10])]
    )
    return truncated + _pick(["", "", "", "\r", "\textra", "\t \t"])


_ORDERS = _generate_orders()
_EDGE_CASE_LINES = [
    "",
    f" \t{_NBSP}\r",
    make_feed_line(name="No Where", country="Limbo", region=""),
    make_feed_line(product_names="Unpriced", unit_prices="n/a"),
    make_feed_line(
        product_names="Tea;Lost", categories="Drinks;Undescribed", unit_prices="1;2"
    ),
]

EDGE_CASE_TABLES = {
    "dim_region": [
        (1, "North"),
        (2, "North"),
        (3, "north"),
        (LARGE_ID, "South"),
        (5, "Unused"),
    ],
    "dim_country": [
        (1, "Arden", 1),
        (2, "Arden", LARGE_ID),
        (3, "", 2),
        (4, "Brill", 99),
        (LARGE_ID, "Corvo", 3),
    ],
    "dim_customer": _CUSTOMERS,
    "dim_category": [
        (1, "Drinks", "Hot; cold"),
        (2, "Drinks", ""),
        (3, "", "?"),
        (LARGE_ID, "Épices", ""),
    ],
    "dim_product": _PRODUCT_ROWS,
    "order_detail": _ORDERS,
    "order_inbox": _generate_inbox(_ORDERS),
    "feed_lines": make_feed_rows(
        [_generate_feed_line() for _ in range(90)],
        [],
        _EDGE_CASE_LINES,
        [_generate_feed_line() for _ in range(40)],
    ),
}
