"""Generate small synthetic test tables with many ties, duplicates, nulls and malformed values."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

BIG_ID = 9_000_000_000
INVALID_NUMBER_STRINGS = [
    None,
    "",
    "TBA",
    "12b",
    "1e2",
    "9,41",
    "3.",
    ".5",
    "\t4",
    "5\n",
    "٣",
    "1" * 19,
    "- 1",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "～",
    "\U0001f600",
    'say "hi", \\ then',
    "two\nlines",
]


def generate_edge_case_tables(seed):
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return _generate_store_tables(rng) | {
        name: _with_row_numbers(rng, rows)
        for name, rows in _generate_graph_tables(rng).items()
    }


def generate_skewed_network(
    num_users, num_friendships, seed, ages=("20", "23"), favourites="123"
):
    """Return user and friendship rows where two hub users have a large share of the incoming and outgoing edges."""
    rng = random.Random(seed)
    user_ids = [str(user) for user in range(num_users)]
    weighted_ids = user_ids + rng.sample(user_ids, 2) * (num_users // 3)
    profiles = [
        (
            user,
            "N",
            "",
            "",
            "",
            rng.choice(ages),
            "",
            "",
            "1",
            *rng.choices(favourites, k=2),
        )
        for user in user_ids
    ]
    edges = [rng.choices(weighted_ids, k=2) for _ in range(num_friendships)]
    return {
        "user_rows": _with_row_numbers(rng, profiles),
        "friendship_rows": _with_row_numbers(rng, edges),
    }


def _generate_store_tables(rng):
    customers = [*range(1, 41), BIG_ID]
    products = [*range(1, 71), BIG_ID]
    prices = [
        "0.05",
        "7.00",
        "9.99",
        "9.99",
        "14.99",
        "14.99",
        "-3.10",
        "0.00",
        "12.35",
        "15.00",
        "20.45",
    ]
    days = [
        date(2024, month, day) for month in (1, 2, 4, 5, 6, 7) for day in (1, 14)
    ] + [date(2024, 6, 30)]

    def random_amount():
        return Decimal(rng.choice([0, 1250, -1250, 3750, rng.randrange(9000)])) / 100

    orders, order_lines = [], []
    for order_id in range(BIG_ID, BIG_ID + 80):
        day, customer, net = (
            rng.choice(days),
            rng.choice([*customers[:25], None, 999]),
            random_amount(),
        )
        tax = rng.choice([round(net * Decimal("0.1212"), 2)] * 4 + [random_amount()])
        if rng.random() < 0.9:
            orders.append(
                (
                    order_id,
                    day,
                    customer,
                    net,
                    tax,
                    rng.choice([net + tax] * 4 + [random_amount()]),
                )
            )
        for line_index in range(rng.choice([0, 1, 2, 3, 5, 14])):
            header = (
                (day, customer)
                if rng.random() < 0.9
                else (rng.choice(days), rng.choice([None, 3, 30]))
            )
            quantity = rng.choice([1, 1, 1, 2, 3, 0, -2, 4000])
            order_lines.append(
                (
                    3 * line_index + 1,
                    order_id,
                    rng.choice([*products, 17, 17, 17, 998]),
                    quantity,
                    *header,
                )
            )

    requests = []
    for seq in rng.sample(range(BIG_ID, BIG_ID + 1000), 170):
        product_ids = [
            rng.choice([*products, *[17] * 20])
            for _ in range(rng.choice([1, 1, 2, 3, 6]))
        ]
        quantities = [rng.choice([1, 1, 2, 3, 5]) for _ in product_ids]
        edge_case_baskets = [
            (None, quantities),
            (product_ids, None),
            ([], []),
            (product_ids, quantities + [1]),
            (product_ids + [1], quantities + [rng.choice([None, 0, -1])]),
            (product_ids + [rng.choice([None, 998]), 997], quantities + [1, 1]),
            ([69, 70, 69], [rng.choice([30_000, 2**31 - 1])] * 3),
            ([70], [950_000_000]),
        ]
        basket = (
            rng.choice(edge_case_baskets)
            if rng.random() < 0.2
            else (product_ids, quantities)
        )
        sent_at = datetime(2024, 7, 15) + timedelta(minutes=rng.randrange(-90, 200))
        requests += [
            (seq, sent_at, rng.choice([*customers, None, 999]), *basket)
        ] * rng.choice([1, 1, 1, 3])
    rng.shuffle(requests)

    stock_and_sales = [(0, 0), (-5, 2), (-3, 3), (2, -9), (1, 4)]
    stock_and_sales += [(2, 201), (-1, 30), (3, 30), (9, 30), (20, 5), (25, 7)]
    return {
        "store_customers": [
            (customer, rng.choice([None, 20, 50, 51, 60, 70])) for customer in customers
        ],
        "store_products": [
            (
                product,
                rng.randrange(4),
                "t",
                "a",
                Decimal("9.99" if product in (69, 70) else rng.choice(prices)),
            )
            for product in products
        ],
        "store_inventory": [
            (
                product,
                *(
                    (60, 90)
                    if product == 17
                    else rng.choice(stock_and_sales + [(22, 6)] * 9)
                ),
            )
            for product in [*products[:68], BIG_ID, 996]
        ],
        "store_orders": orders,
        "store_orderlines": order_lines,
        "purchase_requests": requests,
    }


def _generate_graph_tables(rng):
    episodes = [-2, *range(1, 24), 30, BIG_ID]
    topics = [*range(1, 9), BIG_ID]
    users = [*range(1, 19), BIG_ID]

    def random_number_string(choices):
        value = rng.choice(choices)
        variants = [f"{value}"] * 6 + [
            f" {value} ",
            f"{value:+}",
            f"{value:04}",
            f"{value}.9",
        ]
        return rng.choice(INVALID_NUMBER_STRINGS if rng.random() < 0.08 else variants)

    def random_float_string():
        return rng.choice(
            ["0.1", "0.10", "0.2", "-0", "0", " 7.5", "+7.50", "9,41", None]
        )

    def random_text(*extra_choices):
        return rng.choice([*EDGE_CASE_STRINGS, *extra_choices])

    timestamps = [hours * 3600 for hours in (-30, -1, 0, 5, 23, 24, 100, 2400)]
    writers = [None, "", "A", "A,B", "A, B,", "B,A,B,C", "C,,D,a"]
    characters = [f"role {n}" for n in range(25)] + ["Narrator"] * 8
    return {
        "episode_rows": [
            (
                random_number_string([episode]),
                random_text("Opening Night"),
                random_float_string(),
                random_text(),
                random_number_string(timestamps),
                random_number_string(range(1, 5)),
                random_number_string([1, 2, 4, 7, 9]),
                random_number_string([-15, 8, 9, 10, 25]),
                random_text("A"),
                rng.choice(writers),
            )
            for episode in episodes * 2
        ],
        "character_rows": [
            (
                random_number_string([*episodes, 99]),
                random_text(*characters),
                random_text("Semund Musepassen", "B", "C"),
            )
            for _ in range(110)
        ],
        "topic_rows": [
            (
                random_number_string([*topics, 1, 1, 1]),
                random_text(*["Divorce"] * 4),
                random_number_string([*episodes, 99]),
                random_float_string(),
            )
            for _ in range(190)
        ],
        "reference_rows": [
            (
                random_text(*(f"event {n}" for n in range(30))),
                random_number_string([*episodes, 1, 1, 99]),
                random_number_string([*episodes, 99]),
            )
            for _ in range(45)
        ],
        "user_rows": [
            (
                random_number_string([user]),
                rng.choice(["N", "N", "N", "n", "", None]),
                random_text(),
                random_text(),
                random_text(),
                random_number_string([20, 23, 26, 21]),
                random_text(),
                random_text(),
                random_number_string([1]),
                random_number_string([1, 1, 2, 3, 4, 5, 6, 7, 77]),
                random_number_string([1, 1, 2, 3, 88]),
            )
            for user in users + users[:6]
        ],
        "friendship_rows": [
            (
                random_number_string([*users, 55]),
                random_number_string([*users, 3, 3, 3, 55]),
            )
            for _ in range(60)
        ]
        + [("3", "3"), ("4", "4"), ("4", "3"), ("3", "4")],
    }


def _with_row_numbers(rng, rows):
    return [
        (row_no, *row)
        for row_no, row in zip(rng.sample(range(1, 3 * len(rows)), len(rows)), rows)
    ]
