"""A small shop, made up for the tests, whose data sits on every boundary that the rules have.

One account holds a third of the lines, some invoices are huge, times fall exactly 7, 31 and 999
days apart or into a daylight-saving gap, and texts and CSV lines are damaged on purpose.
"""

import math
import random
from datetime import datetime, timedelta

from tests.support import make_invoice_line, write_tables
from tillsight.functions.dates import DAY_NAMES, MONTH_NAMES
from tillsight.functions.rules import STRATEGIES
from tillsight.sources.schemas import FEATURES

# 01:30 on this date falls in a DST gap in the test session's time zone.
BASE_TIMESTAMP = datetime(2021, 3, 28, 1, 30)
DAY_OFFSETS = (
    0,
    1,
    3,
    29,
    30,
    31,
    62,
    93,
    124,
    278,
    364,
    365,
    728,
    999,
    1030,
    1060,
    1061,
    1092,
)
TIME_OFFSETS = (
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(hours=22.5),
)

EDGE_CASE_TEXTS = (
    "mug",
    "",
    "NA",
    ' a, "b" ',
    "x\\",
    "one\ntwo",
    "three\r\nfour",
    "é" * 3000,
    "😀",
    "Ａ",
)
COUNTRIES = ("UK",) * 6 + ("uk", "UK ", "\u00cele", "I\u0302le", "", "ALL")
EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, -1.0, 0.0)

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
VALID_FIELDS = (
    ("1", "2", "C3", "c4", '"5"'),
    ("A", "a", '"B,""x"""', "007"),
    ("mug", "back\\", " padded ", '"a,b"', "\ufeffmug", "na"),
    ("1", "2.0", "007", '"3"'),
    (
        "2021-03-28 01:30:00",
        "2024-02-29 23:59:59",
        "2021-04-02 10:00:00",
        "2021-04-20 10:00:00",
    ),
    ("1", "0.001", "12.50"),
    ("1", "2.0", "3", "-4", "5"),
    ("UK", "FR"),
)
EDGE_CASE_FIELDS = (
    *(
        "",
        '""',
        "NA",
        '"N/A"',
        "null",
        "NaN",
        "NULL",
        "0",
        "-1",
        " 1",
        "1 ",
        "+1",
        "1.",
        ".5",
    ),
    *(
        "1.00",
        "1.2345",
        "1e3",
        "٣",
        "9223372036854775808",
        "1000000000000000",
        'a"b',
        '"a"b',
        '"a',
    ),
    *(
        "2023-02-29 00:00:00",
        "2021-01-01 24:00:00",
        "2021-1-1 00:00:00",
        "2021-01-01",
        "a,b",
    ),
)

SCALER = [("recency", 100.0, 200.0), ("frequency", 3.0, 0.0), ("unknown", 1.0, 1.0)]
SCALER += [(feature, 20.0, 50.0) for feature in FEATURES[2:-1]]
CENTROIDS = [
    (7, -0.3, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    (3, -0.3, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    (-1, 3.0, 0.0, -0.2, -0.3, -0.3, 0.0, 0.0),
    (12, 0.0, 0.0, 2.0, 0.2, 0.0, 0.0, 0.0),
    (5, 0.0, 0.0, 60.0, 10.0, 2.0, 1.0, 0.0),
    (9, -900.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    (-2, 900.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
]
PLAYBOOK = [
    (name, n, f"{name} step {n}") for name in (*STRATEGIES[1:-1], "x") for n in (10, 2)
]


def _random_timestamp(rng):
    return (
        BASE_TIMESTAMP
        + timedelta(days=rng.choice(DAY_OFFSETS))
        + rng.choice(TIME_OFFSETS)
    )


def _random_customer_id(rng):
    return 1 if rng.random() < 1 / 3 else rng.choice([None, -5, *range(2, 70)])


def _add_duplicates(rng, records):
    records = records + rng.choices(records, k=len(records) // 8) + records[:1] * 40
    rng.shuffle(records)
    return records


def _generate_invoice_lines(rng):
    lines = []
    for i in range(330):
        invoice_no = rng.choice(("",) * 12 + ("C", "C", "C", "c", " C")) + str(i % 300)
        customer_id = _random_customer_id(rng)
        invoiced_at = _random_timestamp(rng)
        products = rng.sample(
            ["A", "a", "A ", "B", "C", "😀", "Ａ", "P1"], rng.randint(1, 5)
        )
        if i % 80 == 0:
            invoice_no, customer_id = f"W{i}", 1
            products += [f"P{n}" for n in range(i // 8, i // 8 + 160)]
        for product in products:
            delay = timedelta(days=rng.choice((0, 0, 0, 7, 8, 400))) - rng.choice(
                TIME_OFFSETS
            )
            record = list(
                make_invoice_line(
                    invoice_no,
                    customer_id,
                    invoiced_at if rng.random() < 0.9 else _random_timestamp(rng),
                    product,
                    rng.choice((1, 1, 2, 3, 5) * 6 + (0, -1, -2)),
                    rng.choice(("0.001", "1.1", "2.5", "5") * 9 + ("0", "-1")),
                    description=rng.choice(EDGE_CASE_TEXTS),
                    country=rng.choice(COUNTRIES),
                    received=invoiced_at + delay,
                )
            )
            if rng.random() < 0.02:
                record[rng.randrange(8)] = None
            lines.append(tuple(record))
    outlier_timestamp = BASE_TIMESTAMP + timedelta(days=999)
    lines.append(
        make_invoice_line(
            "typo", 99, outlier_timestamp, quantity=10**15, price="987654.321"
        )
    )
    return _add_duplicates(rng, lines)


def _generate_export_lines(rng):
    records = []
    for i in range(900):
        fields = [rng.choice(choices) for choices in VALID_FIELDS]
        if rng.random() < 0.6:
            fields[rng.randrange(8)] = rng.choice(EDGE_CASE_FIELDS)
        text = rng.choice(
            [",".join(fields)] * 30 + ["", " ", HEADER, ",".join(fields[:7])]
        )
        records.append((f"file {i % 3}.csv", i // 3 + 1, text))
    return _add_duplicates(rng, [*records, ("only a header.csv", 1, HEADER)])


def _generate_requests(rng):
    return [
        (
            request_id,
            _random_timestamp(rng),
            rng.choice((0, 30, 31, -4, 10**12) * 3 + (None,)),
            rng.choice((1, 5, 900)),
            rng.choice((5.0, 2.2, 100.0) * 6 + EDGE_CASE_NUMBERS),
            rng.choice((1, 3)),
            rng.choice((2, 5, 80)),
            rng.choice(DAY_NAMES * 3 + ("monday", " Monday", "Mon", "", None)),
            rng.choice(MONTH_NAMES * 2 + ("MAY", "Mai", None)),
        )
        for request_id in range(200)
    ]


def _generate_scores(rng):
    probabilities = (0.0, 0.299, 0.3, 0.5, 0.699, 0.7, 1.0, 1.01, *EDGE_CASE_NUMBERS)
    scores = [
        (
            score_id,
            rng.choice((_random_customer_id(rng),) * 9 + (4040,)),
            _random_timestamp(rng),
            rng.choice(("a", "A", "b")),
            rng.choice(probabilities + (rng.random(),) * 9),
            rng.choice((12.5, 40.0, -3.0) * 5 + EDGE_CASE_NUMBERS),
        )
        for score_id in range(600)
    ]
    return [*scores, (600, 4040, BASE_TIMESTAMP, "never right", 0.9, 1.0)]


def _generate_contacts(rng):
    return [
        (
            contact_id,
            rng.randrange(22),
            _random_customer_id(rng),
            rng.choice((_random_timestamp(rng),) * 9 + (None,)),
        )
        for contact_id in range(400)
    ]


def _generate_campaigns(rng):
    return [
        (
            campaign_id,
            rng.choice([centroid[0] for centroid in CENTROIDS] + [None, 99]),
            rng.choice((100.0, 5000.0) * 3 + EDGE_CASE_NUMBERS),
            rng.choice((29.0, 5.5, 140.0, -33.0) * 2 + EDGE_CASE_NUMBERS),
            rng.choice((None, None, 0, 2, 100, -7)),
        )
        for campaign_id in range(2, 60)
    ]


def write_shop_dataset(folder, **overrides):
    """Write all input tables to ``folder``; keyword arguments override individual tables."""
    rng = random.Random(7)
    tables = {
        "invoice_lines": _generate_invoice_lines(rng),
        "export_lines": _generate_export_lines(rng),
        "scoring_requests": _add_duplicates(rng, _generate_requests(rng)),
        "score_log": _add_duplicates(rng, _generate_scores(rng)),
        "campaign_contacts": _add_duplicates(rng, _generate_contacts(rng)),
        "campaigns": _generate_campaigns(rng),
        "campaign_holdouts": _add_duplicates(rng, _generate_contacts(rng)[:150]),
        "feature_scaler": SCALER,
        "segment_centres": CENTROIDS,
        "playbook_actions": PLAYBOOK,
    }
    return write_tables(folder, **{**tables, **overrides})


def write_empty_shop_dataset(folder):
    """Write a dataset with a segment model, campaigns and a playbook, but empty activity tables."""
    activity_tables = ("invoice_lines", "export_lines", "scoring_requests", "score_log")
    contact_tables = ("campaign_contacts", "campaign_holdouts")
    return write_shop_dataset(
        folder, **dict.fromkeys(activity_tables + contact_tables, [])
    )
