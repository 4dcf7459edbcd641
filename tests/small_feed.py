"""Synthetic feed of three runs spanning a weekend, with two corrections and a late-arriving symbol."""

from tests.building import make_index_payload, make_price, make_price_payload, record

THURSDAY = "2024-04-04"
FRIDAY = "2024-04-05"
SATURDAY = "2024-04-06"
MONDAY = "2024-04-08"
HISTORICAL_PRICES = [make_price("AAA", THURSDAY, 10.0)]
INDEX_PAYLOADS = [
    make_index_payload(n, run, "MAIN", ["AAA", "NEW"])
    for n, run in enumerate([FRIDAY, SATURDAY, MONDAY])
]
PRICE_PAYLOADS = [
    make_price_payload(
        1, FRIDAY, "AAA", [record("AAA", THURSDAY, "8"), record("AAA", FRIDAY, "12")]
    ),
    make_price_payload(2, SATURDAY, "AAA", [record("AAA", FRIDAY, "16")]),
    make_price_payload(3, MONDAY, "AAA", [record("AAA", MONDAY, "24")]),
    make_price_payload(
        4, MONDAY, "NEW", [record("NEW", FRIDAY, "1"), record("NEW", MONDAY, "2")]
    ),
]
