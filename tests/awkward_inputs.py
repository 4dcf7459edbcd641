"""Input tables covering edge cases. All values, including the corrupted text, are synthetic."""

import json
import math
import random
from datetime import date, timedelta
from itertools import count, cycle

from closebook.functions.dates import weekdays_between
from tests.building import (
    at,
    day,
    make_extract_lines,
    make_index_payload,
    make_price,
    make_price_payload,
    record,
)

NAN, INFINITY = float("nan"), float("inf")

# The last two sort differently by code point than by UTF-16 code unit.
SYMBOLS = [
    "AAA",
    "BBB",
    "C&C",
    "D-RE",
    "EEE\t",
    "FFF\N{NO-BREAK SPACE}",
    "café",
    "\N{FULLWIDTH TILDE}",
    "\U0001f4c8",
]
LANDED_RUNS = [
    "2024-04-01",
    "2024-04-02",
    "2024-04-04",
    "2024-04-06",
    "2024-04-08",
    "2024-04-09",
]

NUMBER_TEXTS = [
    *(
        "12",
        " 12.5 ",
        "+3.",
        ".5",
        "-1.9",
        "1.5e6",
        "1E-2",
        "\t7\n",
        "0",
        0,
        12.75,
        10**25,
    ),
    *(
        "",
        "-",
        "1,204.50",
        "NaN",
        "inf",
        "1d",
        "0x10",
        "1_000",
        "1e400",
        "1 2",
        None,
        True,
        [1],
    ),
    *("9223372036854775808", "-9223372036854775808", "9007199254740993"),
]

UNREADABLE_BODIES = [
    *(
        None,
        "",
        "null",
        "5",
        "[]",
        '[{"data": []}]',
        "<html>busy</html>",
        '{"data": [{"a": 1}',
    ),
    *(
        '{"data": {}}',
        '{"data": ""}',
        '{"data": [1]}',
        '{"data": [{}, null]}',
        '{"data": [[]]}',
    ),
    *(
        '{"data": []} and more',
        '{"data": []}}',
        '{"data": []}, {"data": []}',
        "{'data': []}",
    ),
]
BODIES_WITHOUT_ENTRIES = [
    "{}",
    '{"data": null}',
    '\n {"data": [ ]} \n',
    '{"DATA": [{"a": 1}]}',
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "raw_prices": _generate_raw_prices(rng),
        "price_payloads": _generate_price_payloads(rng),
        "index_payloads": _generate_index_payloads(rng),
        "ingest_ledger": _generate_ledger(rng),
        "stock_extracts": _generate_extracts(rng),
        "run_logs": _generate_logs(rng),
    }


def _generate_raw_prices(rng: random.Random) -> list[dict]:
    days = weekdays_between(date(2023, 2, 20), date(2023, 3, 10))
    days += weekdays_between(date(2023, 9, 1), date(2024, 3, 29))
    rows = []
    for symbol in SYMBOLS:
        close = 100.0
        for trade_date in days:
            close = round(close * math.exp(rng.gauss(0, 0.025)), 1)
            if rng.random() < 0.9:
                rows += _versions(rng, symbol, trade_date, close)
    rows += [make_price("FLAT", trade_date, 50.0, "2024-03-29") for trade_date in days]
    rows += [
        make_price("STEP", d, 7.0 if d.month == 2 and d.year == 2023 else 9.0)
        for d in days
    ]
    rows += [
        make_price("LATE", d, rng.uniform(9, 11), "2024-03-29") for d in days[-90:]
    ]
    rows += [
        make_price("  ", "2024-01-02", 1.0),
        make_price("", "2024-01-03", 2.0),
        make_price(None, "2024-01-02", 1.0),
        make_price("AAA", None, 1.0, "2024-01-02", run_id=None),
        make_price("ONLYSM", "2024-02-05", 3.0, series="SM"),
        make_price("ASLEEP", "2022-01-03", 4.0, "2024-01-01"),
        make_price("ASLEEP", "2024-03-05", 5.0),
        make_price("ZERO", "2024-01-30", -0.0),
        make_price("ZERO", "2024-02-01", 0.01),
        make_price("ZERO", "2024-03-01", 1e6),
        make_price("BBB", "2024-03-29", 77.0, "2024-04-08"),
    ]
    rows_by_key = {
        (r["symbol"], r["trade_date"], r["ingested_at"], r["run_id"]): r for r in rows
    }
    rows = list(rows_by_key.values())
    return rows + rng.choices(rows, k=100)


def _versions(
    rng: random.Random, symbol: str, trade_date: date, close: float
) -> list[dict]:
    """Generate 1-3 versions of a price, with some late arrivals, timestamp ties and bad values."""

    def maybe_corrupt(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.06 else value

    rows = []
    for _ in range(rng.choice([1, 1, 2, 3])):
        run = max(trade_date, date(2024, 1, 1)) + timedelta(
            days=rng.choice([0, 0, 0, 1, 35])
        )
        run = min(run, date(2024, 3, 29))
        volume = int(rng.lognormvariate(8, 1))
        rows.append(
            make_price(
                maybe_corrupt(symbol, f" {symbol.lower()} "),
                trade_date,
                maybe_corrupt(
                    close, close + 1, close * 10, 0.0, -1.0, 2e6, NAN, INFINITY, None
                ),
                run,
                series=maybe_corrupt("EQ", " EQ ", "eq", "BE", "BL", "", None),
                open_px=maybe_corrupt(close, close + 9, NAN, None),
                high_px=maybe_corrupt(
                    close + 1, close - 3, None, NAN if symbol == "BBB" else None
                ),
                low_px=maybe_corrupt(
                    close - 1, close + 3, None, NAN if symbol == "C&C" else None
                ),
                prev_close=maybe_corrupt(close, close / 2, 0.0, NAN, INFINITY, None),
                vwap=maybe_corrupt(close, close - 9, NAN, None),
                volume=maybe_corrupt(volume, 0, -1, None),
                turnover=maybe_corrupt(
                    volume * close, 5000.0, 0.0, NAN, INFINITY, None
                ),
                delivery_volume=maybe_corrupt(volume // 2, volume * 2, None),
                pct_delivery=maybe_corrupt(rng.uniform(10, 90), 140.0, NAN, None),
                ingested_at=maybe_corrupt(
                    at(f"{run}T13:30"), at("2024-02-29T14:00"), at("2024-03-01")
                ),
                run_id=maybe_corrupt(f"run-{rng.randrange(2)}", None),
            )
        )
    return rows


def _generate_price_payloads(rng: random.Random) -> list[dict]:
    ids = count(1)
    numbers = cycle(NUMBER_TEXTS)
    payloads = []
    for run in LANDED_RUNS:
        for symbol in [*SYMBOLS, "AAA", "AAA", "ASLEEP", "NEW", "UNLISTED"]:
            ages = rng.choices([-1, 0, 0, 1, 2, 3, 5, 30, 365, 366], k=rng.randrange(6))
            records = [
                _generate_record(rng, symbol, day(run) - timedelta(age), numbers)
                for age in ages
            ]
            delay = timedelta(minutes=rng.choice([-1, 0, 20, 45, 60, 61, 4000]))
            payload_id = next(ids)
            payloads.append(
                make_price_payload(
                    payload_id,
                    run,
                    symbol,
                    records if rng.random() < 0.9 else None,
                    run_id=f"fetch-{payload_id}",
                    fetched_at=at(f"{run}T13:30") + delay,
                    http_status=rng.choice([200, 200, 200, 429, 503, None]),
                )
            )
    for i, body in enumerate(
        [*UNREADABLE_BODIES, *BODIES_WITHOUT_ENTRIES, '{"data": [{}]}']
    ):
        payloads.append(make_price_payload(next(ids), "2024-04-01", f"ODD{i}", body))
    return payloads


def _generate_record(
    rng: random.Random, symbol: str, trade_date: date, numbers: cycle
) -> dict:
    edge_case_overrides = [
        {"CH_SYMBOL": "", "symbol": symbol},
        {"CH_SYMBOL": f" {symbol.lower()}"},
        {"CH_TIMESTAMP": None, "mTIMESTAMP": f"{trade_date:%d-%b-%Y}"},
        {"CH_SERIES": " EQ ", "remark": {"text": 'say "x"'}},
        {"CH_SERIES": "", "series": "BE", "CH_CLOSING_PRICE": "-"},
        {"series": ""},
        {"vwap": "5", "CH_SERIES": None},
    ]
    invalid_overrides = [
        {"CH_TIMESTAMP": "2024-02-30", "mTIMESTAMP": "01-Apr-2024"},
        {"CH_TIMESTAMP": "2024-4-1"},
        {"CH_SYMBOL": None},
        {"CH_CLOSING_PRICE": "n/a"},
    ]
    return {
        **record(symbol, str(trade_date), f"{rng.uniform(80, 120):.2f}"),
        **dict.fromkeys(("VWAP", "CH_TOT_TRADED_QTY"), next(numbers)),
        **rng.choice([{}] * 7 + edge_case_overrides),
        **rng.choice([{}] * 60 + invalid_overrides),
    }


def _generate_index_payloads(rng: random.Random) -> list[dict]:
    ids = count(1)
    numbers = cycle(NUMBER_TEXTS)
    payloads = []
    times = [
        "28-Mar-2024 15:30:00",
        "29-Mar-2024 23:59:59",
        "29-Mar-2024",
        "31-Feb-2024 10:00:00",
    ]
    for run in ["2024-01-01", "2024-02-05", "2024-03-04", *LANDED_RUNS]:
        for index_name in ("BROAD", "NARROW", "NARROW"):
            members = rng.choices(
                [*SYMBOLS, " aaa", "", None], k=14 if index_name == "BROAD" else 4
            )
            entries = [
                {
                    "priority": rng.choice([0] * 12 + [0.0, 1, "0", False, None]),
                    "symbol": symbol,
                    "lastPrice": next(numbers),
                    "totalTradedVolume": rng.choice(NUMBER_TEXTS),
                    "lastUpdateTime": rng.choice([*times, None, 5]),
                }
                for symbol in members
            ]
            if index_name == "BROAD":
                quote = {"priority": 0, "lastPrice": 50.004, "lastUpdateTime": times[0]}
                fixed_members = (
                    "FLAT",
                    "STEP",
                    "LATE",
                    "ASLEEP",
                    "NEW",
                    "ODD3",
                    "ODD18",
                )
                entries += [{**quote, "symbol": symbol} for symbol in fixed_members]
            metadata = rng.choice(
                [{"last": " 1.5e4"}, {"last": 7}, {"last": "-"}, "closed", []]
            )
            body = json.dumps(
                {"metadata": metadata, "data": entries}, indent=rng.choice([None, 1])
            )
            payloads.append(make_index_payload(next(ids), run, index_name, body))
    payloads.append(make_index_payload(next(ids), "2024-02-05", "NARROW", None))
    for i, body in enumerate([*UNREADABLE_BODIES, *BODIES_WITHOUT_ENTRIES]):
        payloads.append(make_index_payload(next(ids), "2024-04-01", f"ODD {i}", body))
    return payloads


def _generate_ledger(rng: random.Random) -> list[dict]:
    runs = ["2023-12-27", "2024-01-02", "2024-01-06", "2024-03-29", *LANDED_RUNS[:3]]
    statuses = ["done", "done", "done", "failed", "DONE", "done ", None]
    entries = [
        (
            rng.choice(runs),
            rng.choice([*SYMBOLS, " aaa", "", "GONE"]),
            rng.choice(statuses),
        )
        for _ in range(120)
    ]
    entries.append(("2023-12-27", "EARLY", "failed"))
    return [
        {
            "seq": seq,
            "run_date": day(run),
            "symbol": symbol,
            "status": status,
            "lake_path": rng.choice([f"lake/{seq}", None]),
        }
        for seq, (run, symbol, status) in enumerate(entries)
    ]


def _generate_extracts(rng: random.Random) -> list[dict]:
    times = [
        "2023-10-02T13:30",
        "2023-11-01T13:30:00.000001",
        "2023-11-01T20:00",
        "2024-02-15",
    ]
    lines = [("2024-01-10", None), ("2024-01-10", " ")]
    for snapshot_at in [*times, "2024-03-01"]:
        for symbol in rng.choices([*SYMBOLS, " aaa ", None], k=16):
            sector = rng.choice(["Energy"] * 6 + ["ENERGY", "Unclassified", None])
            lines.append(
                (snapshot_at, symbol, sector, rng.choice([None] * 6 + ["", "SHARED"]))
            )
    for link in range(12):
        lines.append((times[0], f"CHAIN{link * 5 % 12}", "Metals", f"LINK{link}"))
        lines.append((times[1], f"CHAIN{link * 5 % 12}", "Metals", f"LINK{link + 1}"))
    return make_extract_lines(*lines)


def _generate_logs(rng: random.Random) -> list[dict]:
    timestamp = at("2024-03-11T22:00")
    lines = [None, "", "worker restarted", '{"ts": "2024-03-11T', "[]"]
    for _ in range(200):
        timestamp += timedelta(seconds=rng.choice([0, 0.25, 100, 300, 300.000001]))
        naive_utc, naive_local = (
            f"{timestamp + timedelta(hours=h):%Y-%m-%dT%H:%M:%S.%f}" for h in (0, 5.5)
        )
        line = {
            "ts": rng.choice(
                [timestamp.isoformat()] * 5
                + [f"{naive_utc}Z", f"{naive_local}+05:30", naive_utc, 5]
            ),
            "level": rng.choice(
                ["WARNING", "WARNING", "ERROR", "ERROR", "INFO", "error"]
            ),
            "logger": rng.choice(["fetch"] * 6 + ["store", None]),
            "run_id": rng.choice([*"abcdefghijklmnop", None]),
            "symbol": rng.choice(["AAA", None]),
            "rows_written": rng.choice([3, -1, 0, "4", 2.5, True, None]),
            "status": rng.choice([None] * 8 + ["success", "partial"]),
        }
        lines.append(json.dumps(line) + rng.choice([""] * 20 + [" ", " junk"]))
    lines += rng.choices(lines, k=40)
    rng.shuffle(lines)
    return [
        {"line_id": line_id, "log_line": line} for line_id, line in enumerate(lines)
    ]
