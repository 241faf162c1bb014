"""Generate a small extract with a high rate of edge cases.

Values are drawn from short lists, so ties, duplicate keys and nulls are frequent. The data is
skewed: one account and one ticker hold over a third of the rows. All text, including the malformed
values, is synthetic.
"""

import json
import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from tests import rows
from tickledger.functions.utc import EPOCH, to_micros

WATCHLIST_TICKERS = ["AAA", "BBB", "CCC", "FLAT", "NEVER"]

_EDGE_CASE_TICKERS = [
    None,
    "",
    " AAA",
    "aaa",
    "ÅÄÖ",
    "A/B=C:D",
    "ELEVENCHARS",
    "UNQUOTED",
]
_EDGE_CASE_ACCOUNT_IDS = [None, -5, 0, 2**40, 999]
_EDGE_CASE_DECIMALS = [
    *(None, "", "abc", "NaN", "12,5", "$12.5", "9" * 24),
    *(" 7.5 ", "1.5e1", "10.00005", "-3.25", "0", "+.5", "5."),
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-02-30T10:00:00Z",
    "2025-03-04T25:00:00Z",
    "2025-03-04",
]
_EDGE_CASE_EMAILS = [
    None,
    "",
    "  ",
    " USER3@example.test ",
    "ü@example.test",
    "x" * 151,
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"plain text",
    b'{"a": ',
    b"[1]",
    b"null",
    b"{} {}",
    b'{"a":"\xff"}',
]
_WRONG_TYPES = [None, True, 7, 2.5, "12", [1, 2], {"nested": 1}]
_EDGE_CASE_HEADERS = [
    [],
    [None],
    [b""],
    [b"\xff"],
    [b"d"],
    [b"r"],
    [b"\xff", b"u"],
    [b"c", None],
]
_EDGE_CASE_NUMBERS = [None, float("nan"), float("inf"), 1e300, 5.03125, -2.5]


class _FeedGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def mostly(
        self, default: object, alternatives: Sequence, probability: float = 0.1
    ) -> object:
        return (
            self.random.choice(alternatives)
            if self.random.random() < probability
            else default
        )

    def instant(self) -> datetime:
        minutes = self.random.choice([0, 30, 30.5, 61, 90, 539.99, 540])
        return rows.at(days=self.random.randrange(-15, 25), minutes=minutes)

    def epoch(self) -> int | None:
        return self.mostly(to_micros(self.instant() - EPOCH), [None, -1], 0.05)

    def account_id(self) -> int | None:
        return self.mostly(self.mostly(1, range(2, 25), 0.55), _EDGE_CASE_ACCOUNT_IDS)

    def ticker(self) -> str | None:
        return self.mostly(
            self.mostly("AAA", WATCHLIST_TICKERS[1:4], 0.55), _EDGE_CASE_TICKERS
        )

    def decimal(self, around: float = 10) -> str | None:
        return self.mostly(
            f"{around + self.random.randrange(8) / 80:.4f}", _EDGE_CASE_DECIMALS
        )

    def trade(self) -> dict:
        return rows.trade(
            self.mostly(self.random.randrange(900), [None, 2**50]),
            account_id=self.account_id(),
            ticker=self.ticker(),
            trade_type=self.mostly(
                self.random.choice(["BUY", "SELL"]), [None, "buy", "SHORT"]
            ),
            quantity=self.mostly(self.random.randrange(1, 50), [None, 0, -3, 2**33]),
            price=self.decimal(),
            traded_at=self.epoch(),
        )

    def position(self) -> dict:
        return rows.position(
            self.mostly(self.random.randrange(150), [None]),
            account_id=self.account_id(),
            ticker=self.ticker(),
            shares_held=self.mostly(self.decimal(), ["0"]),
            avg_buy_price=self.decimal(),
            last_updated=self.epoch(),
        )

    def account(self) -> dict:
        return rows.account(
            self.mostly(
                self.mostly(1, range(2, 22), 0.65), _EDGE_CASE_ACCOUNT_IDS[:-1]
            ),
            owner_name=self.mostly(
                "Ada", [None, 'Zoë "Z"\nLi', "😀" * 100, "n" * 101], 0.3
            ),
            email=self.mostly(
                f"user{self.random.randrange(150)}@example.test", _EDGE_CASE_EMAILS, 0.5
            ),
            balance=self.mostly("100.005", _EDGE_CASE_DECIMALS, 0.3),
            created_at=self.epoch(),
        )

    def snapshot(self) -> dict:
        ticker, timestamp = self.ticker(), self.instant()
        timestamp_variants = [
            timestamp.strftime("%Y-%m-%d %H:%M:%S"),
            timestamp.strftime(" %Y-%m-%dT%H:%M:%S.%f789Z "),
            timestamp.astimezone(timezone(timedelta(hours=5.5))).isoformat(),
        ]
        return rows.snapshot(
            "10" if ticker == "FLAT" else self.decimal(around=8 + timestamp.day % 5),
            ticker=None if ticker == "UNQUOTED" else ticker,
            open_price=self.decimal(),
            high_price=self.decimal(),
            low_price=self.decimal(),
            volume=self.mostly(self.random.randrange(1, 4), [None, 0, 2**35], 0.2),
            fetched_at=self.mostly(
                self.mostly(timestamp.isoformat(), timestamp_variants, 0.3),
                _EDGE_CASE_TIMESTAMPS,
            ),
        )

    def bronze(self, row_factory: Callable[[], dict], count: int) -> list[dict]:
        rows_by_ingestion_key = {}
        for _ in range(count):
            metadata = {
                "_ingested_at": self.instant(),
                "_kafka_partition": self.random.randrange(2),
                "_kafka_offset": self.mostly(
                    self.random.randrange(count // 2), [2**40], 0.02
                ),
            }
            operation = self.mostly(
                self.random.choice("cu"), ["r", "d", "", None], 0.25
            )
            rows_by_ingestion_key[tuple(metadata.values())] = (
                row_factory() | metadata | {"_cdc_op": operation}
            )
        distinct_rows = list(rows_by_ingestion_key.values())
        table = distinct_rows + self.random.choices(distinct_rows[:10], k=count // 5)
        self.random.shuffle(table)
        return table

    def mangled(self, fields: dict) -> dict:
        name = self.random.choice(list(fields))
        other_fields = {key: value for key, value in fields.items() if key != name}
        variants = [
            other_fields,
            other_fields | {name.upper(): fields[name]},
            fields | {name: self.random.choice(_WRONG_TYPES)},
            fields | {"__op": self.random.choice(["u", "", 7, None])},
            fields | {"__deleted": self.random.choice([True, "true", "TRUE", False])},
        ]
        return self.mostly(fields, variants, 0.3)

    def logged(self, topic: str, fields: dict, offset: int) -> dict:
        return rows.message(
            topic,
            self.mostly(json.dumps(self.mangled(fields)).encode(), _MALFORMED_PAYLOADS),
            *self.mostly([b"c"], _EDGE_CASE_HEADERS, 0.4),
            kafka_partition=self.random.randrange(2),
            kafka_offset=offset,
            kafka_ts=rows.at(
                days=self.random.choice([20, 26]), minutes=offset % 7 * 7.5
            ),
        )

    def message(self, offset: int) -> dict:
        row = self.random.choice(
            [self.trade, self.position, self.account, self.snapshot]
        )()
        topic = self.mostly(row["_kafka_topic"], ["brokerage.heartbeat"], 0.03)
        return self.logged(topic, rows.payload(row), offset)

    def envelope(self, offset: int) -> dict:
        row_factory = self.random.choice([self.trade, self.position, self.account])
        fields = {
            "before": self.mangled(rows.payload(row_factory())),
            "after": self.mangled(rows.payload(row_factory())),
            "op": self.mostly(self.random.choice("rcud"), ["t", "U"]),
            "source": self.mangled({"lsn": self.random.randrange(4)}),
        }
        return self.logged(row_factory()["_kafka_topic"], fields, offset)

    def quote_bar(self, download_id: int, bar_no: int) -> dict:
        quote_values = {
            name: self.mostly(self.random.uniform(1, 200), _EDGE_CASE_NUMBERS, 0.3)
            for name in rows.QUOTE_COLUMNS
        }
        return rows.quote_bar(download_id, bar_no, **quote_values)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every table in an extract, keyed by table name."""
    feed = _FeedGenerator(seed)
    tables = {
        "bronze_trades": feed.bronze(feed.trade, 900),
        "bronze_positions": feed.bronze(feed.position, 400),
        "bronze_accounts": feed.bronze(feed.account, 120),
        "bronze_market_prices": feed.bronze(feed.snapshot, 900),
        "topic_messages": [feed.message(offset) for offset in range(600)],
        "change_envelopes": [feed.envelope(offset) for offset in range(300)],
        "quote_frames": [feed.quote_bar(i // 3, i % 3 + 1) for i in range(90)],
        "watchlist": [{"ticker": ticker} for ticker in WATCHLIST_TICKERS],
        "market_calendar": [
            rows.session(day, day % 4 * 20, day % 7 * 150) for day in range(-2, 30)
        ],
    }
    targets = feed.random.choices(tables["topic_messages"][:100], k=400)
    tables["message_repairs"] = [
        rows.repair(i, target, feed.message(i), repaired_at=rows.at(days=30 - i % 3))
        for i, target in enumerate(targets)
    ]
    return tables
