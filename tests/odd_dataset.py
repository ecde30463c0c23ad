"""A small dataset of ties, nulls, duplicates and malformed values. All data, including corrupted text, is synthetic.

Values have low cardinality to force collisions, and the data is skewed so that one asset has a third of the rows.
"""

import json
import random
from datetime import date, timedelta

from quotelake.schemas import MEASURES
from quotelake.sources.dataset import TABLES
from tests.builders import at, write_dataset

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
IDS = ["hot"] * 5 + ["a", "b", "c", "d", "e f", "", "*", "ünï", "\uff5a", "\U0001f680"]
PADDING = [""] * 12 + [" ", "\t", "\n", "\xa0", "\u2003 ", "\u3000"]
INVALID_NUMBERS = ["", "n/a", "NaN", "-Infinity", "1d", "2.5f", "0x1F", "1,234.50"]
INVALID_NUMBERS += ["1e999", "1 2", "--1", "1e", ".", "1\n"]
INVALID_TIMESTAMPS = [
    "",
    "never",
    "1735553705",
    "2024-12-30",
    "2025-02-30T10:00:00.000Z",
    "2024-12-11T25:61:00Z",
    "now",
]
FIRST_DAY = at("2024-12-20T00:00")
GOLD_RUNS = [date(2025, 1, 1), date(2025, 1, 15), date(2025, 2, 1), date(2025, 2, 2)]


class EdgeCaseRowGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, rate, edge_case, default):
        return edge_case if self.random.random() < rate else default

    def maybe(self, value, rate=0.03):
        return self.sometimes(rate, None, value)

    def positions(self, count):
        return self.random.sample(range(-(10**12), 10**12), count)

    def instant(self, days=45):
        day = self.pick([day for day in range(days) if day != 18])
        micros = self.pick([0, 1, 36_905_123_000, 36_940_000_000, 86_399_999_999])
        return FIRST_DAY + timedelta(days=day, microseconds=micros)

    def dirty(self, text):
        return self.maybe(
            self.pick(PADDING)
            + self.sometimes(0.1, text.upper(), text)
            + self.pick(PADDING)
        )

    def identity(self):
        asset = self.pick(IDS)
        label = self.sometimes(0.004, self.pick(IDS), asset)
        return {
            "id": self.dirty(asset),
            "symbol": self.dirty(label[:2]),
            "name": self.dirty(label.title()),
        }

    def measures(self, null_rate=0.04):
        sample_values = [-2.0, 0.0, 0.1, 0.1, 1.0, 1.0, 1.0, 2.0, 2.0, 2.5, 4.0, 7.25]
        measures = {
            name: self.sometimes(0.02, 9e4, self.pick(sample_values))
            for name in MEASURES
        }
        measures["market_cap_rank"] = self.pick([-1, 0, 1, 1, 7, 250, 251, 900])
        return {name: self.maybe(value, null_rate) for name, value in measures.items()}

    def record(self):
        timestamp = self.instant().isoformat().removesuffix("+00:00") + self.pick(
            ["Z", "Z", "", "+05:30", "-08:00"]
        )
        fields = self.identity() | self.measures(null_rate=0.01)
        fields["max_supply"] = self.maybe(self.random.randrange(1, 200) ** 2, 0.3)
        fields["market_cap_rank"] = self.sometimes(
            0.1, self.pick([3.9, -3.9, 3e9]), fields["market_cap_rank"]
        )
        for name in MEASURES:
            if fields[name] is not None:
                formatted = self.pick(
                    [fields[name]] * 4 + [f" {fields[name]} ", f"{fields[name]:+E}"]
                )
                fields[name] = self.sometimes(
                    0.015, self.pick(INVALID_NUMBERS), formatted
                )
        return fields | {
            "last_updated": self.maybe(
                self.sometimes(0.05, self.pick(INVALID_TIMESTAMPS), timestamp)
            )
        }

    def element(self):
        record = self.record()
        edge_cases = [
            {name.replace("_", " ").title(): value for name, value in record.items()},
            record | {"ATH": 5, "Current Price": None},
            {"ID": "shadowed"} | record,
            record
            | {
                "symbol": 431,
                "name": "{Braced}",
                "roi": {"id": "nested", "tags": [1, None]},
                " id": "x",
            },
            {name: value for name, value in record.items() if name != "max_supply"},
            self.pick([{}, None, 7, "text", [record], json.dumps(record)]),
        ]
        return self.sometimes(0.3, self.pick(edge_cases), record)

    def page(self):
        elements = [self.element() for _ in range(self.random.randint(1, 6))]
        return elements + elements[: self.pick([0, 0, 1])]

    def with_repeats(self, rows):
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def numbered(self, name, rows):
        return [
            {name: position, **row}
            for position, row in zip(self.positions(len(rows)), rows, strict=True)
        ]

    def api_responses(self):
        def make_response():
            body = json.dumps(
                self.page(),
                indent=self.pick([None, 2]),
                ensure_ascii=self.pick([True, False]),
            )
            return {
                "requested_at": self.instant(days=8),
                "vs_currency": self.pick(["usd"] * 4 + ["USD", "eur"]),
                "page": self.pick([1, 2, 10]),
                "attempt": self.pick([1, 1, 2]),
                "http_status": self.pick([200] * 6 + [None, 429, 500]),
                "elapsed_ms": self.pick([None, 9_999, 10_000]),
                "body": self.sometimes(
                    0.3,
                    self.pick([None, "", "[]", " [ ] ", "{}", body[:-9], body + "x"]),
                    body,
                ),
            }

        return self.with_repeats(
            self.numbered("response_id", [make_response() for _ in range(90)])
        )

    def bronze_documents(self):
        def make_document(index):
            ingested_at = self.instant(days=8)
            envelope = {
                "ingestion_time": self.sometimes(
                    0.2,
                    self.pick([None, 5, *INVALID_TIMESTAMPS]),
                    ingested_at.isoformat(),
                )
            }
            data = self.sometimes(
                0.2, self.pick([None, [], {"id": "a"}, "[{}]", 3]), self.page()
            )
            content = json.dumps(
                self.pick([envelope | {"data": data}, {"data": data} | envelope]),
                indent=4,
            )
            invalid_contents = [
                None,
                "",
                "null",
                "{}",
                f"[{content}]",
                content[:-4],
                content + "}",
                json.dumps(envelope),
            ]
            folder = self.sometimes(
                0.3,
                self.pick(["manual", "2025/02/30", "2024/12/21"]),
                f"{ingested_at:%Y/%m/%d}",
            )
            return {
                "object_name": f"{folder}/{self.pick(IDS)}-{index}.json",
                "last_modified": self.instant(days=2),
                "content": self.sometimes(0.25, self.pick(invalid_contents), content),
            }

        return [make_document(index) for index in range(80)]

    def market_records(self):
        def make_row():
            string_fields = {
                name: None if value is None else str(value)
                for name, value in self.record().items()
            }
            return string_fields | {
                "ingestion_time": self.instant() - timedelta(days=self.pick([0, 0, 25]))
            }

        return self.numbered(
            "record_id", self.with_repeats([make_row() for _ in range(300)])
        )

    def silver_snapshots(self):
        quotes = [
            self.identity()
            | self.measures()
            | {"last_updated": self.maybe(self.instant())}
            for _ in range(900)
        ]
        run_times = [FIRST_DAY + timedelta(days=days) for days in (5, 20, 21, 44)]
        rows = []
        for quote in self.with_repeats(quotes):
            run_time = self.pick(run_times)
            null_overrides = {"ath": None} if run_time == run_times[0] else {}
            rows.append(
                quote
                | null_overrides
                | {"run_date": run_time.date(), "collection_date": run_time}
            )
        rows.append({"run_date": FIRST_DAY.date(), "collection_date": FIRST_DAY})
        return self.numbered("row_id", self.with_repeats(rows))

    def gold_dim_crypto(self):
        return [
            {
                "run_date": run_date,
                "crypto_key": key,
                "id": self.pick(IDS),
                "symbol": "s",
                "name": self.pick(["Old", "New"]),
            }
            for run_date in GOLD_RUNS
            for key in self.random.sample(range(30), 26)
        ]

    def gold_dim_date(self):
        def get_date_parts(timestamp):
            parts = {
                name: getattr(timestamp, name)
                for name in ("year", "month", "day", "hour", "minute")
            }
            return parts | {
                "week": timestamp.isocalendar().week,
                "quarter": (timestamp.month + 2) // 3,
            }

        return [
            {
                "run_date": run_date,
                "date_key": key,
                "timestamp": timestamp,
                "date": timestamp.date(),
                **get_date_parts(timestamp),
            }
            for run_date in GOLD_RUNS[1:]
            for key in self.random.sample(range(40), 36)
            for timestamp in [self.instant(days=14)]
        ]

    def gold_facts(self):
        variants = [self.measures(null_rate=0.15) for _ in range(6)]
        facts = [
            self.pick(variants)
            | {
                "run_date": run_date,
                "crypto_key": self.random.randrange(28),
                "date_key": self.random.randrange(38),
            }
            | {"max_supply": self.pick([None, 1.0, 2.0])}
            for run_date in GOLD_RUNS[:-1]
            for _ in range(400)
        ]
        return self.numbered("row_id", self.with_repeats(facts))

    def asset_selections(self):
        asset_ids = [*IDS[:9], "gone"]
        selections = [
            {"selected_at": self.instant(), "id": self.dirty(self.pick(asset_ids))}
            for _ in range(80)
        ]
        return self.with_repeats(self.numbered("selection_id", selections))

    def dashboard_filters(self):
        def make_filter():
            return {
                "asset_ids": self.maybe(
                    [
                        self.dirty(self.pick(IDS))
                        for _ in range(self.random.randrange(6))
                    ],
                    0.3,
                ),
                "start_date": self.maybe(self.instant(days=10).date(), 0.4),
                "end_date": self.maybe(self.instant(days=16).date(), 0.4),
                "max_rank": self.pick([None, None, 0, 7, 250]),
            }

        return self.numbered("filter_id", [make_filter() for _ in range(24)])


def write_edge_case_dataset(output_dir, seed=0):
    generator = EdgeCaseRowGenerator(seed)
    return write_dataset(
        output_dir, **{name: getattr(generator, name)() for name in TABLES}
    )
