"""Random test data with frequent ties, duplicates, late-arriving rows and malformed payloads.

All data is synthetic, including the deliberately corrupted payloads. Keys and timestamps have
very low cardinality, so that every tie-break and boundary condition is exercised.
"""

from random import Random

from dishledger.sources.staging import COURIER_PAGES, DELIVERY_PAGES
from tests import builders as make

_DAYS = [
    "2024-03-31",
    "2024-04-01",
    "2024-04-30",
    "2024-05-15",
    "2024-05-16",
    "2024-06-25",
]
_DAYS += [
    "2024-07-01",
    "2024-07-03",
    "2024-07-08",
    "2024-07-11",
    "2024-07-12",
    "2024-07-13",
]
_TIMES_OF_DAY = [
    "00:00:00",
    "02:00:00",
    "02:30:00",
    "04:30:00.000001",
    "15:00:00",
    "23:59:59.5",
]
_TIMESTAMPS = [f"{day} {time_of_day}" for day in _DAYS for time_of_day in _TIMES_OF_DAY]
_NAMES = [
    "Anna",
    "anna",
    " Anna",
    "Иван",
    "Zoé",
    "Zoé",
    'a "b"\\\n',
    "🍕",
    "ｚ",
    "",
    None,
]
_AMOUNTS = [0, 5, 12.5, "80.25", 99.995, 400, 2500, -30, None]
_ADDRESSES = [f"{n} Elm St" for n in range(40)]
_ADDRESSES += ["1 ELM ST", " 2 Elm St ", "Ёлка", "ёлка", " ", None]
_MALFORMED_PAYLOADS = [
    "",
    "null",
    "[]",
    '{"_id": "cut',
    "timed out",
    '{"_id": "x"} and more',
]


class _MessyDataGenerator(Random):
    def key(self, prefix, cardinality):
        return self.rarely(f"{prefix}{self.randrange(cardinality)}", None, "")

    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.06 else default

    def time_near(self, ts_index, jitter=2):
        return _TIMESTAMPS[
            max(0, min(len(_TIMESTAMPS) - 1, ts_index + self.randint(-jitter, jitter)))
        ]

    def arrival(self, ts_index):
        return self.time_near(ts_index + self.choice([2, 2, 2, 8, 30]))

    def place(self):
        return self.randrange(len(_TIMESTAMPS))

    def corrupted(self, row, nullable=True):
        table, values = row
        payloads = [*_MALFORMED_PAYLOADS, None] if nullable else _MALFORMED_PAYLOADS
        return make.with_overrides(
            row, **{table.payload: self.rarely(values[table.payload], *payloads)}
        )

    def user(self):
        ts_index = self.choice([0, self.place()])
        time = self.rarely(self.time_near(ts_index), None)
        row = make.user(
            self.key("u", 25), self.choice(_NAMES), time, self.arrival(ts_index)
        )
        return self.corrupted(row)

    def restaurant(self):
        ts_index = self.choice([0, self.place(), self.place()])
        restaurant_no = self.randrange(5)
        menu = [
            {
                "_id": self.rarely(f"p{3 * restaurant_no + self.randrange(4)}", None),
                "name": self.choice(_NAMES),
                "price": self.rarely(
                    self.choice([5, 5, "5.00", 400, None]), 7, 8, "free"
                ),
            }
            for _ in range(self.randrange(6))
        ]
        row = make.restaurant(
            f"r{restaurant_no}",
            self.rarely(menu, None, "none", [7]),
            self.choice(_NAMES),
            self.rarely(self.time_near(ts_index), None, "2024-04-31 00:00:00"),
            self.arrival(ts_index),
            self.rarely(self.time_near(ts_index), None),
            _id=self.rarely(f"r{restaurant_no}", "r1", "r9", None),
        )
        return self.corrupted(row)

    def order(self):
        ts_index = self.place()
        time = self.time_near(ts_index)
        row = make.order(
            self.key(f"o{ts_index}-", 3),
            self.rarely(time, None, time.replace(" ", "T"), "soon"),
            self.rarely(
                self.choice(["CLOSED", "CLOSED", "CANCELLED", "OPEN"]), "closed", None
            ),
            of=self.key("r", 6),
            loaded=self.arrival(ts_index),
            envelope=self.choice([time, time, self.time_near(ts_index), None]),
            user=self.rarely(
                {"id": self.choice(["u0", *[self.key("u", 27)] * 3])}, "u1", None
            ),
            cost=self.choice([*_AMOUNTS, "unknown"]),
        )
        return self.corrupted(row)

    def events(self, event_id):
        """Yield one or more rows for an event. Duplicates across loads may differ in any field."""
        ts_index = self.place()
        for loaded_at in sorted(
            {self.arrival(ts_index) for _ in range(self.choice([1, 1, 2]))}
        ):
            lines = [
                make.make_sale_line(
                    self.key("p", self.choice([4, 17])),
                    self.choice(_AMOUNTS),
                    self.rarely(self.choice([1, 2, "3"]), 0, -1, None, 1.5),
                    self.choice(_AMOUNTS),
                    self.choice(_AMOUNTS),
                )
                for _ in range(self.randrange(5))
            ]
            row = make.make_event(
                self.key(f"o{ts_index}-", 3),
                self.rarely(self.time_near(ts_index), None),
                *lines,
                loaded=loaded_at,
                kind=self.rarely("bonus_transaction", "bonus_preview", None),
                event_id=event_id,
            )
            yield from [self.corrupted(row)] * self.rarely(1, 2)

    def courier(self):
        row = make.courier(
            self.key("c", 9), self.choice(_NAMES), _TIMESTAMPS[self.choice([0, 22, 50])]
        )
        return self.corrupted(row, nullable=False)

    def trip(self, ts_index):
        return make.trip(
            self.key(f"d{ts_index}-", 4),
            self.rarely(self.time_near(ts_index), None, "yesterday"),
            self.key(f"o{ts_index}-", 3),
            self.key("c", self.choice([2, 11])),
            self.rarely(self.choice([3, 4, 5, 5, "5", None]), 0, 9, 4.5),
            self.choice(_AMOUNTS),
            delivery_ts=self.rarely(self.time_near(ts_index + 2), None, "later"),
            address=self.choice(
                [f"{self.random()} Oak St 🏠", "", "", self.choice(_ADDRESSES)]
            ),
        )

    def deliveries(self):
        ts_index = self.place()
        envelope_time = self.rarely(self.time_near(ts_index), None)
        row = make.make_delivery(None, envelope_time, loaded=self.arrival(ts_index))
        row = make.with_overrides(row, object_value=make.to_json(self.trip(ts_index)))
        return [self.corrupted(row, nullable=False)] * self.rarely(1, 2)

    def pull(self, log_table, pull_id, record_factory):
        city = self.randrange(3)
        page_sizes = [self.randrange(1, 30) for _ in range(self.randrange(4))] + [0]
        for page_no, size in enumerate(page_sizes):
            for _ in range(self.choice([1, 1, 1, 1, 1, 1, 2, 2, 3, 0])):
                records = [record_factory() for _ in range(size)]
                body = self.rarely(records, None, "[", '{"error": 1}', "[]]")
                status = self.rarely(200, 503, None)
                fetched_at = self.choice(_TIMESTAMPS[-4:])
                row = make.make_response(
                    log_table, pull_id, page_no, body, status, city, fetched_at
                )
                yield from [row] * self.rarely(1, 2)


def generate_messy_rows(seed):
    generator = _MessyDataGenerator(seed)
    rows = [generator.user() for _ in range(80)]
    rows += [generator.restaurant() for _ in range(70)]
    rows += [generator.order() for _ in range(700)]
    rows += [generator.courier() for _ in range(25)]
    for event_id in range(1, 400):
        rows += [*generator.events(event_id), *generator.deliveries()]

    def make_delivery_record():
        return generator.rarely(
            generator.trip(generator.randrange(30, 55)), None, 7, "text", []
        )

    def make_courier_record():
        return {"_id": generator.key("c", 90), "name": generator.choice(_NAMES)}

    for pull_id in range(1, 16):
        rows += generator.pull(DELIVERY_PAGES, pull_id, make_delivery_record)
        rows += generator.pull(COURIER_PAGES, pull_id, make_courier_record)
    entities = [
        "dm_users",
        "dm_restaurants",
        "dm_timestamps",
        "dm_orders",
        "fct_product_sales",
    ]
    rows += [
        make.make_setting(entity, generator.choice(_TIMESTAMPS)) for entity in entities
    ]
    rows.append(
        make.make_setting(
            "deliveries", settings=make.to_json({"next_load_ts": _TIMESTAMPS[42]})
        )
    )
    generator.shuffle(rows)
    return rows
