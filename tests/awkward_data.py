"""A small synthetic dataset of edge cases: ties, nulls, duplicates and malformed text."""

import json
import math
import random
from datetime import datetime, timedelta

from shelfpick.sources.tables import SCHEMAS
from tests.support import FACTORS_SCHEMA, add_parquet_file

HOT_USER = "shared"
USERS = [
    HOT_USER,
    "Shared",
    " shared ",
    "",
    "7",
    'a,"b"',
    "back\\slash",
    "line\nbreak",
    "é",
    "e\u0301",
] + [f"user-{index}" for index in range(25)]
MODELLED_BOOKS = [*range(-3, 1040), 2**40]
UNMODELLED_BOOKS = [5000, 5001, 2**62]
RATINGS = [
    0.0,
    0.0,
    1.0,
    2.0,
    3.0,
    4.0,
    4.0,
    5.0,
    5.0,
    4.5,
    -1.0,
    10.0,
    math.nan,
    math.inf,
    None,
]

MALFORMED_LINES = [
    "",
    "  ",
    "null",
    "[]",
    "not json",
    '[{"user_id":"in-array","book_id":1,"is_read":true,"rating":1}]',
    '{"user_id":"cut-off","book_id":1,"is_read":true,"rating":1',
    '{"user_id":"trailing","book_id":1,"is_read":true,"rating":1} x',
    '{"user_id":"more-keys","book_id":1,"is_read":true,"rating":4},"x":1',
    '{"user_id":"closed-early","book_id":1,"is_read":true,"rating":4},"whole":true} junk',
    '{"user_id":"two-objects","book_id":1,"is_read":true,"rating":4},{}',
    '{"user_id":"reopened","book_id":1,"is_read":true,"rating":4},{}],"x":[1',
    "{'user_id':'single-quotes','book_id':1,'is_read':true,'rating':1}",
    '{"user_id":7,"book_id":1,"is_read":true,"rating":1}',
    '{"shelf":{"user_id":"nested"},"book_id":1,"is_read":true,"rating":1}',
    '{"user_id":"user-1","book_id":"9223372036854775808","is_read":true,"rating":1}',
    '{"user_id":"user-1","book_id":1.5,"is_read":true,"rating":1}',
    '{"user_id":"user-1","book_id":[1],"is_read":true,"rating":1}',
    '{"user_id":"user-1","book_id":1,"is_read":"true","rating":1}',
    '{"user_id":"user-1","book_id":1,"is_read":1,"rating":1}',
    '{"user_id":"user-1","book_id":1,"is_read":true,"rating":"4d"}',
    '{"user_id":"user-1","book_id":1,"is_read":true,"rating":"NaN"}',
    '{"user_id":"user-1","book_id":1,"is_read":true,"rating":true}',
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b"[]",
    b"\x80\xfe",
    b'{"userId":1,"history":[],"note":"\xff"}',
    b'{"userId":1,"history":[{"id":1,"rating":5}',
    b'{"userId":"1","history":[]}',
    b'{"userId":1.5,"history":[]}',
    b'{"userId":9223372036854775808,"history":[]}',
    b'{"userId":1,"history":{"id":1,"rating":5}}',
    b'{"userId":1,"history":""}',
    b'{"userId":1}',
    b'{"userId":1,"history":[]},"body":{"userId":2,"history":[]}',
    b'{"client":{"userId":1},"history":[]}',
]
MALFORMED_ENTRIES = [
    None,
    5,
    "x",
    [],
    {},
    {"id": "3", "rating": 5},
    {"id": 4, "rating": "5"},
    {"id": 1.5, "rating": 1},
]


class _DataGenerator:
    def __init__(self):
        self.random = random.Random(11)
        self.pick = self.random.choice

    def maybe(self, value):
        return None if self.random.random() < 0.05 else value

    def user(self):
        return HOT_USER if self.random.random() < 0.35 else self.pick(USERS)

    def number(self):
        return self.pick([0, 0, 0, 2**33, *range(0, 120, 3)])

    def book(self):
        return self.pick(
            self.pick(
                [
                    MODELLED_BOOKS[:12],
                    MODELLED_BOOKS[:12],
                    MODELLED_BOOKS,
                    UNMODELLED_BOOKS,
                ]
            )
        )

    def time(self):
        # Six-hour steps produce ties and gaps of exactly one day; the range spans the DST transition on 10 March.
        return datetime(2024, 3, 8, 2) + timedelta(hours=6 * self.random.randrange(16))

    def vector(self, rank=10):
        random_vector = [self.pick([-1.0, 0.0, 0.5, 1.0, 2.0]) for _ in range(rank)]
        return self.pick(
            [
                random_vector,
                random_vector,
                random_vector,
                [1.0] * rank,
                [2.0] * rank,
                [0.0] * rank,
            ]
        )

    def history(self):
        return [
            {"id": self.maybe(self.book()), "rating": self.pick(RATINGS)}
            for _ in range(self.pick([0, 1, 2, 9]))
        ]

    def with_repeats(self, rows):
        rows_with_duplicates = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows_with_duplicates, len(rows_with_duplicates))

    def lines(self, n):
        def make_line():
            book = self.book()
            rating = self.pick(RATINGS[:12])
            timestamp = self.pick(
                [
                    f"{self.time().isoformat()}{zone}"
                    for zone in ("Z", "Z", "-06:00", "+05:30")
                ]
            )
            fields = {
                "user_id": self.maybe(self.user()),
                "book_id": self.pick([book, str(book), f"{book:08d}"]),
                "is_read": self.maybe(self.random.random() < 0.8),
                "rating": self.pick([rating, str(rating)]),
                "date_updated": self.pick(
                    [timestamp] * 6 + [None, "2024-02-31T10:00:00Z", "soon"]
                ),
            }
            return json.dumps(fields, ensure_ascii=self.pick([True, False]))

        texts = self.with_repeats([make_line() for _ in range(n)] + MALFORMED_LINES)
        return [(3 * index, text) for index, text in enumerate(texts)]

    def messages(self):
        def make_payload():
            history = [
                entry
                for entry in self.history()
                if entry["rating"] is None or math.isfinite(entry["rating"])
            ]
            return json.dumps(
                {
                    "userId": self.number(),
                    "history": history + self.pick([[], [], MALFORMED_ENTRIES]),
                }
            ).encode()

        values = [make_payload() for _ in range(50)] + MALFORMED_MESSAGES
        keys = [None, b"", b" key ", "ぬ".encode(), b"\xc3("]
        return self.with_repeats(
            [
                (index, self.pick(keys), value, self.time())
                for index, value in enumerate(values)
            ]
        )

    def records(self):
        payloads = [
            "a line",
            "a line",
            "",
            " padded ",
            "two\nlines",
            "return\r",
            "\u2028ぬ",
            "\ufeffa",
            None,
            5,
        ]
        values = [json.dumps({"payload": payload}).encode() for payload in payloads]
        values += [None, b"\xff", b'{"payload":"cut', b'{"payload":"x"},"y":1']
        topics = ["connect-test"] * 4 + [
            "Connect-test",
            "A.connect-test",
            "B.connect-test",
            "b.x",
            "Badges",
            "A.B.x",
        ]
        rows = [
            (
                index,
                self.pick("AABC"),
                self.pick(topics),
                self.pick([None, b"\xfe"]),
                self.pick(values),
                self.time(),
            )
            for index in range(150)
        ]
        return self.with_repeats(rows)

    def saved_vectors(self, ids):
        ranks = {1: 10, 2: 1, 3: 15, 5: 10, 99: 3}
        rows = [
            (model_id, id_, self.vector(rank))
            for model_id, rank in ranks.items()
            for id_ in ids
            if self.maybe(True)
        ]
        invalid_vectors = [
            None,
            [],
            [1.0],
            [None] * 10,
            [math.nan] * 10,
            [math.inf] * 10,
        ]
        return self.with_repeats(
            rows
            + [
                (5, 9000 + offset, vector)
                for offset, vector in enumerate(invalid_vectors)
            ]
        )

    def tables(self):
        def make_event(index):
            fields = (
                self.user(),
                self.book(),
                self.random.random() < 0.8,
                self.pick(RATINGS),
                self.time(),
            )
            return (2**32 + index, *map(self.maybe, fields))

        def make_request(request_id):
            history = [self.maybe(entry) for entry in self.history()]
            return (
                request_id,
                self.maybe(self.number()),
                self.maybe(history),
                self.maybe(self.time()),
            )

        model_specs = [(1, 9, 10), (2, 10, 1), (3, 10, 15), (4, 11, 10), (5, 11, 10)]
        params = {
            1: {"user_col": "reader", "cold_start": "DROP"},
            2: {"item_col": "", "cold_start": "other"},
        }
        models = [
            (model_id, datetime(2024, 3, day, 2), rank, params.get(model_id))
            for model_id, day, rank in model_specs
        ]
        return {
            "interactions": self.with_repeats(
                [make_event(index) for index in range(900)]
            ),
            "interaction_lines": self.lines(400),
            "review_lines": self.lines(100),
            "user_ids": [
                (user, 3 * index) for index, user in enumerate([*USERS[:-5], "gone"])
            ],
            "user_factors": [
                (user_id, self.vector())
                for user_id in range(0, 105, 3)
                if user_id % 7 != 2
            ],
            "book_factors": [
                (book, self.vector())
                for book in self.random.sample(MODELLED_BOOKS, len(MODELLED_BOOKS))
            ],
            "saved_models": models,
            "saved_user_factors": self.saved_vectors(range(0, 90, 3)),
            "saved_book_factors": self.saved_vectors(MODELLED_BOOKS[:60]),
            "request_messages": self.messages(),
            "batch_requests": self.with_repeats(
                [make_request(request_id) for request_id in range(70)]
            ),
            "topic_records": self.records(),
        }


def write_edge_case_data(data_dir, emptied=()):
    """Write all tables to `data_dir`. Tables listed in `emptied` are written with no rows."""
    for name, rows in _DataGenerator().tables().items():
        add_parquet_file(
            f"{data_dir}/{name}.parquet",
            [] if name in emptied else rows,
            SCHEMAS.get(name, FACTORS_SCHEMA),
        )
    return str(data_dir)
