"""A small, skewed crawl: nearly every row is an edge case and one hot key has a third of the rows.

All data is synthetic, including the addresses, usernames and malformed lines.
"""

import random
from datetime import datetime, timedelta

INT_MAX = 2**31 - 1
HOT_ID = 1
LISTED_IDS = [*range(-1, 45), 2**40, 2**63 - 1]
ALL_IDS = [*LISTED_IDS, 90, 91, -(2**63)]

HOSTS = ["www.site.test", "WWW.SITE.TEST", "m.site.test", "", None]
PATHS = [
    *[
        "/",
        "//x",
        "/shop",
        "/Shop/",
        "/shop//",
        "/SHOP/a/b.html",
        "/shop/a/",
        "/index.html",
    ],
    *["/Été/x", "/ДОМ/x", "/ a /b", '/"q"/', "/a\u2028b/c", "/shop/" + "x/" * 40],
    *[
        "/a?x=1/2",
        "/shop/?a=1&a=2&b&=c&&A=x=y",
        "/shop/#f?a=1",
        "/shop/a?a=1#x&y",
        "/shop?",
    ],
    *["shop/x", " /shop/", "", None],
]
CODES = ["200"] * 6 + [
    "500",
    "503",
    "599",
    "404",
    "301",
    "600",
    "099",
    "0200",
    "200 ",
    "0",
    "",
]
DELAYS = [-3, 0, 1, 499, 500, 501, 502, 999, 1000, 1001, 70_000, INT_MAX, -INT_MAX - 1]
TEXTS = [
    "Hi",
    " Hi ",
    "HI",
    "a  b",
    "a b",
    "a\u00a0b",
    "\u00a0",
    "É",
    "é",
    '"',
    " ",
    "",
    None,
]
EXTERNAL_URLS = [
    *[
        "http://a.test",
        "HTTPS://A.TEST/x",
        "https://u:p@w@a.test:80/@x",
        "https://b.test?x=/@",
    ],
    *[
        "http://",
        " http://a.test",
        "ftp://a.test",
        "mailto:x@a.test",
        "https://b.test#:",
        None,
    ],
]
KEYS = ["", "k", "K", "k ", "\uff5e", "\U0001f600", *[f"key{n}" for n in range(24)]]
NUMBERS = [
    *["5"] * 9,
    *["+5", "005", "-1", " 5", "5 ", "5.0", '"5"', "", "-", "\u0665", "1e3", "5\u2028"],
]
WIDE_NUMBERS = [str(2**31), str(2**63 - 1), str(2**63)]
FILES = [
    "urlinfos.txt",
    "urlids.txt",
    "content.txt",
    "links.txt",
    "incidence.txt",
    "notes.txt",
]

# 2024-03-10 00:00 UTC, as minutes since 2000-01-01.
FIRST_MARK = 12_722_400


def generate_edge_case_crawl(seed=7):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_skewed_id(ids=ALL_IDS):
        return HOT_ID if rng.random() < 1 / 3 else choice(ids)

    def add_line_numbers(rows):
        return [
            (line_no, *row)
            for line_no, row in zip(rng.sample(range(10 * len(rows)), len(rows)), rows)
        ]

    def make_fetch():
        fetch_minute = (
            FIRST_MARK
            + 1440 * choice([0, 0, 1, 2, 7, 8, 20])
            + choice([-1, 0, 30, 31, 61, 90, 150])
        )
        return (
            sample_skewed_id(),
            choice([None, -2, 0, *[1, 2, 3, 70_000] * 9]),
            choice([None, -61, *[fetch_minute] * 12]),
            choice(CODES),
            choice([None, -1, 0, 900, 2**33]),
            choice(DELAYS),
            choice(DELAYS),
            choice([None, 0, 1]),
        )

    def add_arrival_time(record):
        lag = choice(
            [
                timedelta(0),
                timedelta(hours=1),
                timedelta(hours=1, seconds=1),
                timedelta(6),
            ]
        )
        return (
            *record,
            datetime(2000, 1, 1) + timedelta(minutes=record[2] or FIRST_MARK) + lag,
        )

    def make_link():
        link_type = choice(
            ["a"] * 6 + ["redirect", "redirect", "Redirect", "canonical", None]
        )
        return (
            link_type,
            choice([0, 1, None]),
            sample_skewed_id(),
            sample_skewed_id(),
            choice([None, choice(EXTERNAL_URLS)]),
        )

    def make_incidence_row():
        if rng.random() < 1 / 3:
            return ("hot", rng.randrange(-1, 2000))
        return (choice(KEYS), choice([-1, 0, 2, 9, 10, 2**40, rng.randrange(30)]))

    def make_raw_line():
        fields = rng.choices(
            [*NUMBERS, choice(WIDE_NUMBERS), "/p", "/Q/"], k=rng.randrange(11)
        )
        return (choice(FILES), "\t".join(fields) + choice(["", "", "\t\t"]))

    refetches = [make_fetch() for _ in range(300)]
    return {
        "urlids": add_line_numbers(
            [
                (
                    sample_skewed_id([*LISTED_IDS, None]),
                    "http",
                    choice(HOSTS),
                    choice(PATHS),
                )
                for _ in range(150)
            ]
        ),
        "urlinfos": add_line_numbers([make_fetch() for _ in range(150)]),
        "refetches": add_line_numbers(
            [add_arrival_time(record) for record in refetches + refetches[:40]]
        ),
        "page_tags": [
            (
                sample_skewed_id([*ALL_IDS, None]),
                choice([1, 1, 2, 2, 3, 4, 9, None]),
                7,
                choice(TEXTS),
            )
            for _ in range(300)
        ],
        "links": [make_link() for _ in range(250)],
        "incidence": [make_incidence_row() for _ in range(900)] + [("alone", 5000)] * 2,
        "incidence_delta": [make_incidence_row() for _ in range(60)]
        + [("new", 2), ("new", 7000)] * 2,
        "raw_lines": add_line_numbers([make_raw_line() for _ in range(900)]),
    }
