"""Small test tables dominated by edge cases. All data, including the corrupted text, is synthetic."""

import random
import unicodedata
from datetime import date, datetime, timedelta
from math import inf, nan

from tests.support import card, build_workbook

HEADER = "canton,date_scraped,price_chf,living_area_m2,rooms,location_text,listing_url,source"

CANTONS = [
    ("AA", "Aland", "aland", "Ätzwil", 2),
    ("BB", "Beland", "be$1land", "St. Beat", 1),
    ("CC", "Celand", "celand", "Cee", 2),
    ("DD", "Deland", "deland", "Dee", 3),
    ("EE", "Eland", "eland", "Eee", 4),
    ("FF", "Efland", "efland", "Eff", 5),
    ("GG", "Geland", "geland", "Gee", 6),
]

GDP_FIGURES = [
    ("Aland", 80000.0),
    ("Beland", 110000.0),
    ("Celand", 61000.5),
    ("Deland", 70000.0),
    ("Eland", nan),
    ("Efland ", 150000.0),
    ("Geland", 0.0),
]

CRAWL_RUNS = [
    (
        run,
        date(2026, 1, 20 - run // 2),
        f"site{run % 2}",
        f"https://s{run % 2}.example",
        "/{slug}/{page}?again={page}",
    )
    for run in range(1, 13)
]

TEXT_FRAGMENTS = [
    *"CHF|CHF |chf|1'250|1’800|.-|.50|3.5|2,5|72|1850|9000|99999999999999999999|0|²|_|,|.|-|'|×|𝐀|★".split(
        "|"
    ),
    *"m²|m2|M 2|sqm|SQ M|m|room|rooms|Rooms|roommates|Heim|St|Drévanne|Ätzwil|Łódź|Loft".split(
        "|"
    ),
    *[" "] * 14,
    *["  ", "\xa0", "\n", "\t", "a very long name of a place far from town"],
]


def card_text(rng):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14)))


def _random_timestamp(rng):
    return datetime(2026, 1, 1) + timedelta(minutes=rng.randrange(5 * 24 * 60))


def _generate_listings(rng):
    places = [
        "1000 Ätzwil",
        "Ätzwil\xa0",
        unicodedata.normalize("NFD", "Ätzwil"),
        "9000\nSt. Beat",
        "Other",
        "zed",
    ]
    places += [
        None,
        "",
        "1234",
        " 1000 Cee",
        "12345 Dee",
        'a "b", \\c\r\n',
        "\rx",
        "#1",
        "😀",
        "ｚ",
        '""',
        "null",
    ]
    rows = []
    for row_id in rng.sample(range(-50, 5000), 700):
        canton = rng.choice(
            ["AA"] * 4 + ["BB", "CC", "DD", "EE", "FF", "GG", "XX", "aa", ""]
        )
        price = rng.choice(
            [rng.uniform(500, 4000)] * 12
            + [0.0, -5.0, 5000.0, 10000.0, 12000.5, nan, inf, -inf]
        )
        area = rng.choice(
            [rng.randint(20, 200) / 1.0] * 9
            + [None, nan, inf, 0.0, -0.0, -3.0, 50.0, 80.0, 120.0]
        )
        rooms = rng.choice([rng.randint(1, 14) / 2] * 6 + [None, nan, 0.0])
        url = rng.choice(
            [f"https://s.example/{rng.randrange(40)}"] * 6
            + ["https://s.example/hot"] * 3
            + [None, ""]
        )
        day = date(2026, 1, 1) + timedelta(days=rng.choice([0, 1, 7, 30, 31, 70]))
        sizes = (
            (None, nan)
            if canton == "XX"
            else (0.0, rooms) if canton == "aa" else (area, rooms)
        )
        rows.append(
            (
                row_id,
                canton,
                day,
                price,
                *sizes,
                rng.choice(places),
                url,
                rng.choice("aAb"),
                _random_timestamp(rng),
            )
        )
    rows.append(
        (
            9000,
            "AA",
            date(2026, 1, 5),
            900.0,
            30.0,
            1.0,
            None,
            None,
            "a",
            _random_timestamp(rng),
        )
    )
    rows.append(
        (
            9001,
            "NO",
            date(2025, 12, 1),
            900.0,
            30.0,
            1.0,
            None,
            None,
            "",
            _random_timestamp(rng),
        )
    )
    return rows


def _generate_crawl_data(rng):
    """Generate pages and cards from a small pool of links, so most stop conditions depend on earlier cantons."""
    pages, cards = [], []
    for run in (*range(1, 12), 99):
        for canton in ("AA", "BB", "CC", "DD", "EE", "XX"):
            is_long = (run, canton) == (3, "CC")
            for page in range(23 if is_long else rng.randint(0, 6)):
                pool = [f"/ad/{rng.randrange(4 * run)}" for _ in range(4)]
                pool += [
                    f"https://s1.example/ad/{rng.randrange(5)}",
                    rng.choice([None, "", "//x?a=1&b=2", " /ad/1"]),
                ]
                hrefs = (
                    [f"/long/{page}"]
                    if is_long
                    else rng.sample(pool, rng.choice([0, 1, 1, 2, 2, 2, 3, 3, 4]))
                )
                texts = [
                    rng.choice([f"CHF {rng.randint(5, 30)}00.- ", ""]) + card_text(rng)
                    for _ in hrefs
                ]
                texts = [
                    text
                    + rng.choice(["", f"; {rng.randint(2, 9)}0 m²", "; 2 rooms  , x"])
                    for text in texts
                ]
                html = (
                    "".join(map(card, texts, hrefs))
                    if is_long or rng.random() < 0.95
                    else None
                )
                pages += [
                    (run, canton, page, "/search", _random_timestamp(rng), html)
                ] * rng.choice([1, 1, 2])
                cards += [
                    (run, canton, page, pos, *fields)
                    for pos, fields in enumerate(zip(texts, hrefs), 1)
                ]
    rng.shuffle(cards)
    return pages, [(card_id, *row) for card_id, row in enumerate(cards)]


def _generate_snapshot_lines(rng):
    valid_fields = [
        "AA",
        "2026-02-03",
        "1200.0",
        "55",
        "2.5",
        "1000 Ätzwil",
        "https://s.example/1",
        "site",
    ]
    edge_cases = [
        "",
        '""',
        '"',
        '"a ""b"", c\\"',
        '"open',
        "x,y",
        'in"side',
        " 5",
        "5.",
        "-7",
        "1e3",
        "1.5d",
        "٣",
        "NaN",
    ]
    edge_cases += [
        "2026-02-30",
        "2026-2-3",
        "0000-01-01",
        "2024-02-29",
        '"2026-02-03"',
        "2026-02-03 ",
        "9" * 400,
    ]
    rows = [
        ("only_header.csv", 1, HEADER),
        ("a.csv", 1, ",".join(valid_fields)),
        ("a.csv", 2, ""),
        ("a.csv", 3, HEADER),
    ]
    for line_no in range(4, 400):
        fields = [
            rng.choice(edge_cases) if rng.random() < 0.15 else field
            for field in valid_fields
        ]
        rows += [
            (rng.choice(["a.csv", "archive"]), line_no, ",".join(fields))
        ] * rng.choice([1, 1, 2])
    return rows


def _generate_workbooks():
    gdp_rows = [
        ("Aland:", 80000.004),
        ("\xa0Beland ", 1.015),
        ("Aland", 5.0),
        None,
        ("Celand", "n/a"),
        ("Celand", 7.0),
    ]
    gdp_rows += [
        (None, 3.0),
        (None, None),
        (":", None),
        (17, 2.5),
        ("Deland", 120000.0),
        ('a,"b"\nc', -0.001),
    ]
    sheet_rows = [
        ("No", 2022, "Canton", "2022"),
        *(row and (1, row[1], row[0], 9.0) for row in gdp_rows),
    ]
    contents = [
        build_workbook([("Canton", "2022"), ("Aland", 200000.0)]),
        build_workbook(sheet_rows),
        build_workbook(sheet_rows, shared_strings=True),
        build_workbook([("Canton", 2021), ("Aland", 1.0)]),
        build_workbook([("canton", 2022), ("Aland", 1.0)]),
        build_workbook([None, ("Canton", 2022), ("Aland", 1.0)]),
        build_workbook([("Canton", 2022)]),
        build_workbook(sheet_rows)[:300],
        b"",
    ]
    return [
        (n, f"edition{n}.xlsx", date(2026, 1, 1 + n // 4), content)
        for n, content in enumerate(contents, 1)
    ]


def _generate_requests(rng):
    rows = []
    for request_id in range(300):
        place = rng.choice(["AA", "BB", "XX", "aa", None]), rng.choice(
            ["Ätzwil", "Other", "Other", "", "other", None]
        )
        area = rng.choice([10.0, 55.5, 80.0, 500.0, 9.9, nan, None])
        rooms = rng.choice([1.0, 3.5, 6.0, 2.25, inf, None])
        rows += [
            (request_id, _random_timestamp(rng), *place, area, rooms)
        ] * rng.choice([1, 1, 2])
    return rows


def _generate_scores(rng):
    rows = []
    for score_id in range(200):
        features = rng.choice(["AA", "BB", "ZZ"]), "Other", rng.choice([50.0, nan]), 2.5
        actual = rng.choice([rng.randint(1000, 6000) / 2] * 9 + [nan, inf])
        predicted = rng.choice(
            [rng.uniform(0, 20000)] * 4 + [None, nan, -inf, -0.4, -3.2, 1500.5, 1501.5]
        )
        rows.append(
            (
                score_id,
                _random_timestamp(rng),
                rng.choice("mM"),
                *features,
                actual,
                predicted,
            )
        )
    for model, predicted in [
        ("flat", 0.1),
        ("flat", 3.0),
        ("down", None),
        ("wild", 1e19),
    ]:
        rows.append(
            (
                len(rows),
                datetime(2026, 1, 1, 23, 59, 59),
                model,
                "AA",
                "Other",
                50.0,
                2.0,
                0.1,
                predicted,
            )
        )
    return rows


def tables(seed=7):
    rng = random.Random(seed)
    pages, cards = _generate_crawl_data(rng)
    return {
        "cantons": CANTONS,
        "gdp_figures": GDP_FIGURES,
        "gdp_workbooks": _generate_workbooks(),
        "crawl_runs": CRAWL_RUNS,
        "search_pages": pages,
        "listing_cards": cards,
        "listings": _generate_listings(rng),
        "snapshot_lines": _generate_snapshot_lines(rng),
        "rent_requests": _generate_requests(rng),
        "holdout_scores": _generate_scores(rng),
    }
