"""Synthetic league data, small enough to compute expected results by hand."""

import json

from capshare.sources.tables import (
    ADVANCED_STINTS,
    BASIC_STINTS,
    CAP_HISTORY,
    SALARY_PAGES,
    STINT_UPDATES,
)
from tests.helpers import write_table

_FIELDS = (
    "player_id",
    "name",
    "year",
    "team",
    "minutes_played",
    "points",
    "win_shares",
)
STINTS = [
    {"age": 25, **dict(zip(_FIELDS, values))}
    for values in [
        (1, "Ána O'Dell", 2019, "VOLES", 600, 300, 2.0),
        (1, "Ána O'Dell", 2019, "GREBES", 200, 50, 1.0),
        (2, "B.J. Marić*", 2017, "VOLES", 1200, 500, 4.0),
        (2, "B.J. Marić*", 2018, "VOLES", 2400, 1200, 8.0),
        (2, "B.J. Marić*", 2019, "VOLES", 1920, 1000, 7.0),
        (2, "B.J. Marić*", 2021, "VOLES", 1200, 500, 4.0),
        (3, "Cy Zero", 2019, "VOLES", 0, 0, 0.5),
        (4, "Di Edge", 2019, "VOLES", 500, 125, 0.5),
        (5, "Ed Unpaid", 2019, "VOLES", 960, 400, 3.0),
        (None, None, 2019, None, 900, 10, 1.0),
    ]
]


def make_listing_page(*rows, pager="1 of 1", header=("RK", "NAME", "TEAM", "SALARY")):
    rows_html = "".join(
        "<tr>" + "".join(f"<td>{cell}" for cell in row) for row in [header, *rows]
    )
    return f'<table>{rows_html}</table><div class="page-numbers">{pager}</div>'


PAGES = [
    {
        "year": 2017,
        "html": make_listing_page((1, "BJ Maric, C", "Voles", "$9,000,000")),
    },
    {
        "year": 2018,
        "html": make_listing_page((1, "BJ Maric, C", "Voles", "$25,000,000")),
    },
    {
        "year": 2021,
        "html": make_listing_page((1, "BJ Maric, C", "Voles", "$11,000,000")),
    },
    {
        "year": 2019,
        "html": make_listing_page(
            (1, "BJ Maric, C", "Voles", "$10,186,900"),
            (2, "Ana O&#39;Dell, PG", "Grebes", "$5,000,000"),
            (3, "Di Edge, SF", "Voles", "$1,018,690"),
            (4, "Ed Unpaid, SF", "Voles", "--"),
            pager="1 of 2",
        ),
    },
]

CAP_LINES = [
    {"year": "2017-18", "cap": "$1 "},
    {"year": "2017-18", "cap": "$100,000,000 "},
    {"year": "2017-18", "cap": "not set"},
    {"year": "2018-19", "cap": "$2 "},
    {"year": "early years", "cap": "$3 "},
]


def make_update(player_id, year, payload, **envelope):
    return {
        "player_id": player_id,
        "year": year,
        "payload": json.dumps(payload),
        **envelope,
    }


def write_league(data_dir, stints=STINTS, pages=PAGES, updates=()):
    write_table(data_dir, ADVANCED_STINTS, stints)
    write_table(data_dir, BASIC_STINTS, stints)
    write_table(data_dir, SALARY_PAGES, pages)
    write_table(data_dir, STINT_UPDATES, updates)
    return write_table(data_dir, CAP_HISTORY, CAP_LINES)
