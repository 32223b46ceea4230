"""Small edge-case feeds, far dirtier than real ones. All names, addresses and numbers are synthetic.

Values are sampled from short lists, so duplicate ids, tied timestamps and orphaned foreign keys are
common. Every feed is skewed, with one hot key holding about a third of the rows.
"""

from collections.abc import Iterable, Mapping
from random import Random

from tests.builders import FEED_COLUMNS, utc

_MISSING = [None, "", "  "]
_LONG_TEXT = "é" * 256
# The last two ids sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_IDS = [None, "", " 7", "007", "7", "o'x", _LONG_TEXT, "\uffff", "\U0001f600"]

_PLACE_IDS = [*(f"P{n}" for n in range(40)), "p1", *_EDGE_CASE_IDS, *["P0"] * 25]
_CONTACT_IDS = [*map(str, range(10, 160)), *_EDGE_CASE_IDS, *["10"] * 80]
_TIMES = [
    *_MISSING,
    "2024-03-10",
    "2024-03-10 02:30:00",
    " 2024-04-01T00:00:00Z ",
    "2024-04-08T00:00:00Z",
    "2024-04-08T00:00:00.000001Z",
    "2024-04-30T23:30:00-01:00",
    "2024-05-01T05:00:00+05:30",
    "2024-05-01 00:00:00",
    "2024-05-09 12:00:00.5",
    "1969-12-31 23:59:59",
    "2024-02-30",
    "2024",
    "03/05/2024",
    "1709634030",
    "never",
    "Tue Mar 05 2024 10:20:30 GMT-0500",
    "Sun Dec 31 2023 23:59:59 GMT+0530 (Made Up Time)",
    "Fri Feb 30 2024 10:20:30 GMT+0000",
]
_UPDATE_TIMES = [
    "03-10T02:30",
    "04-01",
    "04-01T00:30",
    "04-03",
    "04-24",
    "04-30",
    "05-09T12:00",
]
_NUMBERS = [
    *_MISSING,
    "040",
    "162.9",
    "-7.9",
    "1.2E+03",
    "3000000000",
    "1,200",
    "NaN",
    "12d",
    ".5",
]

_VALUES_BY_COLUMN = {
    "place_id": _PLACE_IDS,
    "parent_id": [*_PLACE_IDS[:45], "gone", *[None] * 30],
    "state_abbr": [*_MISSING, "AA", "AA", "AA", "aa", "AA ", "BB", "A.A."],
    "lat": ["40.0", "40.01", "40.2", "40.3", "89.999", "0", "91", "n/a", None],
    "long": ["-75.0", "-75.0", "-75.01", "179.999", "-179.999", "0", "181", None],
    "pop_estimate_2022": [*_NUMBERS, "10000", "10001", " 50000 ", "16777217", "2e4"],
    "display_name": [
        *_MISSING,
        "Elm",
        "ELM",
        " elm ",
        "Élm",
        "City of Brandlefort",
        _LONG_TEXT,
    ],
    "url": [*_MISSING, " HTTP://A.example ", "\ta.example", "a.example\xa0"],
    "address": [None, '1 "Old" Road, Elm', "x" * 255 + "  "],
    "contact_id": _CONTACT_IDS,
    "first_name": [*_MISSING, "Bo", " BO ", "Zoé", "ZOÉ", "Al", "Cy", "Di"],
    "last_name": [
        *_MISSING,
        "Ash",
        "ash ",
        "Ask",
        "As",
        "Aash",
        "Sah",
        "A",
        "\U0001f600",
        "Oak",
    ],
    "emails": [
        *_MISSING * 3,
        " Bob@A.example ",
        "BOB@b.example; é@b.example,,x@@y",
        "no at sign",
        "a_b@c..example",
        "\t",
        *(f"user{n}@a.example" for n in range(25)),
    ],
    "phone": [
        *_MISSING,
        "n/a",
        "+",
        "١٢",
        *(f"(555) 555-01{n}" for n in range(10, 30)),
    ],
    "title": [
        *_MISSING,
        "Finance Director",
        "deputy FINANCE director, finance",
        "Refinance Lead",
        "Financial Analyst",
        " Clerk (50%) ",
        "Café_Manager",
        "--",
    ],
    "department": [*_MISSING, "Finance", "FINANCE ", "Parks"],
    "updated_at": [None, *(utc(f"2024-{time}") for time in _UPDATE_TIMES)],
    "name": [
        *_MISSING,
        *["Accela"] * 4,
        " Accela ",
        "accela",
        "Maps, Pro",
        "maps-pro",
        "É",
        "!",
    ],
    "type": [None, "permits"],
    "customer_id": [*_MISSING, *["CustomerA"] * 4, "customera", "B", "a/b=c%"],
    "external_crm_id": [
        *_MISSING,
        "TBD",
        "007",
        "7",
        ' "x", y ',
        *map(str, range(100, 110)),
    ],
    "account_owner": [*_MISSING, "Al", "Bo"],
    "synced_status": [
        *_MISSING,
        *["synced"] * 4,
        " SYNCED",
        "failed",
        "Failed: " + "x" * 50,
    ],
    "title_keyword": [None, None, "", "finance", "CAFÉ", "%", "_", "(50"],
    "email_keyword": [None, None, "", "Bob", "a_", "r1"],
    "technology": [None, None, None, "", "Accela", "Maps, Pro"],
    "population_above": [None, None, -10.0, 10000.0],
    **dict.fromkeys(["place_fips", "sum_lev", "lsadc"], _NUMBERS),
    **dict.fromkeys(["created_at", "last_synced_at"], _TIMES),
    **dict.fromkeys(["tech_id", "mapping_id"], [None, 2**40, *range(150)]),
}
_FEED_ROW_COUNTS = {
    "places": 110,
    "place_updates": 120,
    "contacts": 330,
    "contact_updates": 200,
    "techstacks": 200,
    "customer_mappings": 130,
    "contact_sync_status": 500,
}


def generate_edge_case_feeds(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every feed, keyed by feed name."""
    rng = Random(seed)

    def generate_rows(columns: list[str], count: int) -> list[dict]:
        rows = [
            {name: rng.choice(_VALUES_BY_COLUMN[name]) for name in columns}
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 10)

    feeds = {
        feed: generate_rows(FEED_COLUMNS[feed].split(), size)
        for feed, size in _FEED_ROW_COUNTS.items()
    }
    criteria = generate_rows(FEED_COLUMNS["saved_searches"].split()[1:], 40)
    feeds["saved_searches"] = [
        {"search_id": n, **row} for n, row in enumerate([{}, *criteria])
    ]

    files = {
        "drops/notes.txt": ["a,b", "1,2", "3"],
        "drops/blank/places.csv": ["", "  "],
    }
    for feed in (
        "places",
        "contacts",
        "techstacks",
        "customer_mappings",
        "contact_sync_status",
    ):
        columns = FEED_COLUMNS[feed].split()
        headers = {
            "plain": columns,
            "re ordered+": columns[::-1],
            "every-other": columns[::2],
            "keyless": columns[1:],
            "audited": [*columns, "updated_at"],
            "repeated": [*columns, columns[0]],
        }
        for variant, header in headers.items():
            records = [
                _csv_line(row[name] for name in header)
                for row in generate_rows(header, 20)
            ]
            invalid_lines = [
                records[0] + ",",
                *[",".join(header)] * 2,
                "",
                "\t",
                "end of file",
            ]
            files[f"drops/{variant}/{feed}.csv"] = [
                " ",
                ",".join(header),
                *records,
                *invalid_lines,
            ]
        files[f"drops/header-only/{feed}.csv"] = [_csv_line(columns)]
    return {**feeds, "feed_lines": feed_lines(files)}


def feed_lines(files: Mapping[str, Iterable[str]]) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line_text": line}
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _csv_line(values: Iterable) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = value == "" or "," in text or '"' in text
        return '"' + text.replace('"', '\\"') + '"' if needs_quotes else text

    return ",".join(map(format_field, values))
