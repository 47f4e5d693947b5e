"""Generate input tables by sampling edge-case values. The malformed text is synthetic test data."""

import random
from datetime import datetime, timedelta

from tests.builders import (
    FILM_COLUMNS,
    make_csv_archive,
    page,
    make_response,
    make_submission_tables,
)

NUMBERS = [
    *(
        None,
        "",
        " ",
        "unknown",
        "none",
        "null",
        "na",
        "NA",
        "n/a",
        " na",
        "NaN",
        "Infinity",
        "7d",
    ),
    *(
        "0",
        "-0",
        "12",
        " 12 ",
        "\t12",
        "12\n",
        "+5",
        "-7",
        "007",
        "1 2",
        "١٢",
        "0x10",
        "1_000",
    ),
    *(
        "12.5",
        ".5",
        "5.",
        ".",
        "1e3",
        "1E-2",
        "1e999",
        "1,200",
        "1,000,200.5",
        ",",
        "1.2 g",
        "40%",
    ),
    *("2147483647", "2147483648", "-2147483648.9", "9223372036854775808"),
    *("41.9BBY", "-41.9BBY", "8 BBY", "BBY", "1BBY9", "8ABY", "8bby", "1,2BBY"),
]
TEXTS = [
    *(
        "",
        " ",
        "NA",
        "null",
        "none",
        "unknown",
        "Unknown",
        "\\N",
        "0042",
        "#1",
        "a\\",
        "Zoë",
    ),
    *(
        "Tide",
        " tide ",
        "TIDE",
        "Tides",
        "Ride",
        "a,b",
        'say "hi"',
        '"',
        "x\ny",
        "x\r\ny",
        "x\r",
    ),
    *("\ttab", "Zoe\u0308", "Zo🌙", "Zo\uffee", "\ufeffmark"),
]
KEYS = [
    *(None, "", "_a", ".a", "a..b", "a/b", "a\\b", "a*", "a[1]", "{a}", "a?"),
    *(
        "007",
        "7",
        "a b.csv",
        "A B.csv",
        "x=1%20+.csv",
        "år.csv",
        "ÅR.csv",
        "a:b",
        " ",
        "k" * 300,
    ),
]
BODIES = [
    *(
        None,
        "",
        "null",
        "5",
        '"text"',
        "[]",
        '[{"results": []}]',
        "<html>busy</html>",
        "{}",
    ),
    *(
        '{"results": null}',
        '{"results": {}}',
        '{"results": ""}',
        '{"results": [1, {"url": "a"}]}',
    ),
    *(
        '{"results": [{"url": "a"}, null]}',
        '{"results": [[{"url": "a"}]]}',
        '{"Results": []}',
    ),
    *(
        '{"results": [{"url": "a"}',
        '{"results": [{"url": "a"}]} x',
        '{"results": []}{}',
    ),
    *(
        "{'results': []}",
        '{"results": [{"url": tru}, {"url": "b"}]}',
        '{"results": []},{}',
    ),
    *(
        '{"results": []}',
        '{"results": [{}]}',
        ' {\n "results" : [ { "u\\u0072l": "\\u00e5" } ] } ',
    ),
]
FILES = {
    "weekly_picks.csv": (
        ',name,lead_actor,rating\n5,"a,b","x ""y""",7\n\n9,"l1\n\nl2",NA, 8 \n,,,\n'
    ),
    "empty": "",
    "blank": "\n\r\n",
    "mark only": "\ufeff",
    "header only": "name,lead_actor,rating",
    "007": '\ufeff"rating",name,lead_actor\r\n\r\n+10," p ","a\r\nb"\r\n0,n,a',
    "7": "\n\nname,name,lead_actor,rating,,seen,year\nn,m,a,3,x,TRUE,1e3\nn,,a,-0,, false ,2\n",
    "ragged": 'name,lead_actor,rating\nn\n""\n \nn,a,7.0,more\n"","",""\nn,a,11\n',
    "semicolons": "name;lead_actor;rating\nn;a;7\n",
    "x=1%20+.csv": "name,lead_actor,rating,big\nback\\,lone\rreturn,1,9223372036854775808\n",
    **{
        name: "name,lead_actor,rating\nn,a,5\n"
        for name in (
            "",
            "_a",
            ".a",
            "../a",
            "a/b",
            "a*",
            "a:b",
            "escaped..a",
            "år.csv",
            "a.gz",
        )
    },
}

_PEOPLE = [f"https://x/people/{n}/" for n in range(40)] + ["na", ""]
_PLANETS = [f"https://x/planets/{n}/" for n in range(8)] + [
    "http://x/planets/1",
    "unknown",
]
_PLANET_LINKS = [
    *_PLANETS,
    *_PLANETS[:1] * 6,
    None,
    "",
    "NA",
    " HTTP://X/planets/1// ",
    "gone",
]
_RESOURCES = [f"https://x/films/{n}/" for n in range(12)]
_EDITED = [
    "2025-01-05",
    "2025-03",
    "2025-05-31T23:59:59Z",
    "2025-06",
    "2025-06-02",
    "",
    "null",
]
_TAGS = [None, "none", "", ",", "arid", " Arid ,WET,, arid", "none, wet"]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables, enforcing only the key and null constraints that jobs rely on."""
    draw = random.Random(seed)
    submission_tables = make_submission_tables(*_random_submissions(draw))
    resources = [
        {"url": url, "endpoint": "films", "name": _random_text(draw)}
        for url in _RESOURCES[2:]
    ]
    return {
        "api_responses": _random_responses(draw),
        "raw_people": _random_versions(draw, _random_person, 160),
        "raw_planets": _random_versions(draw, _random_planet, 30),
        "linked_resources": resources + resources[:3],
        "submission_rows": submission_tables["submission_rows"],
        "submissions": submission_tables["submissions"][3:],
        "film_files": make_csv_archive(FILES),
        "field_rules": [_random_rule(draw, rule_id) for rule_id in range(40)],
    }


def _random_text(draw: random.Random) -> str | None:
    return draw.choice([None, *TEXTS])


def _random_links(draw: random.Random, targets: list[str]) -> list | None:
    candidates = [*targets, None, "unknown", "gone"]
    return draw.choice(
        [None, [], *(draw.choices(candidates, k=size) for size in (1, 3, 12))]
    )


def _random_person(draw: random.Random) -> dict:
    return {
        "url": draw.choice(_PEOPLE),
        "edited": draw.choice(_EDITED),
        "homeworld": draw.choice(_PLANET_LINKS),
        **{name: _random_text(draw) for name in ("name", "gender", "created")},
        **{name: draw.choice(NUMBERS) for name in ("height", "mass", "birth_year")},
        **{
            name: _random_links(draw, _RESOURCES)
            for name in "films species vehicles starships".split()
        },
    } | draw.choice([{}, {"name": None, "homeworld": "none", "mass": "na"}, {}])


def _random_planet(draw: random.Random) -> dict:
    numeric_columns = (
        "rotation_period orbital_period diameter gravity surface_water population"
    )
    return {
        "url": draw.choice(_PLANETS),
        "edited": draw.choice(_EDITED),
        "name": _random_text(draw),
        "residents": _random_links(draw, _PEOPLE),
        "films": _random_links(draw, _RESOURCES),
        **{name: draw.choice(_TAGS) for name in ("climate", "terrain")},
        **{name: draw.choice(NUMBERS) for name in numeric_columns.split()},
    }


def _random_versions(draw: random.Random, make_record, n_samples: int) -> list[dict]:
    samples = [make_record(draw) for _ in range(n_samples)]
    unique_rows = list({(row["url"], row["edited"]): row for row in samples}.values())
    return unique_rows + draw.choices(unique_rows, k=n_samples // 4)


def _random_fetched_record(draw: random.Random, endpoint: str) -> dict:
    record = _random_planet(draw) if endpoint == "planets" else _random_person(draw)
    for name in draw.sample(sorted(record), 2):
        del record[name]
    overrides = [
        *(
            {"height": 172, "rotation_period": -3},
            {"mass": 77.5},
            {"url": 5},
            {"name": True},
        ),
        *(
            {"films": "none"},
            {"films": {"url": "x"}},
            {"films": [1, None]},
            {"url": "brand new"},
        ),
        *({"Name": "x"}, {"count": 2**63}, {"count": 1}, {"level": 1}, {"flag": False}),
        *({"nested": {"a": [1]}}, {"nothing": None}, {"tags": []}, {"a.b": 1.0}, {}),
    ]
    return record | draw.choice(overrides)


def _random_responses(draw: random.Random) -> list[dict]:
    urls = [
        f"{name}/?page={n}"
        for name in ("people", "planets", "persons")
        for n in range(12)
    ]
    responses = []
    for index in range(len(BODIES) + 70):
        url = draw.choice(urls)
        endpoint = draw.choice([url.partition("/")[0]] * 9 + ["people"])
        body = page(
            [_random_fetched_record(draw, endpoint) for _ in range(draw.randrange(5))],
            count=draw.choice([0, 1, 2, 3, "99", 99.0, None]),
            next=draw.choice([*urls, None, 7, "never asked"]),
        )
        status = draw.choice([200] * 12 + [304, 400, 429, 502, None])
        if index < len(BODIES):
            body, status = BODIES[index], 200
        metadata = {
            "endpoint": endpoint,
            "listing_id": draw.randrange(20),
            "page_no": draw.randrange(1, 4),
            "requested_at": datetime(
                2025, 3, draw.randrange(6, 11), 2, draw.choice([15, 30])
            ),
        }
        responses.append(make_response(index, url, body, status, **metadata))
    return responses


def _random_submissions(draw: random.Random) -> list[dict]:
    base_times = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 4, 1),
        datetime(2025, 6, 1),
    ]
    time_offsets = [
        timedelta(seconds=s) for s in (-86400, -1, 0, 0, 1, 86399, 86400, 86401)
    ]
    schemas = [
        *[FILM_COLUMNS] * 8,
        (
            ("notes", "string"),
            ("rating", "int8"),
            (None, None),
            *FILM_COLUMNS,
            ("a,b", "bool"),
        ),
        (*FILM_COLUMNS, ("rating", "float64"), ("notes", "string"), None),
        (("rating", "float64"), *FILM_COLUMNS),
        (("name", None), *FILM_COLUMNS[1:]),
        (
            (" NAME", "string"),
            ("nåme", "string"),
            ("lead_actor", "int64"),
            ("ratings", "int64"),
        ),
        (),
    ]
    ratings = ["0", "-0", "+7", "007", "7", "10", "3", "1"]
    edge_case_ratings = [
        None,
        "",
        "11",
        "-1",
        "7.0",
        "7.",
        " 7",
        "7\n",
        "6.5",
        "1e1",
        "99999999999999999999",
    ]
    submissions = []
    for _ in range(110):
        extra_fields = [
            None,
            [],
            [("notes", draw.choice(TEXTS)), ("notes", "second"), (None, "x")],
        ]
        rows = [
            (
                draw.choice(TEXTS[10:16] * 8 + TEXTS),
                draw.choice(TEXTS[12:14] * 20 + TEXTS),
            )
            + (draw.choice(ratings), draw.choice(extra_fields))
            for _ in range(draw.choice([0, 1, 3, 14, 25]))
        ]
        if draw.random() < 0.3:
            rows.append(
                (_random_text(draw), _random_text(draw), draw.choice(edge_case_ratings))
            )
        if submissions and draw.random() < 0.25:
            rows = draw.choice(submissions)["rows"][::-1]
        submitted_at = draw.choice(base_times) + draw.choice(time_offsets)
        submissions.append(
            {
                "filename": draw.choice(
                    [*KEYS, *KEYS[11:] * 2, *["weekly_picks.csv"] * 12]
                ),
                "submitter": _random_text(draw),
                "submitted_at": submitted_at,
                "received_at": submitted_at
                + draw.choice([timedelta(), timedelta(days=100)]),
                "frame_columns": draw.choice(schemas),
                "rows": rows,
            }
        )
    return submissions


def _random_rule(draw: random.Random, rule_id: int) -> dict:
    return {
        "rule_id": rule_id,
        "table_name": draw.choice(["raw_people"] * 3 + ["raw_planets", "other"]),
        "column_name": draw.choice(
            ["height", "mass", "name", "diameter", "films", "Height"]
        ),
        "value_type": draw.choice(["int", "double", "string", "date"]),
        "required": draw.random() < 0.5,
        "min_value": draw.choice([None, 0.0, 12.0]),
        "max_value": draw.choice([None, 12.0]),
    }
