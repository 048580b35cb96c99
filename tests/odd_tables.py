"""Generate small versions of all tables with many edge cases, ties, duplicates and hot keys.

All names, posts and malformed lines are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import timedelta

from tests.builders import make_line_rows, make_post, utc, make_xml_row

LARGE_BIGINT = 999_999_999_999_999_999
WORDS = ["the", "The", "of", "data", "spark", "#", "a/b", "é"]
WORDS += ["e\u0301", "straße", "😀", "～", "x\vy", "x\xa0y", "43", "5"]
SEPARATORS = [" "] * 6 + ["  ", "\t", "\f", ", ", "-", "; ", "'", "[", "?!"]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "?!.",
    "#",
    "# # #",
    "\ufeffthe mark",
    "a\x00b",
    "a\u2028b\x85",
    "back\\slash",
]
EDGE_CASE_TEXTS += ["w" * 300, "r1 c2 " * 1100]


def _generate_texts(rng: random.Random, count: int, max_words: int) -> list[str]:
    weights = [1 / rank for rank in range(1, len(WORDS) + 1)]
    return [
        "".join(
            word + rng.choice(SEPARATORS)
            for word in rng.choices(WORDS, weights, k=rng.randint(1, max_words))
        )
        for _ in range(count)
    ]


def _generate_numbered_titles(rng: random.Random) -> list[str]:
    ids = [*range(-3, 150), LARGE_BIGINT, -LARGE_BIGINT, 1 << 40, "007", "-0"]
    titles = [
        f"{rng.choice(ids)}: {text}{rng.choice(['', '', ': the rest'])}"
        for text in _generate_texts(rng, 400, 9)
    ]
    malformed = [
        "",
        "no colon",
        ":",
        ": no id",
        "x1: the",
        " 1: the",
        "+1: the",
        "1.0: the",
        "1\x85: the",
        "١: the",
    ]
    edge_cases = [
        "3:",
        "4::",
        "5::the",
        "6: ",
        "7:THE",
        "8: the,",
        f"{LARGE_BIGINT}9: the",
    ]
    return titles + malformed + edge_cases + ["1: the data of spark"] * 150


def _generate_name_lines(rng: random.Random) -> list[str]:
    first_names = [
        "Ana",
        "Anna",
        "Ana B.",
        "Abel",
        "A.",
        "A. B.",
        "Zoéra T.",
        "Zoera T.",
        "Z.",
        "😀",
    ]
    last_names = ["Costa"] * 4 + [
        "Cosby",
        "costa",
        "Li",
        "Lin",
        "Valdrimek",
        "Costa-Li 0001",
    ]
    full_names = [
        f"{rng.choice(first_names)} {rng.choice(last_names)}" for _ in range(300)
    ]
    pairs = [f"{a},{b}" for a, b in zip(full_names[::2], full_names[1::2])]
    hot_key_pairs = [f"A{i:03}x Costa, Zoéra T. Valdrimek" for i in range(0, 980, 7)]
    chained_pairs = ["Zoéra T. Valdrimek,N0 Far"] + [
        f"N{i} Far,N{i + 1} Far" for i in range(4)
    ]
    edge_cases = ["", ",", ",,,", " ", ",Eva Lund", "A,B,,", "A,B, ", "A,B,C"]
    edge_cases += ["\tEva  Lund\x01", '"Eva Lund"', "Solo,Solo", "1 2", "A."]
    return (
        pairs + hot_key_pairs + chained_pairs + edge_cases + ["Eva\tLund,Eva\xa0Lund"]
    )


def _generate_post_dump(rng: random.Random) -> list[str]:
    dates = [
        None,
        "",
        "unknown",
        "2023-02-30T10:00:00.000",
        "2022-06-01T00:00:00.000",
        "2024-09-29T02:30:00.500",
    ]
    records = [
        make_xml_row(
            Id=rng.choice([*range(1, 60), *range(1000, 1020), None, "", "n/a", "027"]),
            OwnerUserId=rng.choice(
                [27] * 6
                + [-100, -99, 5, 19, 20, "021", 40, 41, 99, 100, None, "", "3.5"]
            ),
            Score=rng.choice([-2, -1, 0, 1, 1, 7, None, "", "1,204"]),
            ViewCount=rng.choice([3, 50, 50, 800, None, "", LARGE_BIGINT * 10]),
            Title=rng.choice([None, "", " a &amp; b ", "😀", "ends in Score="]),
            Body=rng.choice(
                [None, "", " Score=", "&lt;p&gt;a/b; c&lt;/p&gt;&#xA;", "x /> y"]
            ),
            CreationDate=rng.choice(dates),
            LastActivityDate=rng.choice(dates),
        )
        for _ in range(300)
    ]
    thread_rng = random.Random(8)
    for i, line in enumerate(records):
        post_type = thread_rng.choice([1, 2, 2, "02", 3, None, "x"])
        thread_xml = make_xml_row(
            PostTypeId=post_type, ParentId=thread_rng.choice([*range(14), ""])
        )
        records[i] = thread_xml.removesuffix("/>") + line.removeprefix("  <row ")
    malformed = ['<?xml version="1.0"?>', "<posts>", "", "<row ", "<row />"]
    malformed += ['<!-- <row Id="1" /> -->', '<row Id="2" Body="cut']
    edge_cases = [
        '\t<row Id="x" Id="9" OwnerUserId="30"\tScore="1" Score="2" score="3" ParentId="4"/> '
    ]
    return (
        records
        + malformed
        + edge_cases
        + [make_xml_row(Id=70, OwnerUserId=33, Score=LARGE_BIGINT)] * 20
    )


def _generate_user_dump(rng: random.Random) -> list[str]:
    names = [None, "", " ", "Ann", "ann", "É"]
    names += [
        "&amp;lt;",
        "&#39;&#x1F600;&#065;",
        "&#0;&#xD800;&#X41;&nbsp;&#99999999999;&",
    ]
    return ["<users>", '<row Id="20" DisplayName="cut'] + [
        make_xml_row(
            Id=rng.choice([*range(15, 45), "021", None, "x"]),
            DisplayName=rng.choice(names),
            UpVotes=rng.choice([0, 5, 5, 10, -1, None, "", "n/a"]),
        )
        for _ in range(80)
    ]


def _generate_posts(rng: random.Random) -> list[tuple]:
    timestamps = [
        utc(1969, 12, 31, 23),
        utc(2022, 3, 31, 23, 59),
        utc(2022, 12, 31, 12),
        utc(2023, 1, 1),
        utc(2023, 11, 30),
    ]
    delays = [
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=700),
    ]
    posts = []
    for post_id, (title, body) in enumerate(
        zip(_generate_texts(rng, 150, 5), _generate_texts(rng, 150, 12)), 1
    ):
        created = rng.choice(timestamps)
        posts.append(
            make_post(
                post_id,
                owner=rng.choice([27] * 15 + [None, -1, LARGE_BIGINT, *range(15, 45)]),
                score=rng.choice([None, -3, 0, 1, 1, 2, 3, 10, 1 << 33]),
                views=rng.choice([None, None, -1, 0, 5, 5, 900]),
                title=rng.choice([None, "", title, title]),
                body=rng.choice([None, "", f"&lt;p&gt;{body}&lt;/p&gt;", body]),
                created=created,
                active=rng.choice([None, utc(2022, 6, 1), utc(2025, 1, 1)]),
                loaded=created + rng.choice(delays),
            )
        )
    return posts + posts[:10] + posts[10:11] * 80


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    name_lines = _generate_name_lines(rng)
    names = [name for line in name_lines for name in line.split(",")]
    query_texts = [None, "", "?!", "the", "THE", "the the", "data of", "of, DATA"]
    query_texts += ["STRASSE", "sprak", "😁", "#", "w" * 299, "r1 c2 r1"]
    documents = [
        None,
        *EDGE_CASE_TEXTS,
        *map(
            "\r\n".join, zip(_generate_texts(rng, 40, 9), _generate_texts(rng, 40, 9))
        ),
    ]
    return {
        "title_lines": make_line_rows(
            EDGE_CASE_TEXTS[5:]
            + EDGE_CASE_TEXTS
            + _generate_texts(rng, 200, 9)
            + ["The Data of Spark."] * 100
        ),
        "numbered_titles": make_line_rows(_generate_numbered_titles(rng)),
        "abstract_lines": make_line_rows(
            _generate_texts(rng, 200, 30)
            + EDGE_CASE_TEXTS
            + ["all rights of the data " * 9] * 120
        ),
        "name_lines": make_line_rows(name_lines),
        "post_dump": make_line_rows(_generate_post_dump(rng)),
        "user_dump": make_line_rows(_generate_user_dump(rng)),
        "forum_posts": _generate_posts(rng),
        "forum_users": [
            (
                rng.randint(10, 40),
                rng.choice([None, "", " ", "Ann", "É"]),
                rng.choice([None, -5, 0, 5, 10, LARGE_BIGINT]),
            )
            for _ in range(60)
        ],
        "name_judgements": [
            (pair_id, *rng.choices(names, k=2), rng.choice([True, False, None]))
            for pair_id in range(-20, 200)
        ]
        + [(200, "", " ", True)],
        "search_queries": [
            (query_id, text, rng.choice([None, None, "", "spark", "43 5"]))
            for query_id, text in enumerate(query_texts * 2)
        ]
        + [
            (100, "spark the a/b", None),
            (101, "the data st", None),
            (102, "rest x", None),
            (103, "unseen the", None),
        ],
        "name_probes": list(
            enumerate(
                [None, "", "Ana Costa", "Ana Costa", " Ana Costa", "Axel Costa", "Solo"]
            )
        ),
        "documents": [
            (doc_id, text, rng.choice([None, "unknown", "en", "EN", ""]))
            for doc_id, text in enumerate(documents)
        ],
    }
