"""Small input tables with edge-case rows and skewed key distributions.

All data is synthetic, including the credentials and the intentionally malformed files.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta
from html import escape
from random import Random

from tests import markup_samples as samples

BOM = "\N{BYTE ORDER MARK}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
SITES = ["kakaomap", "navermap", "diningcode"]
UNSAFE_SITE_NAME = "../odd site=%41"

TEXTS = [
    *(
        "",
        " ",
        "\xa0",
        "\N{ZERO WIDTH SPACE}",
        "null",
        "#1",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        "a\r\nb",
        "a\rb",
        "\n",
    ),
    *(
        "Tasty BREAD 🍞",
        f"{WIDE_SPACE}warm \t bread\x1f",
        "더더보기보기",
        "Éclair ＯＫ 4,500원",
        "~",
        "\U0010fffd",
        "＠",
    ),
]
RATINGS = [
    *(
        "1",
        "2",
        "2.0",
        "3.5",
        "4",
        "4.0",
        "4.5",
        "5",
        "5.0",
        "0",
        "05",
        "",
        None,
        "nan",
        "-NaN",
        "-Infinity",
        "45",
    ),
    *(
        "4.",
        ".5",
        "４",
        "٤.٥",
        "1_0",
        "1__0",
        "4d",
        "0x1p2",
        "2e23",
        "1E-7",
        "4.5\n",
        " 3 ",
        "-0",
        "5점 만점에 4",
    ),
]
SCORES = [
    "5점",
    "4.5 점",
    " ３점\n",
    "-nan",
    "inf점",
    "2e23",
    "1.25e-7",
    "0.1234567890123456",
    "12345678",
    "1_0",
]
DATES = [
    *(
        "2024.09.05.",
        "2024. 9. 5.",
        "2024년 10월 5일 토요일",
        "2024.11.30.",
        "2024.12.31.",
        "2025.01.01.",
        "2025.03.02.",
    ),
    *(
        "2024.02.29.",
        "2023.02.29.",
        "2024.1.123",
        "0000.01.01.",
        "어제",
        "3월 12일",
        "2월29일",
    ),
    *(" 2024.09.05.", "3일  전", "", None),
]
TAGS = [
    *(
        ("점심에 방문", "점심에 방문"),
        ("예약 후 방문", " 예약 후 방문 "),
        ("예약 없이 이용", "예약 없이 이용"),
    ),
    *(
        ("대기 시간 10분", "10분"),
        ("대기 시간", None),
        ("나들이", "나들이"),
        (None, None),
        ("*", "*"),
    ),
]
EMAILS = [
    *(f"user{n}@example.com" for n in range(12)),
    "User1@example.com",
    "USER1@example.com",
    "누구@example.org",
]
EMAIL_VARIANTS = [
    *(
        "user1@EXAMPLE.com",
        f"{WIDE_SPACE}user2@example.com\n",
        '"Doe, J" < user3@example.com > ',
    ),
    *("<user4@example.com>", "Name <>", "user5@example.com>"),
    *(
        "PostMaster@Example.com",
        "a..b@example.com",
        "a@host",
        "a@shop.TEST",
        "a@test.testing",
        "a@-b.com",
        "a@b-.com",
    ),
    *(
        "a@b.c0",
        "a@b.0c",
        "a@@b.com",
        "",
        "a b@example.com",
        "o'x+{y}@a.b.example",
        "a@bücher.example",
        "a@b.com.",
    ),
    *(f"{'a' * n}@example.com" for n in (64, 65)),
    *(f"a@{'b' * n}.com" for n in (63, 64)),
    *(f"a@{'b' * 63}.{'c' * 63}.{'d' * 63}.{'e' * n}" for n in (60, 61)),
]
INTERNATIONAL_EMAIL_VARIANTS = [
    *(
        "josé@bücher.example",
        "jose\u0301@BU\u0308CHER。example",
        "josé@xn--bcher-kva.example",
        "José@bücher.example",
    ),
    *(
        "user1@ｅｘａｍｐｌｅ.com",
        "ｕser1@example.com",
        "INFO@faß.example",
        "\U0001fae8@example.com",
        "=\u0338@example.com",
    ),
    *(
        "a\u200b@example.com",
        "a@exam\u00adple.com",
        "\u0301a@example.com",
        "a\u037e@example.com",
        "a@ta--vo.example",
    ),
    *(
        "e\u0301" * 33 + "@example.com",
        "a@😋.example",
        "a@bücher.example.",
        "a＠bücher.example",
        "@bücher.example",
    ),
]
PASSWORDS = ["pw-a", "pw-a", "PW-A", "", " pw-a", '"\\\n🔑']
OPS = ["login"] * 12 + ["register"] * 4 + ["update_password"] * 2 + ["delete", "LOGIN"]
MALFORMED_JSON = [
    *(
        None,
        "",
        " ",
        "null",
        "[]",
        '"text"',
        "12",
        "{",
        "{} {}",
        "{}]",
        '{},"end":{}',
        "{'a':1}",
    ),
    *(
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\t"}',
        '{"a":{"b":"\\q"}}',
        BOM + "{}",
        '{}},"x":{"y":1',
        " {\n} ",
    ),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    log_tables = {
        "snapshots": _snapshots(rng),
        "review_items": _review_items(rng),
        "load_rounds": _load_rounds(rng),
        "saved_reviews": _saved_reviews(rng),
        "user_requests": _user_requests(rng),
        "user_commands": _user_commands(rng),
    }
    for rows in log_tables.values():
        rows += rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * 20
        rng.shuffle(rows)
    return {
        **log_tables,
        "site_specs": _site_specs(),
        "crawl_runs": _crawl_runs(rng),
        "export_files": _export_files(rng),
        "user_accounts": [
            _account(rng, email) for email in EMAILS[1::2] + EMAILS[-3::2]
        ],
        "user_store_files": _user_store_files(rng),
        "intl_requests": _user_requests(rng, INTERNATIONAL_EMAIL_VARIANTS * 3) * 2,
    }


def _random_timestamp(rng, days=12, step_minutes=30):
    """Return a random timestamp in coarse steps to produce ties. The range starts in some time zones' DST gap."""
    return datetime(2025, 3, 9, 2) + timedelta(
        minutes=step_minutes * rng.randrange(days * 1440 // step_minutes)
    )


def _random_markup(rng):
    fragments = [
        "<br>",
        " <br/> ",
        "<!-- <li> -->",
        "<b>bold </b>",
        "<span hidden>unseen<br></span>",
        "&nbsp;&amp;amp;",
    ]
    fragments += [
        '<span class="btn_more"> 더<i>보기</i></span>',
        "<script>'</p>'</script>",
        "<style>p>b{}</style>",
    ]
    return "".join(
        rng.choice([escape(rng.choice(TEXTS)), rng.choice(fragments)])
        for _ in range(rng.randrange(5))
    )


def _page(rng, site, loaded_items):
    date = rng.choice(DATES[:2] + DATES[-4:-1])
    rating = rng.choice(RATINGS) or ""
    if site == "kakaomap":
        loaded_items += [
            samples.kakaomap_item(_random_markup(rng), date, rating)
            for _ in range(rng.choice([0, 0, 0, 3]))
        ]
        return samples.kakaomap_page(rng.sample(loaded_items, len(loaded_items)))
    if site == "navermap":
        tags = [
            f"{span or ''}<em>{em}</em>" if em else span or ""
            for span, em in rng.choices(TAGS, k=4)
        ]
        loaded_items.append(
            samples.navermap_item(
                _random_markup(rng), rng.choice(DATES[1:3]), rating, tags
            )
        )
        return samples.navermap_page(
            loaded_items, rng.choice([True, True, False, None])
        )
    if site == "diningcode":
        score = rng.choice(SCORES * 3 + [None, "4점점", ""])
        loaded_items.append(
            samples.diningcode_item(
                _random_markup(rng) or None, rng.choice([date] * 20 + [None]), score
            )
        )
        button_state = {0: None, 1: False}.get(len(loaded_items[-1]) % 9, True)
        return samples.diningcode_page(
            loaded_items, rng.choice([True] * 6 + [False, False, None]), button_state
        )
    body = f"<div><q>{_random_markup(rng)}</q><article><q>x</q></article></div>"
    loaded_items.append(f"<article><small>{date}</small>{body}</article>")
    return f'<main id="posts">{"".join(loaded_items)}</main>'


def _snapshots(rng):
    rows = []
    for run_id in range(70):
        site = (
            SITES[run_id % 3]
            if run_id < 60
            else ["board", UNSAFE_SITE_NAME, "refused", "Kakaomap", ""][run_id % 5]
        )
        loaded_items = []
        seq = rng.choice([0, 0, 0, 2, 997])
        for _ in range(40 if run_id < 3 else rng.randint(1, 12)):
            html = _page(rng, site, loaded_items)
            html = rng.choice(
                [html] * 20
                + [None, "", "<p>blocked", html[: html.rfind("</span>")] + "<b>"]
            )
            rows += [
                {
                    **samples.run_snapshots(site, run_id, [html], seq)[0],
                    "captured_at": _random_timestamp(rng),
                }
            ]
            seq += rng.choice([1, 1, 1, 3])
    kakaomap_pages = [
        samples.kakaomap_page(map(samples.kakaomap_item, range(n)))
        for n in (499, 499, 502, 510)
    ]
    navermap_pages = [
        samples.navermap_page(map(samples.navermap_item, range(n)))
        for n in (569, 570, 571)
    ]
    return (
        rows
        + samples.run_snapshots("kakaomap", 99, kakaomap_pages)
        + samples.run_snapshots("navermap", 100, navermap_pages)
    )


def _site_specs():
    columns = "site item_selector rating_selector date_selector content_selector drop_empty dedup_keys".split()
    specs = [
        (
            "board",
            " MAIN#posts>article ",
            None,
            "small",
            "main div q",
            True,
            ["content", None, "title"],
        ),
        (UNSAFE_SITE_NAME, "#posts article", "b", None, "q", False, None),
        ("refused", "article:first-child", None, None, "q", False, []),
    ]
    return [dict(zip(columns, spec)) for spec in specs]


def _crawl_runs(rng):
    return [
        {
            "run_id": n,
            "site": SITES[n % 3],
            "place_id": n % 37,
            "url": f"u{n}",
            "started_at": _random_timestamp(rng, 90, 7200),
        }
        for n in range(110)
        if n % 11 != 5 and not 60 <= n < 62
    ] + [
        {
            "run_id": 61,
            "site": UNSAFE_SITE_NAME,
            "place_id": 1,
            "url": "",
            "started_at": _random_timestamp(rng),
        }
    ]


def _review_items(rng):
    def random_nullable_array(values):
        return rng.choice(
            [None, *[rng.choices(values, k=rng.randrange(5)) for _ in range(9)]]
        )

    nodes = [
        {
            "node_text": text,
            "kind": rng.choice(["text"] * 4 + ["hidden", "button", None]),
        }
        for text in TEXTS
    ]
    nodes += [None, {"node_text": None, "kind": "button"}] + [
        {"node_text": None, "kind": "br"}
    ] * 5
    content_arrays = [random_nullable_array(nodes) for _ in range(60)]
    return [
        {
            "run_id": run_id,
            "snapshot_seq": n // 5,
            "item_pos": n % 5,
            "site": (SITES + ["other"])[run_id % 4],
            "place_id": run_id % 3,
            "captured_at": _random_timestamp(rng),
            "rating_texts": random_nullable_array(RATINGS + SCORES * 3),
            "date_texts": random_nullable_array(DATES[:1] + DATES[2:3] + DATES[-4:]),
            "content_nodes": rng.choice(content_arrays),
            "visit_tags": random_nullable_array(
                [None, *({"span_text": span, "em_text": em} for span, em in TAGS)]
            ),
        }
        for run_id in range(24)
        for n in range(120 if run_id < 3 else rng.randint(1, 8))
    ]


def _load_rounds(rng):
    rows = []
    for run_id in range(48):
        seq = rng.choice([0, 0, 990])
        logged_at = _random_timestamp(rng)
        is_long_run = run_id < 4
        for n in range(150 if is_long_run else rng.randint(1, 20)):
            rows.append(
                {
                    "run_id": run_id,
                    "snapshot_seq": seq,
                    "site": (SITES + ["other"])[run_id % 4],
                    "logged_at": logged_at,
                    "n_items": rng.choice([n * (4 if is_long_run else 40), 569, None]),
                    "n_new": rng.choice(
                        [0, 8, 9] if is_long_run else [0] * 8 + [None, -3, 1, 250]
                    ),
                    "more_visible": rng.choice(
                        [True] * (12 if is_long_run else 3) + [False, None]
                    ),
                }
            )
            seq += rng.choice([1] * 9 + [4])
            logged_at += timedelta(microseconds=rng.randint(-(10**5), 10**7))
    return rows


def _saved_reviews(rng):
    duplicate_texts = [f"a long text that is pasted {n}" for n in range(5)] + [
        "nineteen letters here!",
        "twenty letters are here",
    ]
    rows = []
    for run_id in range(90):
        listing = {
            "site": rng.choice(SITES * 5 + ["other"]),
            "place_id": rng.choice([0, 0, 1, rng.randrange(9)]),
        }
        saved_at = _random_timestamp(rng, 12, 1440)
        for row_no in range(80 if run_id == 0 else rng.randint(1, 12)):
            whitespace_variant = rng.choice(duplicate_texts).replace(
                " ", rng.choice(["", " ", "\n"])
            )
            rows.append(
                {
                    **listing,
                    "run_id": run_id,
                    "row_no": row_no,
                    "saved_at": saved_at + timedelta(seconds=rng.choice([0, 0, 0, 1])),
                    "rating": rng.choice(RATINGS[:11] * 4 + RATINGS),
                    "date_text": rng.choice(DATES[:1] * 15 + DATES),
                    "content": rng.choice(TEXTS + [None] + [whitespace_variant] * 6),
                    **{
                        name: rng.choice(TAGS)[1]
                        for name in ("visit_time", "reservation", "wait_time")
                    },
                }
            )
    chained_place_ids = rng.sample(range(-20, 0), 20)
    for n, place_id in enumerate(chained_place_ids):
        for edge_id in (n, n + 1):
            text = f"link number {edge_id} of one long chain"
            rows.append(
                {
                    **rows[0],
                    "run_id": 200 + n,
                    "row_no": edge_id,
                    "place_id": place_id,
                    "content": text,
                }
            )
    return rows


def _export_files(rng):
    def generate_csv_body(site):
        header = ["rating", "date", "content"] + [
            "visit_time",
            "reservation",
            "wait_time",
        ] * (site == "navermap")
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL])
        )
        writer.writerows(
            [
                header,
                *(rng.choices(TEXTS, k=len(header)) for _ in range(rng.randrange(5))),
            ]
        )
        text = rng.choice(["", BOM, BOM, BOM + "\n"]) + buffer.getvalue()
        edge_case_suffixes = [
            "",
            "\n\r\n",
            "1,2\n",
            '1,2,"open',
            '1,2,a"b\n',
            '1,2,"a"b\n',
            '""\n',
            ",,",
            "1,2,a\rb\n",
            " \n",
        ]
        body_variants = [
            None,
            "",
            BOM,
            BOM * 2 + text,
            text.upper(),
            text.replace("\r\n", "\n").removesuffix("\n"),
        ]
        return rng.choice(
            [text] * 4
            + [text + suffix for suffix in edge_case_suffixes]
            + body_variants
        )

    sites = rng.choices(SITES * 5 + ["other"], k=120)
    files = [{"site": site, "body": generate_csv_body(site)} for site in sites]
    long_field = 'a""\n' * 30_000
    files.append(
        {
            "site": "kakaomap",
            "body": f'rating,date,content\n5,,"{long_field}"\n' + "4,,b\n" * 5_000,
        }
    )
    return [
        {
            **file,
            "run_id": n,
            "place_id": n % 4,
            "file_name": "f.csv",
            "written_at": _random_timestamp(rng),
        }
        for n, file in enumerate(files)
    ]


def _account(rng, email):
    return {
        "email": email,
        "password": rng.choice(PASSWORDS),
        "username": rng.choice(TEXTS[:2] + TEXTS[11:15]),
    }


def _json_object(rng, fields):
    """Serialize fields as a JSON object, occasionally with a missing, wrongly typed, duplicate or extra field."""
    members = [
        (key, json.dumps(value, ensure_ascii=rng.random() < 0.5))
        for key, value in fields.items()
    ]
    if rng.random() < 0.25:
        edge_case_values = [
            "null",
            "1",
            "1e999",
            "true",
            '["s"]',
            '{"email":"a@b.cd","email":2}',
            '"s"',
        ]
        extra_member = rng.choice([*fields, "Email", "extra"]), rng.choice(
            edge_case_values
        )
        members.insert(rng.randint(0, len(members)), extra_member)
    if rng.random() < 0.05:
        members.pop(rng.randrange(len(members)))
    return (
        "{" + ", ".join(f"{json.dumps(key)}: {value}" for key, value in members) + "}"
    )


def _user_store_files(rng):
    def generate_entry(email):
        edge_case_values = [
            "null",
            "{}",
            "{ }",
            "[]",
            '"{}"',
            "0",
            json.dumps(_account(rng, email.upper())),
        ]
        return f"{json.dumps(email)}: {rng.choice([_json_object(rng, _account(rng, email))] * 20 + edge_case_values)}"

    stores = [
        "{"
        + ",".join(map(generate_entry, rng.choices(EMAILS[2:], k=rng.randrange(7))))
        + "}"
        for _ in range(40)
    ]
    bodies = stores + MALFORMED_JSON + [max(stores, key=len)[:-1]]
    return [
        {"file_id": n, "saved_at": _random_timestamp(rng, 3, 1440), "body": body}
        for n, body in enumerate(bodies)
    ]


def _fields(rng, emails):
    return {
        **_account(rng, rng.choice(emails + EMAILS[:1] * (len(emails) // 2))),
        "new_password": rng.choice(PASSWORDS),
    }


def _user_requests(rng, email_variants=EMAIL_VARIANTS):
    bodies = [
        _json_object(rng, _fields(rng, EMAILS * 3 + email_variants)) for _ in range(600)
    ] + MALFORMED_JSON
    rng.shuffle(bodies)
    return [
        {
            "seq": n**3 - 1000,
            "received_at": _random_timestamp(rng, 1, 5),
            "op": rng.choice(OPS),
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]


def _user_commands(rng):
    rows = []
    for n in range(900):
        issued_at = _random_timestamp(rng, 1, 15) + timedelta(
            days=n // 75 * rng.choice([3, 3, 3, 2])
        )
        arrived_at = datetime(2025, 3, 9) + timedelta(
            hours=n // 3 + rng.choice([0] * 12 + [2, 200])
        )
        fields = {
            key: value
            for key, value in _fields(rng, EMAILS).items()
            if rng.random() > 0.02
        }
        rows.append(
            {
                "seq": n**3 - 1000,
                "issued_at": issued_at,
                "arrived_at": arrived_at,
                "op": rng.choice(OPS),
                **fields,
            }
        )
    return rows
