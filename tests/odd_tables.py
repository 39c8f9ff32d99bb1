"""Small edge-case input tables. All data is synthetic, and much of it is deliberately malformed."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hirestrata.schemas import BATCH_SCHEMA, BOOLEAN, build_schema
from hirestrata.sources.inputs import INPUT_SCHEMAS, input_path
from tests.rows import parse_timestamp

LONG_NAME = "The Very Long Company Name For Harbour Cranes And Ferries"
SEARCHED_COMPANIES = [
    *["Quorvexa Systems Inc."] * 5,
    "QUORVEXA SYSTEMS",
    "Foo Inc.",
    "Foo, Inc",
    "Foo Inc Ltd",
    "Foo Corp ",
    "Inc",
    "Bar\tLLC",
    "Bar Ltd",
    "Bar Ltd\n",
    "Génie 100%/Edge Corporation",
    "",
    " inc",
    "NaN",
    "😀 Labs",
    "～ Labs",
    LONG_NAME,
]
EMPLOYERS = [
    None,
    "",
    " ",
    "Foo",
    "Fo",
    "Fooo Inc",
    "Baz",
    "quorvxa sistems",
    "Genie 100%/Edge",
    "😁 Labs",
    "Agency",
    "nan",
    LONG_NAME.replace("Very", "Vry") + "s",
    LONG_NAME[3:],
]
TITLES = [
    None,
    "",
    "QA",
    "abc",
    "😀😀😀",
    "    ",
    "nan",
    "Director, Data",
    "Sr. Developer",
    "Sr Developer",
    "SR. CLOUD ENGINEER",
    "Network Planner (non-remote)",
    "Security Guard",
    "Analyste en SÉCURITÉ",
    "Head of Q++ Product",
    "Retail Sales",
    "IT Analyst",
    "Nurse",
    "Senior Nurse",
    "Support Manager",
    "データ分析担当",
    "ai²ai ai",
    "Tester " + "x" * 1200 + " lead",
]
LOCATIONS = [
    None,
    "",
    ",North",
    " Dunfleet , East",
    "Dunfleet",
    "dunfleet",
    "\tYalmere,",
    "REMOTE, Norvessia",
    "NAN",
]
DESCRIPTIONS = [
    None,
    "",
    "nano",
    "Q++ and .VEX, Brewlang Script",
    "q+++ x.vex brewlang scripts",
    "SERPIK\nserpik é-QL éQL",
    "data data modeling",
    "\\E $1 (a|b)",
    "z" * 493 + " Serpik",
    "…" * 499,
]
SALARIES = [
    None,
    None,
    float("nan"),
    float("inf"),
    0.0,
    -0.0,
    -5.0,
    25.5,
    5e4,
    5e4,
    6e4,
    72500.25,
    9e4,
    1.2e5,
    9e5,
]
# Timestamps on rule boundaries, including a DST gap and a DST overlap in the test time zone.
BOUNDARY_TIMESTAMPS = [
    "2026-01-01",
    "2026-01-15",
    "2026-03-17",
    "2025-12-31 23:59:59.999999",
    "2026-03-08 02:30",
    "2025-11-02 01:30",
    "2026-03-01 02:30",
    "2026-02-06 02:30",
    "2026-03-02",
]
CREATED_TEXTS = [
    None,
    "",
    "nan",
    "recently",
    "2026",
    "2026-02-30T10:00:00Z",
    "2026-03-01",
    "2026-03-08T02:30:00",
    "2026-03-31T23:30:00-05:00",
    "2026-03-01T00:10:00+0530",
    "2026-02-01T10:20:30.123456Z",
    "2026-02-01T10:20Z",
]
BAD_BODIES = [
    None,
    "",
    "<html>busy</html>",
    "null",
    "[]",
    '{"results": [{"id": "1"}',
    '{"results": [{"id": "1"}]} and more',
    '{"results": []}',
    '{"results": null}',
    '{"results": {"id": "1"}}',
    '{"Results": [{"id": "1"}]}',
    "{}",
]
RULES = [
    ("capability", "", False, "never"),
    ("capability", "security guard", True, "other"),
    ("capability", "Sécur", False, "security"),
    ("capability", "Q++", True, "engineering"),
    ("capability", "AI", True, "data_ai"),
    ("capability", "ai", False, "gtm"),
    ("capability", "data", True, "data_ai"),
    ("capability", "cloud", True, "cloud_infra"),
    ("capability", "cloud", True, "engineering"),
    ("capability", "net", False, "networking"),
    ("capability", "network", False, "Networking"),
    ("capability", " analyst", True, "product"),
    ("Capability", "nurse", True, "ignored"),
    ("seniority", "Sr", True, "Senior"),
    ("seniority", "sr.", True, "Senior"),
    ("seniority", "lead", True, "Senior"),
    ("seniority", "cto", True, "Executive"),
    ("seniority", "it's", False, "Mid"),
]
TERMS = [
    ("", "nothing"),
    ("Q++", "Q++"),
    (".VEX", ".VEX"),
    ("Brewlang", "Brewlang"),
    ("brewlang script", "Brewlang Script"),
    ("script", "scripting"),
    ("Serpik", "Serpik"),
    ("SERPIK", "Serpik"),
    ("Serpik", "scripting"),
    ("QL", "QL"),
    ("data modeling", "modeling"),
    ("data data", "data"),
    ("\\E", "escape"),
    ("(a|b)", "choice"),
    (" and", "and"),
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in (
        INPUT_SCHEMAS
        | {"posting_batch": build_schema(BATCH_SCHEMA, salary_is_predicted=BOOLEAN)}
    ).items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, input_path(data_dir, name))
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "raw_job_postings": _generate_bronze_rows(rng),
        "api_pages": _generate_pages(rng),
        "api_page_archive": _generate_pages(random.Random(seed + 1)),
        "posting_batch": [
            _generate_posting(rng)
            | {
                "fetch_seq": index,
                "job_id": rng.choice(
                    [None, "nan", "NAN", *map(str, range(440, 560, 3))]
                ),
                "created": rng.choice(CREATED_TEXTS),
                "extracted_at": rng.choice(
                    [
                        _generate_timestamp(rng),
                        parse_timestamp("2026-04-02") + timedelta(seconds=index),
                    ]
                ),
                "salary_is_predicted": rng.choice([None, True, False]),
            }
            for index in range(90)
        ],
        "tracked_companies": [
            {"company_seq": 3 * index, "company_name": name}
            for index, name in enumerate([*SEARCHED_COMPANIES[:3:-1], "Silent"])
            if name != "Foo, Inc"
        ]
        + [{"company_seq": 1, "company_name": "Foo Inc."}],
        "title_labels": [
            {
                "label_id": index,
                "job_title": rng.choice(TITLES),
                "capability_label": rng.choice(
                    [None, "data_ai", "product", "other", "security"]
                ),
                "seniority_label": rng.choice([None, "Mid", "Senior"]),
                "labelled_at": _generate_timestamp(rng),
            }
            for index in range(80)
        ],
        "title_rules": [
            dict(zip(INPUT_SCHEMAS["title_rules"].names, (index - 3, *rule)))
            for index, rule in enumerate(RULES)
        ][::-1],
        "skill_terms": [{"term": term, "skill": skill} for term, skill in TERMS * 2],
    }


def _generate_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.15:
        return parse_timestamp(rng.choice(BOUNDARY_TIMESTAMPS))
    start = rng.choice(["2024-11-01", "2025-10-15", "2025-12-20"])
    return parse_timestamp(start) + timedelta(seconds=rng.randrange(90 * 86400))


def _generate_posting(rng: random.Random) -> dict:
    searched_company = rng.choice(SEARCHED_COMPANIES)
    usual_employer = SEARCHED_COMPANIES[SEARCHED_COMPANIES.index(searched_company) - 1]
    return {
        "company_name_searched": searched_company,
        "job_title": rng.choice(TITLES),
        "company": rng.choice([usual_employer] * 2 + EMPLOYERS),
        "location": rng.choice(LOCATIONS),
        "description": rng.choice(DESCRIPTIONS),
        "salary_min": rng.choice(SALARIES),
        "salary_max": rng.choice(SALARIES + SALARIES[-4:] * 3),
        "contract_type": rng.choice([None, "permanent", "", "nan"]),
        "category": rng.choice([None, "nan", " ", *"abcdefghijÉ"]),
        "created": rng.choice([None, *[_generate_timestamp(rng)] * 9]),
        "extracted_at": rng.choice(
            [
                parse_timestamp("1970-01-01"),
                parse_timestamp("2000-01-01"),
                *[_generate_timestamp(rng)] * 30,
            ]
        ),
    }


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    job_ids = [None, "", "nan", *map(str, range(500))]
    rows = [
        _generate_posting(rng) | {"job_id": rng.choice(job_ids + [None] * 30)}
        for _ in range(900)
    ]
    hot_key_row = _generate_posting(rng) | {"job_id": "hot", "salary_min": float("nan")}
    for minutes in range(0, 4000, 13):
        title = rng.choice([None, "Cook", *["Chef de cuisine"] * 6])
        rows.append(
            hot_key_row
            | {
                "job_title": title,
                "extracted_at": parse_timestamp("2025-12-30 12:00")
                + timedelta(minutes=minutes),
            }
        )
    rows = list({(row["job_id"], row["extracted_at"]): row for row in rows}.values())
    rows += rng.choices(rows, k=120)
    rng.shuffle(rows)
    return rows


def _generate_api_result(rng: random.Random) -> object:
    entry = {
        "id": rng.choice(
            [None, "nan", "NaN", *range(470, 540), *map(str, range(470, 540))]
        ),
        "title": rng.choice(TITLES),
        "company": rng.choice(
            [None, "text", {}, *[{"display_name": rng.choice(EMPLOYERS)}] * 9]
        ),
        "location": {"area": ["x"], "display_name": rng.choice(LOCATIONS)},
        "description": rng.choice(DESCRIPTIONS),
        "salary_min": rng.choice([None, "negotiable", "nan", 50000, 61000.5, True]),
        "salary_max": rng.choice([None, {"amount": 1}, "70000", 9e4]),
        "category": {"label": "Roles", "Label": "wrong"},
        "created": rng.choice(CREATED_TEXTS),
        "ID": "wrong",
    }
    return rng.choice(
        [
            None,
            7,
            *[{key: value for key, value in entry.items() if rng.random() < 0.9}] * 40,
        ]
    )


def _generate_pages(rng: random.Random) -> list[dict]:
    rows = []
    run_starts = [
        "2026-03-08 01:55",
        "2026-03-27 06:00",
        "2026-03-27 23:50",
        "2026-04-03",
        "2026-04-10",
    ]
    for run_id, start in enumerate(run_starts):
        fetched_at = parse_timestamp(start)
        for name in rng.sample(sorted(set(SEARCHED_COMPANIES)), 12):
            last_page = rng.choice([1, 2, 2, 3, 4, 13])
            for page_no in range(1, last_page + 1):
                fetched_at += timedelta(seconds=20, microseconds=1)
                results = [
                    _generate_api_result(rng)
                    for _ in range(rng.randint(1, 6) * (page_no < last_page))
                ]
                body = json.dumps({"results": results}, indent=rng.choice([None, 1]))
                row = {
                    "run_id": run_id,
                    "company_name_searched": name,
                    "page_no": page_no,
                    "fetched_at": fetched_at,
                }
                row["http_status"] = rng.choice([None, 400, 399, *[200] * 50])
                row["body"] = rng.choice(BAD_BODIES) if rng.random() < 0.12 else body
                rows += [row] * rng.choice([0, 2, *[1] * 30])
    return rows
