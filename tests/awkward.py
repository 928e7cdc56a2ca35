"""Generators for small random tables of schema-valid but dirty data.

All companies, people, addresses and malformed responses are synthetic. Values are drawn from
small pools, so that ties, duplicate keys and boundary cases are common.
"""

import json
from datetime import timedelta
from random import Random

from leadmill import schemas
from leadmill.config import ROLES
from tests.support import RUN_TIME, june_datetime

_NAME_STEMS = [
    "northwind",
    "brightpath labs",
    "globex",
    "acme",
    "café müller",
    "𠮷野家 data works",
    "initech systems",
    "umbra staffing",
    "данные плюс",
    "data_co partners",
    "vela robotics",
    "orchard analytics",
    "quill and ink",
    "harbor freight lines",
]
KEYS = [
    stem + suffix
    for stem in _NAME_STEMS
    for suffix in ("", "s", " ai", " ai io", "x ai")
]

_HOSTS = [
    "a.example",
    "B.Example",
    "c.test",
    "d.example",
    "jobs.board.example",
    "Board.example",
    "notboard.example",
    " a.example\t",
    "a b.example",
    "localhost",
    "",
    "\xa0",
    None,
]
_EMAILS = [
    f"{name}@{host}"
    for name in ("ada", "bo", "Cy", "cy")
    for host in ("a.example", "c.test")
]
_TEXTS = [
    "Data Engineer",
    'Analyst, "Senior"',
    "two\nlines\r\n",
    " ",
    "",
    "back\\slash",
    None,
]
_URLS = [
    f"https://board.example/{n}{suffix}"
    for n in range(12)
    for suffix in ("", "?ref=1", "#top")
]
_ERRORS = [None] * 8 + ["", "timeout"]
_MICROSECOND = timedelta(microseconds=1)


def generate_edge_case_tables(seed):
    """Return rows keyed by table, deterministic for a given seed."""
    random = Random(seed)
    builders = {
        schemas.POSTINGS: _generate_postings,
        schemas.COMPANIES: _generate_companies,
        schemas.JOBS: _generate_jobs,
        schemas.CONTACTS: _generate_contacts,
        schemas.RUNS: _generate_runs,
        schemas.ENRICHMENT_RESPONSES: _generate_enrichment_responses,
        schemas.FINDER_RESPONSES: _generate_finder_responses,
        schemas.VERIFICATIONS: _generate_verifications,
        schemas.EXPORT_MANIFEST: _generate_manifest,
        schemas.EXPORT_ACKS: _generate_acks,
    }
    tables = {table: list(build(random)) for table, build in builders.items()}
    for table, rows in tables.items():
        if not table.key:
            rows.extend(random.sample(rows, 3))
        random.shuffle(rows)
    known_emails = [
        None,
        " ADA@a.example　",
        "bo@c.test",
        "bo@c.test",
        "nobody@a.example",
    ]
    tables[schemas.KNOWN_EMAILS] = [{"email": email} for email in known_emails]
    tables[schemas.BLOCKED_DOMAINS] = [
        {"domain": "board.example"},
        {"domain": "D.example"},
    ]
    return tables


def _random_past_time(random):
    days = random.choice([-1, 0, 7, 14, 28, 30, 42, 63, 64, 77, 90, 150])
    return RUN_TIME - timedelta(days=days) + random.choice([0, 0, 1, -1]) * _MICROSECOND


def _random_arrival_time(random):
    return (
        june_datetime(random.randint(2, 5), random.choice([0, 12, 24]))
        - random.choice([0, 0, 1]) * _MICROSECOND
    )


def _random_name_variant(random):
    key = random.choice(KEYS)
    variants = [
        key,
        key,
        key.title() + ", Inc.",
        f"\xa0{key.upper()} Holdings L.L.C.\x1f",
    ]
    return random.choice(variants * 3 + [None, "", " \t", "Group Inc", "---"])


def _generate_postings(random):
    for seq in random.sample(range(-5, 900), 300):
        scraped_at = june_datetime(random.randint(2, 3), random.choice([0, 13, 23]))
        age = (
            timedelta(hours=random.choice([0, 1, 6, 13, 23, 24]))
            + random.randint(-1, 1) * _MICROSECOND
        )
        yield {
            "seq": seq,
            "scraped_at": scraped_at,
            "search_role": random.choice(
                [*ROLES, *ROLES[:1] * 8, "Data Engineer", "a/b=c", ""]
            ),
            "site": random.choice(
                ["linkedin"] * 6 + ["indeed"] * 2 + ["other", "", None]
            ),
            "result_pos": random.randint(0, 9),
            "company": _random_name_variant(random),
            "title": random.choice(_TEXTS),
            "job_url": random.choice([*_URLS, "?x", "", None]),
            "location": random.choice(_TEXTS),
            "country": random.choice(["USA"] * 8 + ["usa", None]),
            "posted_at": random.choice([scraped_at - age] * 9 + [None]),
            "company_site": random.choice(_HOSTS),
        }


def _generate_companies(random):
    for company_id in random.sample(range(1, 60), 40):
        key = random.choice([*KEYS[:40], "", "Not A Key!"])
        yield {
            "id": company_id,
            "name": random.choice([key, key, ""]),
            "normalized_key": key,
            "domain": random.choice(_HOSTS),
            "employee_count": random.choice([None, -1, 5, 5, 50, 900, 2**31 - 1]),
            "industry": random.choice(
                [None, "", "Online tax advice for farms", "tax advice", "!"]
            ),
            "passed_lookup": random.choice(
                ["yes"] * 4 + [None] * 3 + ["no", "Yes", "NO", " yes"]
            ),
            "rejection_reason": random.choice(
                [None, None, "staffing", "job_platform", "Staffing"]
            ),
            "contacts_discovered_at": random.choice(
                [None, None, _random_past_time(random)]
            ),
            "first_seen_at": _random_past_time(random),
            "last_looked_up_at": random.choice(
                [None, _random_past_time(random), _random_arrival_time(random)]
            ),
        }


def _generate_jobs(random):
    for job_id in random.sample(range(1, 500), 200):
        yield {
            "id": job_id,
            "company_id": random.choice(
                [7, random.randint(1, 65), random.randint(1, 65)]
            ),
            "title": random.choice(_TEXTS),
            "url": random.choice([*_URLS[:14], "", None]),
            "location": random.choice(_TEXTS),
            "source": random.choice(["linkedin", "indeed", "", None]),
            "search_role": random.choice([*ROLES[2:5], "", None]),
            "run_timestamp": _random_past_time(random),
        }


def _generate_contacts(random):
    for contact_id in random.sample(range(1, 70), 60):
        yield {
            "id": contact_id,
            "company_id": random.choice(
                [7, *(random.randint(1, 65) for _ in range(5))]
            ),
            "first_name": random.choice(["Ada", "", None]),
            "last_name": random.choice(['van "Dam"', None]),
            "title": random.choice(_TEXTS),
            "email": random.choice(
                [*_EMAILS, *[f"p{contact_id}@a.example"] * 12, "", " ", None]
            ),
            "email_status": random.choice(["ok"] * 5 + ["OK", "invalid", None]),
            "verified_at": random.choice(
                [None, _random_past_time(random), _random_arrival_time(random)]
            ),
            "synced_at": random.choice([None, None, _random_past_time(random)]),
            "external_lead_id": random.choice([None, "old"]),
            "created_at": _random_past_time(random),
        }


def _generate_runs(random):
    for run_id in random.sample(range(1, 20), 12):
        started_at = _random_past_time(random)
        yield {
            "id": run_id,
            "started_at": started_at,
            "finished_at": random.choice([None, started_at, _random_past_time(random)]),
            **{
                counter: random.choice([None, 0, 3]) for counter in schemas.RUN_COUNTERS
            },
            "error": random.choice(_ERRORS),
        }


def _record(random):
    fields = {
        "employee_count": random.choice(
            [10] * 9 + [0, -1, 50, 51, 2**40, 2**70, 12.0, "12", None]
        ),
        "industry": random.choice(["tax advice", 'say "hi"\n', "", None, 7]),
        "domain": random.choice([*_HOSTS, True]),
        **{
            f"is_{kind}": random.choice(
                [False] * 30 + [True, None, 0, 1, "", "no", [], [0], {}]
            )
            for kind in ("staffing", "nonprofit", "educational", "job_platform")
        },
    }
    if random.random() < 0.2:
        del fields[random.choice(list(fields))]
        fields["Domain"] = {"nested": 1}
    payload = json.dumps(fields)
    malformed = [
        payload[:30],
        f"Here it is: {payload}",
        f"{payload} Done.",
        f"[{payload}]",
        "{}",
        "null",
        "",
        None,
    ]
    return random.choice([payload] * 30 + [f"\n {payload}\n", *malformed])


def _generate_enrichment_responses(random):
    for response_id in range(150):
        blocks = [
            {"type": "tool_use", "text": "{}"},
            {"type": "text", "text": _record(random)},
        ]
        yield {
            "response_id": response_id,
            "request_key": random.choice([*KEYS, ""]),
            "stop_reason": random.choice(
                ["end_turn"] * 15 + ["pause_turn", "refusal", None]
            ),
            "content": random.choice(
                [blocks] * 20 + [[None, *blocks * 2], blocks[:1], [], None]
            ),
            "error": random.choice([None] * 10 + _ERRORS),
            "received_at": _random_arrival_time(random),
        }


def _generate_finder_responses(random):
    for response_id in range(160):
        by_domain = random.random() < 0.15
        yield {
            "response_id": response_id,
            "lookup_type": "domain" if by_domain else "company_name",
            "lookup_value": random.choice(_HOSTS[:4] if by_domain else KEYS),
            "category": random.choice(
                ["ceo", "operations", "marketing", "CEO", "finance", None]
            ),
            "email_status": random.choice(["valid"] * 6 + ["Valid", "risky", None]),
            "valid_email": random.choice([*_EMAILS, "unchecked@a.example", "", None]),
            "person_full_name": random.choice([" Ada \x1c van Dam\n", "Bo", " ", None]),
            "person_job_title": random.choice(_TEXTS),
            "error": random.choice(_ERRORS),
            "received_at": _random_arrival_time(random),
        }


def _generate_verifications(random):
    for response_id in range(30):
        yield {
            "response_id": response_id,
            "email": random.choice([*_EMAILS, ""]),
            "result": random.choice(
                ["ok"] * 6 + [" OK\n", "catch_all", "Error", " ", None]
            ),
            "error": random.choice(_ERRORS),
            "received_at": _random_arrival_time(random),
        }


def _generate_manifest(random):
    for run_id in (1, 2, 3):
        for batch_no in (0, 1, 3):
            for idx in random.sample(range(-1, 9), 8):
                contact_id = random.randint(1, 75)
                yield {
                    "run_id": run_id,
                    "batch_no": batch_no,
                    "idx": idx,
                    "contact_id": contact_id,
                }


def _generate_acks(random):
    """Yield acks for the manifest's runs, plus unmatched acks with the ids that later runs will be assigned."""
    for run_id in (1, 2, 3, 18, 19, 20, 21):
        for batch_no in (0, 1, 2):
            entries = [
                {
                    "index": random.choice([*range(-1, 11), None]),
                    "id": random.choice([lead_id, lead_id, None]),
                }
                for lead_id in (f"L{run_id}-{batch_no}-{n}" for n in range(5))
            ]
            yield {
                "run_id": run_id,
                "batch_no": batch_no,
                "created_leads": random.choice(
                    [entries] * 4 + [[None, *entries], [], None]
                ),
                "skipped_count": random.choice([None, 2]),
                "duplicated_leads": random.choice([None, 1]),
                "error": random.choice(_ERRORS),
                "received_at": _random_arrival_time(random),
            }
