"""A small test dataset whose expected results were computed by hand. All names and addresses are synthetic."""

import json

from leadmill import schemas
from tests.support import june_datetime


def posting(seq, company, day=2, **more):
    """Build a job posting row that passes the search filter."""
    return {
        "seq": seq,
        "scraped_at": june_datetime(day, 13),
        "search_role": "data engineer",
        "site": "linkedin",
        "result_pos": seq,
        "company": company,
        "job_url": f"https://board.example/{seq}",
        "country": "USA",
        "posted_at": june_datetime(day, 9),
        **more,
    }


def company(company_id, name, lookup_result=None, **more):
    return {
        "id": company_id,
        "name": name,
        "normalized_key": name.lower(),
        "passed_lookup": lookup_result,
        "first_seen_at": june_datetime(1, minutes=company_id),
        **more,
    }


def make_contact(contact_id, company_id, email, **more):
    return {
        "id": contact_id,
        "company_id": company_id,
        "email": email,
        "email_status": "ok",
        "created_at": june_datetime(1),
        **more,
    }


def make_enrichment_response(response_id, key, payload, **more):
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "response_id": response_id,
        "request_key": key,
        "stop_reason": "end_turn",
        "content": [{"type": "text", "text": text}],
        "received_at": june_datetime(2),
        **more,
    }


def make_finder_response(response_id, lookup_value, email, **more):
    return {
        "response_id": response_id,
        "lookup_type": "domain" if "." in lookup_value else "company_name",
        "lookup_value": lookup_value,
        "category": "ceo",
        "email_status": "valid",
        "valid_email": email,
        "person_full_name": "Ada van Dam",
        "received_at": june_datetime(2),
        **more,
    }


def make_verification(response_id, email, result="ok", **more):
    return {
        "response_id": response_id,
        "email": email,
        "result": result,
        "received_at": june_datetime(2),
        **more,
    }


def make_ack(run_id, batch_no, *created_leads, **more):
    leads = [{"index": index, "id": lead_id} for index, lead_id in created_leads]
    return {
        "run_id": run_id,
        "batch_no": batch_no,
        "created_leads": leads,
        "received_at": june_datetime(3),
        **more,
    }


_FIRST_SCRAPE_NAMES = [
    "Northwind",
    "NorthwindAI",
    "NorthwindAIIO",
    "Globex, Inc.",
    "GLOBEX",
    "Initech LLC",
    " Acme ",
    "Acmes",
    "Group Inc",
    None,
]

TABLES = {
    schemas.POSTINGS: [
        posting(seq, name) for seq, name in enumerate(_FIRST_SCRAPE_NAMES, 1)
    ],
    schemas.COMPANIES: [
        company(1, "NorthwindAI"),
        company(2, "Globex", "yes", domain="globex.example"),
        company(3, "Initech", "no"),
    ],
    schemas.ENRICHMENT_RESPONSES: [
        make_enrichment_response(
            1, "northwind", {"employee_count": 50, "domain": "Northwind.Example"}
        ),
        make_enrichment_response(
            2, "acme", {"employee_count": 12, "domain": "jobs.board.example"}
        ),
        make_enrichment_response(
            3, "acmes", {"employee_count": 12}, stop_reason="refusal"
        ),
    ],
    schemas.FINDER_RESPONSES: [
        make_finder_response(1, "northwind.example", "ada@northwind.example"),
        make_finder_response(
            2, "globex.example", "bo@globex.example", person_full_name="Bo"
        ),
        make_finder_response(3, "Acme", "cy@acme.example"),
    ],
    schemas.VERIFICATIONS: [
        make_verification(1, "ada@northwind.example"),
        make_verification(2, "bo@globex.example", " OK "),
        make_verification(3, "cy@acme.example", "catch_all"),
    ],
    schemas.BLOCKED_DOMAINS: [{"domain": "board.example"}],
}
