"""Builders for small inputs. All countries, pages and answers here are made up for the tests."""

import json
from datetime import datetime, timedelta

REGIONS = [
    {"line_no": line_no, "name": name, "alpha_3": code, "region": region}
    for line_no, (name, code, region) in enumerate(
        [
            ("Aland", "ALA", "North"),
            ("Borvia", "BOR", "North"),
            ("Côte & Cape", "COT", "South"),
            ("Dunia", "DUN", ""),
            ("Aland", "ALX", "West"),
            ("Borvia Minor", "BOR", "East"),
            ("Esk", "", None),
            (None, "NUL", "South"),
        ],
        start=1,
    )
]

HEADER_ROWS = """
<tr class="top static-row-header"><th rowspan="2">Country/Territory</th>
<th colspan="2"><sup><a href="#n">[1]</a></sup><a href="/a">Fund</a></th>
<th colspan="2"><a href="/b">Bank &amp; Co</a></th><th colspan="2">No link</th></tr>
<tr class="static-row-header"><th>Forecast</th><th>Year</th><th>Estimate</th><th>Year</th>
<th>Estimate</th><th>Year</th></tr>
"""


def make_timestamp(day: float) -> datetime:
    """Return the timestamp ``day`` days after 2025-01-01."""
    return datetime(2025, 1, 1) + timedelta(days=day)


def make_table_row(*cells) -> str:
    return "<tr>" + "".join(f"\n<td>{cell}</td>" for cell in cells) + "</tr>"


def country(name: str, gdp=None) -> str:
    """Build a well-formed HTML row with ``gdp`` as the first source's value (missing if None)."""
    first_source_cells = ["—"] if gdp is None else [gdp, 2025]
    return make_table_row(name, *first_source_cells, "1,000", 2023, "—")


def make_page_html(
    *country_rows: str, world: str = country("World", "1,000,000")
) -> str:
    unrelated_table = f'<table class="wikitable">{make_table_row("decoy")}</table>'
    content = HEADER_ROWS + world + "".join(country_rows)
    return f'<html>{unrelated_table}<table class="sortable wikitable">{content}</table></html>'


def page(page_id: int, *country_rows: str, day: float = 0, **overrides) -> dict:
    metadata = {
        "page_id": page_id,
        "url": "gdp",
        "fetched_at": make_timestamp(day),
        "http_status": 200,
    }
    return metadata | {"html": make_page_html(*country_rows)} | overrides


def encode_payload(endpoint: str, content) -> str:
    """Serialize an API response in its stored format, double-encoded JSON."""
    return json.dumps(json.dumps({endpoint: content, "api": {"version": "1"}}))


def make_api_response(
    payload_id: int, run_id: int, endpoint: str, content, day: float = 0, **overrides
) -> dict:
    metadata = {
        "payload_id": payload_id,
        "run_id": run_id,
        "url": endpoint,
        "fetched_at": make_timestamp(day),
    }
    return (
        metadata
        | {"endpoint": endpoint, "payload": encode_payload(endpoint, content)}
        | overrides
    )


def make_extract_run(
    run_id: int, gdp_by_code: dict, groups=(), regions=()
) -> list[dict]:
    """Build the three API responses for an extract run that reports ``gdp_by_code`` for 2025."""
    values = {"NGDPD": {code: {"2025": value} for code, value in gdp_by_code.items()}}
    return [
        make_api_response(run_id * 10, run_id, "values", values),
        make_api_response(
            run_id * 10 + 1,
            run_id,
            "groups",
            {code: {"label": code} for code in groups},
        ),
        make_api_response(
            run_id * 10 + 2, run_id, "regions", {code: {} for code in regions}
        ),
    ]
