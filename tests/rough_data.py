"""Generate a dirty copy of the sample tables, with nulls, NaNs, skew, duplicates and malformed records."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

FILES_PER_TABLE = 3
NULL_SHARE, NAN_SHARE = 0.03, 0.02

# Table name -> (non-null columns, columns skewed towards a hot value). The first (key) column is also never null.
TABLES = {
    "ride_pickups": (["received_at"], ["borough", "fleet_id"]),
    "housing_sales": ([], ["suburb", "seller"]),
    "telecom_accounts": (["origin"], ["area_code"]),
    "hotel_bookings": ([], ["lead_time"]),
    "visa_cases": ([], ["prevailing_wage"]),
    "used_devices": ([], ["brand_name"]),
    "bike_hours": (["city_id", "dteday", "hr", "mnth", "season", "yr"], ["hr"]),
    "page_visits": (["experiment_id", "test_group", "visited_at"], ["experiment_id"]),
    "credit_applications": ([], ["purpose"]),
    "clinic_patients": (["clinic_id"], ["clinic_id"]),
    "exam_scores": (["centre_id"], ["centre_id"]),
}

# Templates for synthetic malformed CSV lines, filled in with a line's first field and its remaining fields.
MALFORMED_LINE_TEMPLATES = [
    '"{first}",{rest}',
    '"{first},{rest}',
    '{first}"x,{rest}',
    '"{first}"x,{rest}',
    '"a, ""b"" c",{rest}',
    '"""",{rest}',
    '"",{rest}',
    '"back\\slash\\",{rest}',
    "#{first},{rest}",
    " {first} ,{rest}",
    "missing,{rest}",
    '"inf",{rest}',
    "٣,{rest}",
    "{first},{rest},",
    "{first},{rest} ",
    "{rest}",
    "",
]


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    """Write a dirty copy of each table in ``source_dir`` to ``target_dir``, shuffled and split across several files."""
    rng = random.Random(7)
    for name in [*TABLES, "csv_lines", "embeddings"]:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name == "csv_lines":
            rows += _make_malformed_lines(rows)
        elif name == "embeddings":
            rows = _with_edge_case_embeddings(rows[:60])
        else:
            rows = _inject_dirty_data(rows, table.schema, *TABLES[name], rng)
        rng.shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(FILES_PER_TABLE):
            pq.write_table(
                pa.Table.from_pylist(rows[part::FILES_PER_TABLE], table.schema),
                table_dir / f"{part}.parquet",
            )


def _inject_dirty_data(
    rows: list[dict],
    schema: pa.Schema,
    non_null_columns: list[str],
    skewed_columns: list[str],
    rng: random.Random,
) -> list:
    key = schema.names[0]
    rows = list({row[key]: row for row in rows}.values())
    for row in rows[1:]:
        if rng.random() < 1 / 3:
            row.update({name: rows[0][name] for name in skewed_columns})
        for field in schema:
            if field.name not in (key, *non_null_columns) and rng.random() < NULL_SHARE:
                row[field.name] = None
            elif pa.types.is_floating(field.type) and rng.random() < NAN_SHARE:
                row[field.name] = math.nan
    # Redelivered reports keep their id; duplicates in all other tables get new ids.
    max_id = max(row[key] for row in rows)
    id_offsets = range(1, len(rows) // 2)
    return rows + [
        rows[0] if key == "report_id" else rows[0] | {key: max_id + offset}
        for offset in id_offsets
    ]


def _make_malformed_lines(lines: list[dict]) -> list[dict]:
    malformed_lines = []
    max_id = max(line["line_id"] for line in lines)
    for line in {line["feed"]: line for line in lines if line["line_no"] == 2}.values():
        first, rest = line["line_text"].split(",", 1)
        for template in MALFORMED_LINE_TEMPLATES:
            id_fields = {
                "line_id": max_id + len(malformed_lines) + 1,
                "line_no": len(lines) + len(malformed_lines) + 1,
            }
            malformed_lines.append(
                line
                | id_fields
                | {"line_text": template.format(first=first, rest=rest)}
            )
    return malformed_lines


def _with_edge_case_embeddings(rows: list[dict]) -> list[dict]:
    vector = rows[-1]["embedding"]
    edge_cases = [
        None,
        [],
        vector[1:],
        [*vector, 1.0],
        *[[invalid, *vector[1:]] for invalid in (None, math.nan, math.inf)],
        vector,
    ]
    return [
        row | {"embedding": embedding} for row, embedding in zip(rows, edge_cases)
    ] + rows[len(edge_cases) :]
