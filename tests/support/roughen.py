"""Copy the sample tables and inject synthetic data quality issues for testing."""

import math
import random
from pathlib import Path

from areapulse.sources.tables import SCHEMAS
from tests.support.build import write_inputs
from tests.support.plain_readers import read_table_rows

_IDS = {
    "area_id",
    "economy_id",
    "obs_id",
    "page_id",
    "pull_id",
    "snapshot_id",
    "file_id",
}
_NON_NULL_COLUMNS = _IDS | {
    "area_name",
    "fetched_at",
    "request_url",
    "url",
    "book_kind",
    "file_kind",
    "row_no",
}
_TABLES_ALLOWING_DUPLICATES = {
    "observations",
    "feed_pages",
    "labour_series",
    "consent_series",
    "mobility_reports",
}
_EDGE_CASE_TEXT = {
    "period_text": [
        "0000-01-01",
        "0000.03",
        "2020-01/05",
        "2020-1-5",
        "2020.09\n",
        "2020-01-05 ",
        "2020.00",
        "٢٠٢٠.09",
    ],
    "data_value": ["1e999", "Infinity", "5\n", "\t5", "0x10", "+.5e1", "0", "-3"],
}


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    tables = {
        name: [_corrupt_row(row) for row in read_table_rows(source_dir, name)]
        for name in SCHEMAS
    }
    for name in _TABLES_ALLOWING_DUPLICATES:
        tables[name] += random.Random(name).sample(
            tables[name], len(tables[name]) // 50
        )
    areas_with_ports = [
        row for row in tables["areas"] if row["seaport"] and row["airport"]
    ]
    tables["areas"] += [
        areas_with_ports[0] | {"area_id": -1},
        areas_with_ports[1]
        | {
            "area_id": -2,
            "area_name": "Nowhere",
            "airport": areas_with_ports[1]["seaport"],
        },
        areas_with_ports[2]
        | {
            "area_id": -3,
            "metro_name": None,
            "peer_name": None,
            "seaport": "Total All Cargo",
        },
    ]
    return write_inputs(target_dir, **tables)


def _corrupt_row(row: dict) -> dict:
    """Randomly corrupt a row in place. The RNG is seeded from the row so that duplicates remain identical."""
    rng = random.Random(repr(row))
    for column, value in row.items():
        if column in _IDS:
            # Shift IDs beyond the exact integer range of a double, and make observation IDs negative.
            row[column] = value - 2**62 if column == "obs_id" else value + 2**60
        elif column not in _NON_NULL_COLUMNS and rng.random() < 0.002:
            edge_cases = (
                [math.nan, math.inf, -math.inf, 0.5]
                if isinstance(value, float)
                else _EDGE_CASE_TEXT.get(column, [])
            )
            row[column] = rng.choice([None, *edge_cases])
    return row
