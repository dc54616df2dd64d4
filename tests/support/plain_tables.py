"""Compute expected dashboard tables without Spark, using reference SQL where available and plain Python otherwise."""

from collections.abc import Iterable, Iterator
from datetime import date
from functools import cache
from operator import itemgetter

from areapulse.plans import (
    benefits_sql,
    consents_sql,
    labour_sql,
    mobility_sql,
    overlays_sql,
    trade_sql,
    youth_sql,
)
from tests.support import plain_readers as plain
from tests.support.compare import run_sql
from tests.support.plain_readers import edition, group_rows

_SQL = {
    "labour_force_levels": labour_sql.LABOUR_FORCE_LEVELS_SQL,
    "participation_rate": labour_sql.PARTICIPATION_RATE_SQL,
    "labour_force_growth": labour_sql.LABOUR_FORCE_GROWTH_SQL,
    "benefit_recipients": benefits_sql.BENEFIT_RECIPIENTS_SQL,
    "neet_by_location": youth_sql.NEET_BY_LOCATION_SQL,
    "neet_by_age": youth_sql.NEET_BY_AGE_SQL,
    "consents_annual": consents_sql.CONSENTS_ANNUAL_SQL,
    "consents_growth": consents_sql.CONSENTS_GROWTH_SQL,
    "exports_annual": trade_sql.EXPORTS_ANNUAL_SQL,
    "exports_growth": trade_sql.EXPORTS_GROWTH_SQL,
    "imports_annual": trade_sql.IMPORTS_ANNUAL_SQL,
    "imports_growth": trade_sql.IMPORTS_GROWTH_SQL,
    "mobility_trend": mobility_sql.MOBILITY_TREND_SQL,
    "light_traffic_overlay": overlays_sql.LIGHT_TRAFFIC_OVERLAY_SQL,
    "heavy_traffic_overlay": overlays_sql.HEAVY_TRAFFIC_OVERLAY_SQL,
    "arrivals_overlay": overlays_sql.ARRIVALS_OVERLAY_SQL,
}


@cache
def expected_table(name: str, input_dir: str) -> list[dict]:
    """Return the expected rows for a dashboard table."""
    if name in _SQL:
        return run_sql(_SQL[name], input_dir).to_pylist()
    builders = {
        "unemployment_rate": _unemployment,
        "confidence_history": lambda path: _confidence(path, date(2000, 1, 1)),
        "confidence_recent": lambda path: _confidence(path, date(2021, 1, 1)),
        "patronage_overlay": patronage_rows,
        "card_spending": _card_spending,
    }
    return list(builders[name](input_dir))


def get_latest_file_rows(rows: Iterable[dict], *keys: str) -> dict[object, list[dict]]:
    """Return each key's rows from the latest file containing that key."""
    groups = group_rows(rows, itemgetter(*keys))
    return {
        key: max(group_rows(group, edition).items())[1] for key, group in groups.items()
    }


def _key_chart_rows(input_dir: str, sheet_name: str, first_row: int) -> Iterator[tuple]:
    key_chart_sheets = (
        sheet for sheet in plain.sheets(input_dir) if sheet["book_kind"] == "key_charts"
    )
    for area_id, sheets in get_latest_file_rows(key_chart_sheets, "area_id").items():
        cells = next(
            (sheet["cells"] for sheet in sheets if sheet["sheet_name"] == sheet_name),
            {},
        )
        for row_no in {row for row, _ in cells if row >= first_row}:
            if day := plain.cell_date(cells.get((row_no, 1))):
                base_row = {
                    "area_id": area_id,
                    "row_no": row_no,
                    "quarter_label": plain.label(day),
                }
                yield base_row, day, plain.cell_number(
                    cells.get((row_no, 2))
                ), plain.cell_number(cells.get((row_no, 3)))


def _unemployment(input_dir: str) -> Iterator[dict]:
    for base_row, _, area_rate, rest_rate in _key_chart_rows(
        input_dir, "Unemployment", 5
    ):
        if None not in (area_rate, rest_rate):
            yield base_row | {"area_rate": area_rate, "rest_rate": rest_rate}


def _confidence(input_dir: str, since: date) -> Iterator[dict]:
    for base_row, day, consumer, business in _key_chart_rows(
        input_dir, "Confidence", 8
    ):
        if day >= since and (consumer, business) != (None, None):
            yield base_row | {
                "consumer_index": consumer,
                "business_confidence": business,
            }


def patronage_rows(input_dir: str, year: int = 2022) -> Iterator[dict]:
    linked_urls = {link["link_url"] for link in plain.links(input_dir)} - {None}
    history_by_area = group_rows(
        plain.read_table_rows(input_dir, "published_patronage"), itemgetter("area_id")
    )
    linked_rows = (
        day for day in plain.patronage_days(input_dir) if day["url"] in linked_urls
    )
    for area_id, daily_rows in get_latest_file_rows(linked_rows, "area_id").items():
        padded_counts = [None] * 6 + [day["boardings"] for day in daily_rows]
        windows = (
            padded_counts[i : i + 7]
            for i, day in enumerate(daily_rows)
            if day["business_date"].year == year
        )
        means = (
            None if None in window else float(round(sum(window) / 7))
            for window in windows
        )
        for row in sorted(history_by_area[area_id], key=itemgetter("row_no")):
            baseline = plain.number((row["y2019"] or "").replace(",", ""))
            yield row | {
                "base_date": plain.iso_date(row["date_text"]),
                "y2019": baseline,
                f"y{year}": next(means, None),
            }


def _card_spending(input_dir: str) -> Iterator[dict]:
    cells_by_series = {}
    for file_key, cells in get_latest_file_rows(
        plain.spending_cells(input_dir), "economy_id", "file_kind"
    ).items():
        for cell in cells:
            cells_by_series.setdefault((*file_key, cell["series_name"]), {}).setdefault(
                cell["week_no"], cell
            )

    def get_change(
        economy_id: int, file_kind: str, name: str | None, week_no: int
    ) -> float | None:
        points = (
            cells_by_series.get((economy_id, file_kind, name), {})
            .get(week_no, {})
            .get("points")
        )
        return None if None in (name, points) else points / 100

    for area in plain.read_table_rows(input_dir, "areas"):
        economy_id = area["economy_id"]
        for week_no, cell in cells_by_series.get(
            (economy_id, "card_regional", area["area_name"]), {}
        ).items():
            yield {
                "area_id": area["area_id"],
                "week_no": week_no,
                "week_date": cell["week_date"],
                "area_change": get_change(
                    economy_id, "card_regional", area["area_name"], week_no
                ),
                "peer_change": get_change(
                    economy_id, "card_regional", area["peer_name"], week_no
                ),
                "economy_change": get_change(
                    economy_id, "card_national", "Total", week_no
                ),
            }
