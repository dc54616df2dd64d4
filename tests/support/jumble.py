"""Generate synthetic source rows for fuzz tests, with key collisions, timestamp ties and boundary values."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from areapulse.sources.mobility import MEASURES
from tests.support.build import area, response, write_inputs

_ECONOMIES = [-(2**63), 2**63 - 1]
# The last two render identically but use different Unicode normalization forms (NFC and NFD).
_NAMES = ["", "North", "north ", "Caf\u00e9", "Cafe\u0301"]
_TOTAL_REGION = "Total All Regional Councils"
_TOTAL_CARGO = "Total All Cargo"
_FETCH_TIMES = [
    datetime(1, 1, 8),
    datetime(2019, 1, 1),
    datetime(2021, 3, 14, 2, 30),
    datetime(2022, 7, 31, 23, 59, 59, 999_999),
    datetime(2022, 8, 1),
    datetime(2022, 10, 1),
    datetime(9999, 12, 31, 23, 59, 59),
]
_STATUSES = {
    "A": "Persons Employed in Labour Force",
    "B": "Persons Unemployed in Labour Force",
    "C": "Not in Labour Force",
    "D": "Working Age Population",
    "E": "Labour Force Participation Rate",
    "Z": "Total Labour Force",
}


def write_fuzzed_inputs(input_dir: Path, seed: int = 0) -> str:
    generator = _RandomRowGenerator(seed)
    return write_inputs(
        input_dir,
        areas=[generator.area(i) for i in range(-8, 8)],
        observations=generator.with_copies(
            [generator.observation() for _ in range(30_000)]
        ),
        feed_pages=generator.with_copies([generator.page(i) for i in range(300)]),
        labour_series=generator.with_copies([generator.labour() for _ in range(4_000)]),
        consent_series=generator.with_copies(
            [generator.consent() for _ in range(2_000)]
        ),
        mobility_reports=generator.with_copies(
            [generator.report() for _ in range(2_500)]
        ),
    )


class _RandomRowGenerator(random.Random):
    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 10)

    def mostly(self, default: object, *edge_cases: object) -> object:
        return default if self.random() < 0.97 else self.choice([None, *edge_cases])

    def number(self) -> float | None:
        return self.mostly(self.randrange(-160, 400) / 4, 0.0, -0.0)

    def area(self, area_id: int) -> dict:
        ports = {
            port: self.choice([*_NAMES[:2], _TOTAL_CARGO])
            for port in ("seaport", "airport")
        }
        metro_name = self.mostly(self.choice(_NAMES))
        return area(
            area_id,
            self.choice(_NAMES),
            economy_id=self.choice(_ECONOMIES),
            metro_name=metro_name,
            **ports,
        )

    def observation(self) -> dict:
        series_keys = [
            ("CPTRA5", self.choice(["Light vehicles", "Heavy vehicles"]), "Count"),
            ("CPBEN7", "Total", "Border crossings - arrivals"),
            ("CPINC5", "Total number of recipients of CIRP", ""),
            ("OSC1.1", "Exports", "Free on board value"),
            ("OSC1.1", "Imports", "Cost, insurance and freight value"),
        ]
        resource_id, label1, measure = self.choice(series_keys)
        if resource_id == "OSC1.1":
            day = date(self.randint(2006, 2008), self.randint(1, 12), 1)
            label2 = self.choice([*_NAMES[:2], _TOTAL_CARGO])
        else:
            day = date(self.randint(2019, 2022), 1, 1) + timedelta(
                self.randint(-12, 20)
            )
            label2 = None
        labels = {
            "resource_id": resource_id,
            "label1": label1,
            "label2": label2,
            "measure_name": measure,
        }
        return {name: self.mostly(value, "") for name, value in labels.items()} | {
            "obs_id": self.randrange(-(2**63), 2**63),
            "economy_id": self.choice(_ECONOMIES),
            "geo": self.mostly(self.choice(_NAMES)),
            "period_text": self.mostly(
                str(day).replace("-", self.choice("-/")),
                "0001-01-01",
                "1582/10/10",
                "9999-12-31",
            ),
            "obs_value": self.number(),
            "fetched_at": self.choice(_FETCH_TIMES),
        }

    def page(self, page_id: int) -> dict:
        field_to_column = {
            "ResourceID": "resource_id",
            "Geo": "geo",
            "Label1": "label1",
            "Label2": "label2",
        }
        field_to_column |= {
            "Measure": "measure_name",
            "Period": "period_text",
            "Value": "obs_value",
        }
        observations = [self.observation() for _ in range(self.randrange(200))]
        return response(
            page_id,
            self.randrange(2),
            self.choice([None, None, 0, 1]),
            [
                {field: row[column] for field, column in field_to_column.items()}
                for row in observations
            ],
            pull_id=self.randrange(80),
            economy_id=self.choice(_ECONOMIES),
            http_status=self.mostly(200, 503),
            fetched_at=self.choice(_FETCH_TIMES),
        )

    def quarterly(self, series_code: str) -> dict:
        period = (
            f"{self.choice([1998, 1999, 2000, 2006, 2007, 2020])}.{self.randint(1, 12)}"
        )
        return {
            "economy_id": self.choice(_ECONOMIES),
            "series_reference": self.mostly(
                series_code, series_code + "\n", series_code.replace(".", "x"), ""
            ),
            "period_text": self.mostly(period, "0001.01", "1582.10", "9999.12"),
            "data_value": str(self.number()),
        }

    def labour(self) -> dict:
        status_code = self.choice([*_STATUSES, None, None])
        return self.quarterly(
            f"HLFQ.S2{status_code}3QZ"
            if status_code
            else f"HLFQ.S8CJQB{self.choice('1239')}"
        ) | {
            "labour_status": self.mostly(
                _STATUSES.get(status_code), "", *_STATUSES.values()
            ),
            "regional_council": self.mostly(self.choice([*_NAMES, _TOTAL_REGION])),
            "youth_age_group": self.mostly(
                self.choice(["Ages 15 to 19", "Ages 15 to 24", "Ages 25 to 29"])
            ),
        }

    def consent(self) -> dict:
        return self.quarterly(f"BLDQ.SF02{self.choice('12')}000A1A") | {
            "series_title_1": self.mostly(self.choice(_NAMES)),
            "series_title_2": self.mostly(
                self.choice(["Residential buildings", "Non-residential buildings"]), ""
            ),
        }

    def report(self) -> dict:
        return {
            name: self.mostly(float(self.randrange(-90, 40))) for name in MEASURES
        } | {
            "economy_id": self.choice(_ECONOMIES),
            "sub_region_1": self.mostly(self.choice(_NAMES)),
            "sub_region_2": self.mostly(None, ""),
            "report_date": self.mostly(
                date(2020, 12, 15) + timedelta(self.randrange(60))
            ),
        }
