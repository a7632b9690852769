"""Generate a small synthetic market dataset that overrepresents edge cases seen in real feeds.

Covers DST transitions, period boundaries, misaligned timestamps, ties, zeros, nulls, NaN,
duplicates, corrections, unknown market runs and labels, malformed strings, and a skewed key that
accounts for a third of the rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests import rows
from tests.landed_files import make_edge_case_files
from tests.rows import NAN, to_utc

DAYS = (
    *(
        "2023-12-31",
        "2024-01-01",
        "2024-01-04",
        "2024-03-10",
        "2024-06-30",
        "2024-11-03",
    ),
    *(
        "2024-12-31",
        "2025-01-01",
        "2025-01-30",
        "2025-03-09",
        "2025-06-30",
        "2025-07-01",
    ),
)
SNAPSHOTS = ("2024-01-02", "2024-03-10", "2024-09-01", "2025-01-15", "2025-06-30")
NODES = ("DGAP_CISO-APND", "TH_MIDVALE_GEN-APND", "N1", "n1", "N1 ", "Ñ2", "", "B1")
RESOURCES = ("B1", "B2", "b2", "B3", "Ünit", "", "S1", "POOL")
LABELS = (
    *(
        "ifm energy",
        "fmm energy",
        "rtd energy",
        "ruc energy",
        "ifm ru",
        "ifm rd",
        "fmm ru",
    ),
    *("ifm nsr", "ifm nr", "fmm nr", "energy", " energy", "ifm  energy", "IFM Energy"),
    *("x y energy", "ifm ru-mileage", "x ruc_energy", "rtd energy ", "", None),
)


class _Generator(random.Random):
    def number(
        self, low: float, high: float, missing_rate: float = 0.06
    ) -> float | None:
        if self.random() < missing_rate:
            return self.choice([None, NAN])
        return self.choice([0.0, float(low), *[round(self.uniform(low, high), 2)] * 8])

    def instants(self, minutes: int, hours: int, day_fraction: float) -> list[datetime]:
        """Return interval starts from around midnight on sampled days, with gaps and misaligned values."""
        starts = [
            to_utc(day) + timedelta(minutes=offset)
            for day in DAYS
            if self.random() < day_fraction
            for offset in range(self.choice([0, -2 * minutes]), hours * 60, minutes)
            if self.random() < 0.97
        ]
        return starts + [
            start + timedelta(seconds=90) for start in starts if self.random() < 0.02
        ]

    def with_repeats(self, records: list[dict]) -> list[dict]:
        with_duplicates = records + self.sample(records, len(records) // 12)
        self.shuffle(with_duplicates)
        return with_duplicates

    def day_text(self) -> str | None:
        day = str(
            datetime(2020, 10, 31).date() + timedelta(days=self.randrange(60) * 30)
        )
        variants = [
            day,
            f"{day} 00:00:00",
            f"{day} 23:30:00-08:00",
            f"{day} 05:00:00+00:00",
        ] * 4
        return self.choice(
            [*variants, f" {day} ", f"{day}T01", "2024-02-30", "TBD", "", None]
        )

    def energy_prices(self) -> list[dict]:
        records = []
        for node in NODES:
            is_hub = node.endswith("APND")
            for run, minutes, hours in (
                ("DAM", 60, 25),
                ("RTM", 5, 5),
                ("HASP", 60, 1),
            ):
                for start in self.instants(minutes, hours, 1 if is_hub else 0.6):
                    low = -90 if start.hour % 3 else 5
                    for _ in range(
                        3 if node.startswith("TH") else self.choice([1] * 9 + [2])
                    ):
                        lmp = self.choice(
                            [9999.0, -9999.0, *[self.number(low, 60, 0.005)] * 200]
                        )
                        row = rows.price(
                            start, lmp, node, run, congestion_price=self.number(-5, 5)
                        )
                        row["ingested_at"] += timedelta(
                            days=self.choice([-1, -1, 0, 200])
                        )
                        row["opr_dt"] += timedelta(days=self.choice([0] * 50 + [-1, 1]))
                        row["intervalendtime"] = self.choice(
                            [row["intervalendtime"]] * 50 + [None]
                        )
                        records.append(row)
        return self.with_repeats(records)

    def as_prices(self) -> list[dict]:
        return self.with_repeats(
            [
                rows.ancillary(
                    start, self.number(0, 20), self.number(0, 20), region, run
                )
                for region in ("AS_SYSTEM_EXP", "AS_OTHER")
                for run, minutes in (("DAM", 60), ("RTM", 15), ("dam", 60))
                for start in self.instants(minutes, 3, 0.9)
            ]
        )

    def settlements(self) -> dict[str, list[dict]]:
        awards = [
            rows.award(start, self.choice(LABELS[:6] * 2 + LABELS), resource)
            for resource in (*RESOURCES, "POOL", "POOL", "POOL", None)
            for start in self.instants(30, 4, 0.8)
        ]

        def sample_awards(**generators) -> list[dict]:
            sampled = [
                row for row in awards for _ in range(self.choice([0, 1, 1, 1, 1, 2]))
            ]
            return self.with_repeats(
                [row | {k: f() for k, f in generators.items()} for row in sampled]
            )

        return {
            "index_revenue": sample_awards(
                revenue=lambda: self.number(-50, 200),
                ingested_at=lambda: to_utc(self.choice(DAYS)),
            ),
            "index_volume": sample_awards(
                volume_mw=lambda: self.number(-20, 30),
                period_length=lambda: self.choice([5, 15, 60, 60, 0, None]),
            ),
            "index_price": sample_awards(price=lambda: self.number(-10, 90)),
        }

    def readings(self, **ranges: tuple[int, int]) -> list[dict]:
        records = [
            rows.area_reading(
                start, area, **{name: self.number(*r) for name, r in ranges.items()}
            )
            for area in ("MAIN", "main", "EAST")
            for start in self.instants(20, 6, 0.8)
        ]
        for row, text in zip(
            records, ("", "2024-01-01 00:00:00", "2024-13-01T00:00:00-08:00")
        ):
            row["interval_start_local"] = text
        return self.with_repeats(records)

    def unit_capabilities(self) -> list[dict]:
        sources = ["LESR"] * 8 + ["lesr", " LESR", "SUN", None]
        return self.with_repeats(
            [
                rows.version(
                    resource,
                    self.number(5, 100, 0.15),
                    *(self.day_text() for _ in range(3)),
                    source=self.choice(sources),
                    area=self.choice(["MAIN", "MAIN", "EAST", None]),
                )
                for resource in (*RESOURCES * 12, *["POOL"] * 40, *map(str, range(15)))
            ]
        )

    def master_list(self) -> list[dict]:
        entries = [
            (r, d)
            for r in RESOURCES
            for d in SNAPSHOTS
            for _ in range(self.choice([0, 1, 2, 3]))
        ]
        self.shuffle(entries)
        return [
            rows.master_list_row(
                row_no,
                resource,
                day,
                gen_unit_name=self.choice(
                    [' Cañada,\r\n"two" & <3> ', "_x0041_\x01", "", None]
                ),
                resource_agg_type=self.choice("NNNNY"),
                energy_source=self.choice(["LESR"] * 8 + ["SUN", None]),
                net_dependable_capacity=self.choice(
                    [10.0] * 8 + [0.0, 20.5, NAN, None]
                ),
                owner_or_qf=self.choice(["Owner"] * 6 + ["owner", "ALL", None]),
                zone=self.choice(["SOUTH", "SOUTH", "NORTH", "unknown", None]),
                cod=self.choice(["2022-01-01", "2023-05-06", "", None]),
            )
            for row_no, (resource, day) in enumerate(entries)
        ]

    def resource_nodes(self) -> list[dict]:
        return self.with_repeats(
            [
                rows.resource_node_row(resource, self.choice([*nodes, None]), day)
                for resources, nodes in (
                    (RESOURCES, NODES),
                    ("VWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                )
                for resource in resources
                for day in (SNAPSHOTS[0], SNAPSHOTS[-1], SNAPSHOTS[-1])
            ]
            + [rows.resource_node_row("UNMAPPED", None)]
        )


def tables(seed: int) -> dict[str, list[dict]]:
    generator = _Generator(seed)
    capacity_days = (
        "2020-12-30",
        "2021-02-03",
        "2021-02-04",
        *generator.sample(DAYS, len(DAYS) - 1),
    )
    return {
        "energy_prices": generator.energy_prices(),
        "as_prices": generator.as_prices(),
        **generator.settlements(),
        "index_capacity": [
            rows.capacity(
                day, generator.number(50, 90, 0.1), generator.number(200, 400, 0.1)
            )
            for day in capacity_days
        ],
        "area_load": generator.readings(load=(1_000, 9_000)),
        "fuel_mix": generator.readings(
            solar=(-500, 900), wind=(0, 500), natural_gas=(0, 900)
        ),
        "renewable_files": [
            {
                "file_name": name,
                "modified_at": to_utc(generator.choice(DAYS)),
                "content": content,
            }
            for name, content in make_edge_case_files().items()
        ],
        "unit_capabilities": generator.unit_capabilities(),
        "master_list": generator.master_list(),
        "resource_nodes": generator.resource_nodes(),
    }
