"""Service groups and display names for settlement labels of the form '<run> <service>'."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    get,
    lit,
    map_from_arrays,
    split,
    transform,
    try_element_at,
    when,
)

ANCILLARY = "as"

# Display names of market runs and services. The spelling matches the published charts.
DISPLAY_NAMES = {
    "ifm": "Integrated Forward Market",
    "fmm": "15-Minute Market",
    "rtd": "Real-Time Dispatch",
    "ruc": "Residual Unit Committment",
    "energy": "Energy",
    "sr": "Spinning Reserve",
    "nsr": "Non-Spinning Reserve",
    "rd": "Regulation Down",
    "ru": "Regulation Up",
}

# Regex matching the word delimiters in a label.
WORD_SEPARATORS = r"(?U)[\s;.\-_]"


@dataclass(frozen=True)
class ServiceGrouping:
    """The granularity at which labels are grouped into services.

    ``energy`` is 'merged' (one group, ``energy``), 'by_market' (``da_energy`` for the forward
    market and ``rt_energy`` for every later run) or 'by_run' (``<run>_energy``).

    ``ancillary`` is 'merged' (one group, ``as``) or 'by_service' (``ru``, ``rd`` and so on,
    across runs). All non-energy labels, including null, are treated as ancillary.
    """

    energy: Literal["merged", "by_market", "by_run"] = "by_market"
    ancillary: Literal["merged", "by_service"] = "merged"

    def __post_init__(self) -> None:
        if self.energy not in ("merged", "by_market", "by_run"):
            raise ValueError(f"unknown energy grouping {self.energy!r}")
        if self.ancillary not in ("merged", "by_service"):
            raise ValueError(f"unknown ancillary grouping {self.ancillary!r}")

    @property
    def services(self) -> tuple[str, ...] | None:
        """All possible service groups, or ``None`` if they depend on the data."""
        if self.ancillary == "by_service" or self.energy == "by_run":
            return None
        energy_groups = (
            ("energy",) if self.energy == "merged" else ("da_energy", "rt_energy")
        )
        return (*energy_groups, ANCILLARY)

    def classify(self, label: Column | str) -> Column:
        """Map a label to its service group, splitting it on the first space."""
        parts = split(label, " ", 2)
        run = get(parts, 0)
        service = coalesce(get(parts, 1), lit(""))
        energy_group = {
            "merged": lit("energy"),
            "by_market": when(run == "ifm", "da_energy").otherwise("rt_energy"),
            "by_run": concat(run, lit("_energy")),
        }[self.energy]
        ancillary_group = lit(ANCILLARY) if self.ancillary == "merged" else service
        return when(service == "energy", energy_group).otherwise(ancillary_group)


BY_MARKET = ServiceGrouping()
COARSE = ServiceGrouping(energy="merged")
BY_RUN = ServiceGrouping(energy="by_run")
BY_SERVICE = ServiceGrouping(energy="by_run", ancillary="by_service")


def display_label(
    label: Column | str, names: Mapping[str, str] = DISPLAY_NAMES
) -> Column:
    """Spell out the known words of a label: 'rtd_energy' is 'Real-Time Dispatch Energy'."""
    lookup = map_from_arrays(lit(list(names)), lit(list(names.values())))
    words = split(label, WORD_SEPARATORS)
    expanded = transform(
        words, lambda word: coalesce(try_element_at(lookup, word), word)
    )
    return array_join(expanded, " ")
