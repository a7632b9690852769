"""Track which parts of a dataset a stored table covers and which are missing for a request."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from gridmarket.periods import DateRange
from gridmarket.sources.datasets import Selection


class Coverage:
    """A union of selections. Overlapping or adjacent date ranges with the same nodes are merged."""

    def __init__(self, selections: Iterable[Selection] = ()) -> None:
        distinct = list(dict.fromkeys(selections))
        self.parts = [part for part in distinct if part.dates is None]
        last_idx: dict[frozenset[str] | None, int] = {}
        for part in sorted(
            (p for p in distinct if p.dates), key=lambda p: p.dates.first
        ):
            previous = (
                self.parts[last_idx[part.nodes]].dates
                if part.nodes in last_idx
                else None
            )
            if previous and part.dates.first <= previous.final:
                merged = DateRange(
                    previous.first, max(previous.final, part.dates.final)
                )
                self.parts[last_idx[part.nodes]] = Selection(merged, part.nodes)
            else:
                last_idx[part.nodes] = len(self.parts)
                self.parts.append(part)

    def __bool__(self) -> bool:
        return bool(self.parts)

    def __or__(self, other: Coverage) -> Coverage:
        return Coverage([*self.parts, *other.parts])

    def lacking(self, requested: Coverage) -> Coverage:
        """Return the parts of ``requested`` not fully covered. They may overlap covered data."""
        return Coverage(gap for part in requested.parts for gap in self._lacking(part))

    def hull(self) -> Selection:
        """Return the smallest single selection that covers all parts."""
        ranges, node_sets = zip(*((part.dates, part.nodes) for part in self.parts))
        nodes = None if None in node_sets else frozenset().union(*node_sets)
        if None in ranges:
            return Selection(None, nodes)
        span = DateRange(min(r.first for r in ranges), max(r.final for r in ranges))
        return Selection(span, nodes)

    def selects(self, df: DataFrame, time_col: str | None) -> Column:
        """Return a predicate for rows that match any part; see ``Selection.selects``."""
        return _balanced_or(
            [part.selects(df, time_col) for part in self.parts] or [lit(False)]
        )

    def overlaps(self, first_day: Column, last_day: Column) -> Column:
        """Return a predicate for whether any part overlaps an inclusive date range."""
        ranges = dict.fromkeys(part.dates for part in self.parts)
        if None in ranges:
            return lit(True)
        predicates = [
            (first_day < dates.final) & (last_day >= dates.first) for dates in ranges
        ]
        return _balanced_or(predicates or [lit(False)])

    def to_json(self) -> dict[str, Any]:
        return {"coverage": [part.to_json() for part in self.parts]}

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Coverage:
        """Deserialize a coverage, also accepting the legacy single-selection format."""
        return cls(
            map(Selection.from_json, data.get("coverage", [data] if data else []))
        )

    def _lacking(self, requested: Selection) -> Iterator[Selection]:
        intervals = [requested.dates]
        if requested.dates:
            first = requested.dates.first
            final = requested.dates.final
            edges = {
                day
                for p in self.parts
                if p.dates
                for day in (p.dates.first, p.dates.final)
            }
            boundaries = [
                first,
                *sorted(day for day in edges if first < day < final),
                final,
            ]
            intervals = [DateRange(*endpoints) for endpoints in pairwise(boundaries)]
        for dates in intervals:
            covered = [
                p.nodes for p in self.parts if p.covers(Selection(dates, frozenset()))
            ]
            if None in covered:
                continue
            missing = (
                None
                if requested.nodes is None
                else requested.nodes.difference(*covered)
            )
            if missing is None or missing or not covered:
                yield Selection(dates, missing)


def _balanced_or(predicates: Sequence[Column]) -> Column:
    """OR predicates as a balanced tree; a chain of thousands would overflow the planner's stack."""
    mid = len(predicates) // 2
    return (
        _balanced_or(predicates[:mid]) | _balanced_or(predicates[mid:])
        if mid
        else predicates[0]
    )
