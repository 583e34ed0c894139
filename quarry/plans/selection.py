"""Query options of the dashboard, as an immutable value on the driver."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Countries shown when the dashboard opens.
DEFAULT_COUNTRIES = ("UK", "US", "Germany", "France", "Italy", "Spain")
# Members listed first in the country menu.
PINNED_COUNTRIES = ("UK", "US", "Euro Area", "European Union")
# Quarters marked with event lines on charts: 2007 Q4, 2009 Q2, 2019 Q4, 2021 Q1.
DEFAULT_EVENTS = ("2007 Q4", "2009 Q2", "2019 Q4", "2021 Q1")

_LABEL = re.compile(r"^\s*(?:(\d{4})[ -]Q([1-4])|Q([1-4]) (\d{4}))\s*$")


def parse_label(label: str) -> int:
    """Period number of a quarter label given as a parameter ('1997 Q3', 'Q3 1997', '1997-Q3')."""
    m = _LABEL.match(label)
    if not m:
        raise ValueError(f"not a quarter label: {label!r}")
    if m.group(1):
        return int(m.group(1)) * 4 + int(m.group(2)) - 1
    return int(m.group(4)) * 4 + int(m.group(3)) - 1


@dataclass(frozen=True)
class Selection:
    """One quarterly dashboard selection.

    ``start`` and ``end`` are quarter labels or None for an open bound.  ``view``
    is ``level``, ``qoq`` or ``yoy``; ``yoy_quarter`` picks the quarter of the
    year compared in the ``yoy`` view.
    """

    countries: tuple[str, ...] = DEFAULT_COUNTRIES
    variable: str = "Output Per Hour"
    industries: tuple[str, ...] = ("Total",)
    start: str | None = None
    end: str | None = None
    base_year: int | None = 2020
    view: str = "level"
    yoy_quarter: int = 4
    gaps: str = "row"
    fill: str = "ffill"

    def __post_init__(self):
        if self.view not in ("level", "qoq", "yoy"):
            raise ValueError(f"view must be level, qoq or yoy, not {self.view!r}")
        if self.yoy_quarter not in (1, 2, 3, 4):
            raise ValueError("yoy_quarter must be 1-4")
        object.__setattr__(self, "countries", tuple(self.countries))
        object.__setattr__(self, "industries", tuple(self.industries))

    @property
    def start_period(self) -> int | None:
        return None if self.start is None else parse_label(self.start)

    @property
    def end_period(self) -> int | None:
        return None if self.end is None else parse_label(self.end)

    @property
    def lookback(self) -> int:
        """Quarters read before ``start`` so that the first requested quarter has a rate."""
        return {"level": 0, "qoq": 1, "yoy": 4}[self.view]
