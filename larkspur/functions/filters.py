"""Optional equality filters shared by every lending metric.

A filter that is not set adds nothing to the plan, so Catalyst sees only
the predicates actually requested and pushes them to the Parquet scan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur import schema

_COUNTY = re.compile(r"^(\d{5}|UNKNOWN)$")


@dataclass(frozen=True)
class Filters:
    """Equality filters on year, state, purpose, county and lender.

    A county needs a state, and every value must lie in the register's scope.
    """

    year: int | None = None
    state: str | None = None
    purpose: str | None = None
    county: str | None = None
    lei: str | None = None

    def __post_init__(self) -> None:
        if self.year is not None and int(self.year) not in schema.SCOPE_YEARS:
            raise ValueError(f"year {self.year} is outside the supported years")
        if self.state is not None and self.state not in schema.SCOPE_STATES:
            raise ValueError(f"state {self.state!r} is outside the supported states")
        if self.county is not None:
            if self.state is None:
                raise ValueError("a county filter needs a state")
            if not _COUNTY.match(self.county):
                raise ValueError(f"county {self.county!r} is not a 5-digit FIPS code")
        if self.purpose is not None and self.purpose not in ("1", "2", "31", "32", "4", "5"):
            raise ValueError(f"loan purpose {self.purpose!r} is not a known code")

    def without(self, *names: str) -> "Filters":
        return replace(self, **{n: None for n in names})


NO_FILTERS = Filters()


def apply_filters(df: DataFrame, f: Filters | None = None, *, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Keep rows equal to every filter that is set (columns year, state,
    purpose, county, lei)."""
    f = f or NO_FILTERS
    for name in ("year", "state", "purpose", "county", "lei"):
        value = getattr(f, name)
        if value is not None and name not in ignore:
            df = df.filter(F.col(name) == F.lit(value))
    return df
