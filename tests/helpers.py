"""Comparison helpers for query results."""

from __future__ import annotations

import math

from tests.conftest import normalized_rows


def assert_same_rows(actual, expected, rel: float = 1e-9) -> None:
    """Equal multisets of rows, floats compared with a relative tolerance."""
    a, e = normalized_rows(actual), normalized_rows(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)
