"""Review statistics against DuckDB statements and hand-computed tests."""

from __future__ import annotations

import numpy as np
import pytest

from cohortkit.functions.dist import chi2_sf, f_sf, t_two_sided


def test_distribution_tails():
    # Known values of the chi-square, F and t upper tails.
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(18.307038053275146, 10) == pytest.approx(0.05, rel=1e-9)
    assert f_sf(4.964602743730711, 1, 10) == pytest.approx(0.05, rel=1e-8)
    assert t_two_sided(2.2281388519649385, 10) == pytest.approx(0.05, rel=1e-8)
