"""The neighbour search on made-up rows: every near pair once, in areas of bounded size."""

import numpy as np
import pytest

from sommelier.operators.neighbours import Areas, near_pairs

TOLERANCES = np.array([0.3, 0.2, 0.1, 0.25])


def _placed(values, most):
    rows, area, copied = Areas(values, TOLERANCES, most).place(values)
    return [(rows[area == a], copied[area == a]) for a in np.unique(area)]


@pytest.mark.parametrize("most", [10, 100, 5000])
@pytest.mark.parametrize("cell_width", [2, 8])
def test_every_near_pair_is_found_once(most, cell_width):
    values = np.random.default_rng(3).integers(0, 40, (2000, 4)) * TOLERANCES * 0.3
    near = (np.abs(values[:, None] - values[None]) < TOLERANCES).all(axis=2)
    found = []
    for rows, copied in _placed(values, most):
        for a, b in near_pairs(values[rows], copied, TOLERANCES, cell_width):
            found += np.sort(np.c_[rows[a], rows[b]]).tolist()
    assert sorted(found) == np.argwhere(np.triu(near, 1)).tolist() and len(found) > 1000


def test_areas_stay_small_when_the_table_grows():
    for size in (10_000, 80_000):
        areas = _placed(np.random.default_rng(4).normal(0, 8, (size, 4)) * TOLERANCES, 1000)
        assert max(len(rows) for rows, _ in areas) <= 1000
        assert sum(len(rows) for rows, _ in areas) < 2 * size
