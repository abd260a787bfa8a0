"""Verify that ``assert_same_table``, which other tests rely on, detects differences."""

import pyarrow as pa
import pytest

from tests.comparing import assert_same_table

TABLE = {"id": [1, 2], "name": ["a", None], "curve": [[0.1, None], []]}


def test_ignores_row_order_and_rounding_error():
    reordered = {"id": [2, 1], "name": [None, "a"], "curve": [[], [0.1 + 1e-15, None]]}
    assert_same_table(pa.table(reordered), pa.table(TABLE))


@pytest.mark.parametrize(
    "change",
    [
        {"id": [1, 3]},
        {"id": pa.array([1, 2], pa.int32())},
        {"name": ["a", ""]},
        {"curve": [[0.1001, None], []]},
        {"curve": [[0.1], [None]]},
        {"extra": [1, 2]},
    ],
)
def test_detects_value_and_schema_differences(change):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table(TABLE | change), pa.table(TABLE))
