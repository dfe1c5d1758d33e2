import pyarrow as pa
import pytest

from classmill.operators.tree_tables import _as_list


@pytest.mark.parametrize(
    "values, kind",
    [
        ([3, -1, 0], pa.int32()),
        ([3, None, 0], pa.int32()),
        ([0.1, -0.0, float("inf")], pa.float64()),
        ([[0.5, 0.25], [], [1.0]], pa.list_(pa.float64())),
        ([[0.5], None, [None, 1.0]], pa.list_(pa.float64())),
    ],
)
def test_arrow_to_list_conversion_preserves_values_and_types(values, kind):
    for start in range(len(values) + 1):
        assert repr(_as_list(pa.array(values, kind)[start:])) == repr(values[start:])
