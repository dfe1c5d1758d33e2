"""Lower size thresholds so that small test inputs exercise the large-data code paths."""

from classmill.operators import joins, ordered, splits, tree_tables


def force_large_data_paths(monkeypatch) -> None:
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(ordered, "UNSLICED_SOURCE_BYTES", -1)
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 10)
    monkeypatch.setattr(splits, "MAX_FETCHED_DIGESTS", 3)
    monkeypatch.setattr(tree_tables, "ROWS_PER_TASK", 7)
