import hashlib
import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from classmill.operators.splits import (
    SplitRule,
    allocate_by_class,
    split_rows,
    split_stable,
)


def labelled(frame, *class_sizes):
    labels = [label for label, size in enumerate(class_sizes) for _ in range(size)]
    return frame(
        "id BIGINT, label BIGINT",
        *((7 * i - 20, label) for i, label in enumerate(labels))
    )


def test_default_split_is_stratified_by_class(frame):
    split = split_rows(labelled(frame, 50, 50, 50), "id", "label")
    assert split.sizes == {"train": 120, "validation": 0, "test": 30}
    assert Counter(row.label for row in split.test.collect()) == {0: 10, 1: 10, 2: 10}


def test_splits_match_full_sort_and_folds_are_balanced(frame, any_size):
    sizes = dict(enumerate((2003, 611, 37, 2)))
    config = SplitRule(test_size=0.3, validation_size=0.1, folds=4, seed=7)
    assigned_df = split_rows(
        labelled(frame, *sizes.values()).repartition(5), "id", "label", config
    ).rows
    sorted_rows = sorted(
        assigned_df.collect(), key=lambda row: hashlib.md5(b"7:%d" % row.id).digest()
    )
    test_counts = allocate_by_class(sizes, 0.3)
    validation_counts = allocate_by_class(sizes, 0.1)
    for label, size in sizes.items():
        holdout_splits = ["test"] * test_counts[label] + [
            "validation"
        ] * validation_counts[label]
        expected = holdout_splits + ["train"] * (size - len(holdout_splits))
        assert [row.data_split for row in sorted_rows if row.label == label] == expected
    assert all((row.fold is None) == (row.data_split != "train") for row in sorted_rows)
    for labels in ([0], [1], [2], [3], sizes):
        fold_sizes = Counter(row.fold for row in sorted_rows if row.label in labels)
        assert (
            max(fold_sizes[k] for k in range(4)) - min(fold_sizes[k] for k in range(4))
            <= 1
        )


def test_split_assignment_does_not_shuffle(training_set, capsys):
    training_set.assignment.rows.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_duplicate_keys_are_assigned_to_same_split(frame):
    df = frame("id STRING", *[("hot",)] * 60, *((str(i),) for i in range(40)))
    assigned_df = split_rows(df, "id", rule=SplitRule(test_size=0.5)).rows
    assert assigned_df.filter("id = 'hot'").select("data_split").distinct().count() == 1


@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=9), st.integers(1, 99))
def test_allocations_sum_to_total_and_are_within_one_of_exact_share(sizes, percent):
    allocations = allocate_by_class(dict(enumerate(sizes)), percent / 100)
    total = -(-sum(sizes) * percent // 100)
    assert sum(allocations.values()) == total
    assert all(
        0 <= allocations[k] - size * total // sum(sizes) <= 1
        for k, size in enumerate(sizes)
    )


@pytest.mark.parametrize(
    "sizes, settings, complaint",
    [
        ((20, 1), {}, "class of one row"),
        ((3, 3, 3), {}, "fewer rows than there are classes"),
        ((3,), {"test_size": 0.9}, "side empty"),
        ((), {}, "side empty"),
        ((9,), {"test_size": 0.0}, "side empty"),
        ((9,), {"test_size": 1.0}, "side empty"),
        ((4,), {"folds": 5}, "fewer training rows than folds"),
        ((9,), {"folds": 1}, "at least 2"),
    ],
)
def test_rejects_infeasible_splits(frame, sizes, settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        split_rows(labelled(frame, *sizes), "id", "label", SplitRule(**settings))


def test_rejects_null_keys(frame):
    with pytest.raises(ValueError, match="without a key"):
        split_rows(frame("id BIGINT", (1,), (2,), (None,)), "id")


def test_stable_split_preserves_assignments_as_dataset_grows(spark):
    small_split, large_split = (
        dict(split_stable(spark.range(n), "id").collect()) for n in (500, 5000)
    )
    assert small_split.items() <= large_split.items()
    assert abs(Counter(large_split.values())["test"] / 5000 - 0.2) < 2 / math.sqrt(5000)
