"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from classmill.functions.sql import quoted, struct_of
from classmill.operators.grouping import aggregate
from classmill.sources.storage import materialize

# Broadcast a lookup table if its measured uncompressed size is within this threshold.
BROADCAST_BYTES = 64 << 20

# For larger tables, salt up to this many of the most frequent keys to spread them across tasks.
# Any key outside the top HOT_KEYS accounts for less than 1/HOT_KEYS of the rows.
HOT_KEYS = 10_000
ROWS_PER_SALT = 500_000

# Maximum size per lookup partition for a single-pass shuffle hash join, which holds it in memory.
HASHED_SHARE_BYTES = 64 << 20

_SKEW_JOIN_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)


class LookupTable:
    """A table with one or a few rows per key, materialized once for joining to large tables."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = materialize(table, "lookup")
        row_size_expr = " + ".join(
            _size_in_bytes_sql(quoted(field.name), field.dataType)
            for field in table.schema
        )
        (self.n_bytes,) = self.table.selectExpr(
            f"coalesce(sum({row_size_expr}), 0)"
        ).first()
        self.is_broadcast = self.n_bytes <= BROADCAST_BYTES

    def join(
        self, rows: DataFrame, how: str = "left", *, one_pass: bool = False
    ) -> DataFrame:
        """Join the lookup table to ``rows``; ``how`` is ``left`` or ``inner``.

        Salting evaluates ``rows`` twice, first to count key frequencies. ``one_pass`` relies on AQE
        skew join handling instead, if the session config allows. AQE splits skewed partitions only
        when no downstream step groups or joins on the same keys.
        """
        if self.is_broadcast:
            return rows.join(broadcast(self.table), self.keys, how)
        if one_pass and self._suits_skew_join():
            # Each task holds only its lookup partition in memory, regardless of probe-side size.
            return rows.join(self.table.hint("shuffle_hash"), self.keys, how)
        return _salted_join(rows, self.table, self.keys, how)

    def _suits_skew_join(self) -> bool:
        get_conf = self.table.sparkSession.conf.get
        partition_bytes = self.n_bytes / int(get_conf("spark.sql.shuffle.partitions"))
        skew_join_enabled = all(
            get_conf(name).lower() == "true" for name in _SKEW_JOIN_SETTINGS
        )
        return skew_join_enabled and partition_bytes <= HASHED_SHARE_BYTES


def _size_in_bytes_sql(value: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    match data_type:
        case StringType() | BinaryType():
            payload_size = f"octet_length({value})"
        case StructType():
            payload_size = " + ".join(
                _size_in_bytes_sql(f"{value}.{quoted(f.name)}", f.dataType)
                for f in data_type
            )
        case ArrayType():
            payload_size = f"aggregate({value}, 8L, (n, item) -> n + {_size_in_bytes_sql('item', data_type.elementType)})"
        case MapType():
            keys_size = _size_in_bytes_sql(
                f"map_keys({value})", ArrayType(data_type.keyType)
            )
            payload_size = f"{keys_size} + {_size_in_bytes_sql(f'map_values({value})', ArrayType(data_type.valueType))}"
        case _:
            return "8L"
    return f"IF({value} IS NULL, 8L, 16L + {payload_size})"


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    # Struct comparison is null-safe, so frequent null keys are salted like any other hot key.
    key_expr = f"{struct_of(map(quoted, keys))} AS _key"
    salt_counts_df = aggregate(
        rows.selectExpr(key_expr),
        ["_key"],
        f"ceil(count(*) / {ROWS_PER_SALT}) AS _salts",
    )
    top_keys_df = (
        salt_counts_df.filter("_salts > 1").orderBy(desc("_salts")).limit(HOT_KEYS)
    )
    hot_keys_df = broadcast(materialize(top_keys_df, "hot-keys"))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.selectExpr("*", key_expr).join(hot_keys_df, "_key", "left")
        return joined_df.selectExpr(*map(quoted, df.columns), f"{salt_expr} AS _salt")

    # Salt with a row hash, not a random number, so partitioning is deterministic on task retries.
    row_hash = f"xxhash64({', '.join(map(quoted, rows.columns))})"
    salted_df = add_salt(rows, f"pmod({row_hash}, coalesce(_salts, 1))")
    replicated_df = add_salt(table, "explode(sequence(0L, coalesce(_salts, 1) - 1))")
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
