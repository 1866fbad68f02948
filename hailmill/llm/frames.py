"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, struct

TEXT = "coalesce(make_valid_utf8(CAST(text AS string)), '')"
DOC_ID = "CAST(doc_id AS bigint) AS doc_id"

# The document id as a non-null join and sort key. Null ids sort last.
RANK = f"coalesce(CAST(doc_id AS bigint), {2**63 - 1}L) AS rank"

# Each group tracks the salts of its rows in a single 64-bit mask.
_NUM_SALTS = 64
SALT_BITMASK = "bit_or(shiftleft(1L, salt)) AS salts"

_MAX_BITMAP_WORDS = 1 << 20


def wrap_rows(df: DataFrame, *temp_cols: str | Column) -> DataFrame:
    """Nest each row in a ``row`` struct and add ``temp_cols``, avoiding column name collisions."""
    columns = (
        expr(column) if isinstance(column, str) else column for column in temp_cols
    )
    return df.select(struct("*").alias("row"), *columns)


def unwrap_rows(wrapped_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    field_names = wrapped_df.schema["row"].dataType.names
    retained_cols = [
        name.replace("`", "``")
        for name in field_names
        if name.lower() not in extra_cols
    ]
    return wrapped_df.selectExpr(
        *(f"row.`{name}` AS `{name}`" for name in retained_cols), *extra_cols
    )


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the SQL aggregate expressions ``agg_exprs``."""
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


def add_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add a ``salt`` column, hashed from the SQL columns ``spread_by``, to split skewed groups."""
    return df.selectExpr("*", f"int(pmod(xxhash64({spread_by}), {_NUM_SALTS})) AS salt")


def explode_salts(groups_df: DataFrame) -> DataFrame:
    """Replicate each group once per salt in its ``SALT_BITMASK``, ready for a salted join.

    This spreads a hot key across many tasks without replicating single-row groups.
    """
    exploded_df = groups_df.selectExpr(
        "*", f"explode(sequence(0, {_NUM_SALTS - 1})) AS salt"
    )
    return exploded_df.filter("bit_get(salts, salt) = 1").drop("salts")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *agg_exprs: str,
    spread_by: str,
    having: str = "true",
) -> DataFrame:
    """Add group aggregates to each row, using a salted join instead of a window to avoid skew.

    Only rows in groups that satisfy ``having`` are kept. The keys must not be null.
    """
    salted_df = add_salt(df, spread_by)
    aggregates_df = aggregate(salted_df, keys, *agg_exprs, SALT_BITMASK).filter(having)
    return salted_df.join(explode_salts(aggregates_df), [*keys, "salt"]).drop("salt")


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` may be in ``keys_df``, so a later join need not shuffle the rest.

    False positives are possible, but false negatives are not. The bitmap is capped at about a
    million words regardless of key count. It saturates at tens of millions of keys, when most rows
    pass and the filtering falls to the join.
    """
    hash_expr = f"xxhash64({key})"
    word_expr = f"pmod(shiftright({hash_expr}, 6), {_MAX_BITMAP_WORDS}) AS word"
    bit_expr = f"int({hash_expr} & 63)"
    key_bits_df = keys_df.selectExpr(word_expr, f"shiftleft(1L, {bit_expr}) AS bits")
    bitmap_df = broadcast(aggregate(key_bits_df, ["word"], "bit_or(bits) AS bits"))
    filtered_df = (
        df.selectExpr("*", word_expr)
        .join(bitmap_df, "word")
        .filter(f"bit_get(bits, {bit_expr}) = 1")
    )
    return filtered_df.select(df.columns)
