"""Many-to-one lookup joins for skewed join keys."""

from pyspark.sql import DataFrame


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_col: str
) -> DataFrame:
    """Left join to ``lookup``, which has one row per ``join_key``, splitting skewed keys by ``salt_col``.

    Each lookup row is replicated only for the salt values that occur with its key, so unskewed keys stay cheap.
    """
    salted_lookup = df.select(join_key, salt_col).distinct().join(lookup, join_key)
    return df.join(salted_lookup, [join_key, salt_col], "left")
