"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

# Maximum number of tasks that the rows of one join key can be spread across.
SALT_BUCKETS = 1024

# Identifies a document even when ids are null or duplicated. Rows with the same key have the same text.
DOCUMENT_KEY = ["owner", "version"]


def sanitise_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns: the document id (-1 if null) and a hash of the text."""
    return [
        coalesce(col(id_col).cast("long"), lit(-1)).alias("owner"),
        xxhash64(text_col).alias("version"),
    ]


def wrap_rows(rows: DataFrame, *working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the working columns."""
    return rows.select(struct("*").alias("row"), *working_cols)


def unwrap_rows(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the result columns, replacing any input column of the same name."""
    results_by_name = {
        name.lower(): result.alias(name) for name, result in result_cols.items()
    }
    row_cols = [
        results_by_name.pop(name.lower(), col("row")[name].alias(name))
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(*row_cols, *results_by_name.values())


def bounded_sample(rows: DataFrame, max_rows: int, key_col: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by the hash of ``key_col``, pre-filtering each partition before the sort."""
    key_hash = xxhash64(key_col)
    return (
        rows.filter(pmod(key_hash, lit(max(1, rows.count()))) < 2 * max_rows)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def salt(*columns: Column | str) -> Column:
    """Return a ``salt`` column that distributes rows evenly by hashing the given columns."""
    return pmod(F.hash(*columns), lit(SALT_BUCKETS)).alias("salt")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key, salting on ``salt_cols`` to reduce skew.

    Each lookup row is replicated only for the salts that occur with its key, so non-skewed keys add little cost.
    """
    salted = rows.select("*", salt(*salt_cols))
    replicated_lookup = (
        salted.select(*join_keys, "salt").distinct().join(lookup, list(join_keys))
    )
    return salted.join(replicated_lookup, [*join_keys, "salt"], how).drop("salt")
