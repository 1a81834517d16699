"""Parse labelled examples from text lines such as

    1 t:1741306966 unit:219 speed:1317.6 voltage:185.29 current:11.24 temp:51.05 noise:64.5 vibration:0.63

Lines are split on each single space. The first token is the label. The fourth to ninth tokens hold the six
features, which are read by position regardless of their keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, greatest, size, split, substring_index, when

from rotorwatch.domain import FEATURES, STATES
from rotorwatch.functions.columns import evaluate_once, is_finite

STATUS_OK = "ok"
FIRST_FEATURE_TOKEN = 3
MIN_TOKENS = FIRST_FEATURE_TOKEN + len(FEATURES)

# Matches a plain decimal number. A cast alone would also accept whitespace, NaN, hexadecimal and type suffixes.
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
LABEL_PATTERN = rf"\A{NUMBER_PATTERN} "
FEATURE_VALUES_PATTERN = rf"\A(?:[^ ]*+ ){{{FIRST_FEATURE_TOKEN}}}(?:[^: ]*+:{NUMBER_PATTERN}(?::[^ ]*+)?+(?: |\z)){{{len(FEATURES)}}}"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding a validation ``status`` and, for valid lines, the ``label`` and six features."""

    def parse_feature(index: int) -> Column:
        token = get("tokens", FIRST_FEATURE_TOKEN + index)
        return substring_index(substring_index(token, ":", 2), ":", -1).try_cast(
            "double"
        )

    parsed = lines.withColumn("tokens", split("line", " ", MIN_TOKENS + 1)).select(
        *lines.columns,
        evaluate_once(
            size("tokens").alias("token_count"),
            col("line").rlike(FEATURE_VALUES_PATTERN).alias("plain_numbers"),
            when(
                col("line").rlike(LABEL_PATTERN), get("tokens", 0).try_cast("double")
            ).alias("label"),
            *(parse_feature(index).alias(name) for index, name in enumerate(FEATURES)),
        ),
    )
    has_valid_features = col("plain_numbers") & is_finite(
        greatest(*map(F.abs, FEATURES))
    )
    status = (
        when(col("line").isNull() | (col("token_count") < MIN_TOKENS), "too_few_tokens")
        .when(col("label").isNull() | ~col("label").isin(*STATES), "bad_label")
        .when(~has_valid_features, "bad_value")
        .otherwise(STATUS_OK)
    )
    is_valid = col("status") == STATUS_OK
    return parsed.withColumn("status", status).select(
        *lines.columns,
        "status",
        when(is_valid, col("label")).cast("int").alias("label"),
        *(when(is_valid, col(name)).alias(name) for name in FEATURES),
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid examples, without their status and raw text."""
    return parsed.filter(col("status") == STATUS_OK).drop("status", "line")


def filter_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their status."""
    return parsed.filter(col("status") != STATUS_OK).drop("label", *FEATURES)
