"""A starter model for corpora without PII labels.

It is trained on synthetic sentences that Spark generates from the templates below. All values are random and
are not taken from real personal data.
"""

import string
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    inline,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from rotorwatch.llm.pii_model import SpanModel, train_span_model

# The alphabet sampled for each template placeholder.
PLACEHOLDERS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# Templates for the text before and after a value. Neutral context carries no signal about the label.
NEUTRAL_PREFIXES = (
    "",
    "??? ????? ",
    "?????. ?? ",
    "????,\n",
    "^????? ?? (",
    "????!! ",
    "??? | ",
    "???$$$ ",
)
SUFFIXES = (
    "",
    " ????? ???",
    ". ^???",
    ", ?? ????",
    "\n^???? ??",
    ") ???",
    "!! ????",
    '" ????',
)
ACCOUNT_PREFIXES = ("card ", "Visa: ", "account no. ", "IBAN: ")
PHONE_PREFIXES = ("phone: ", "Tel. ", "call me on ", "fax ")
SECRET_PREFIXES = ('??? token = "', "api_key=", "password: ", "Bearer ")
NON_PII_PREFIXES = (
    "order ",
    "tracking no. ",
    "serial: ",
    "part ",
    "total ",
    "price: €",
    "version ",
)

# Each entry is (is_pii, prefixes, *value_templates).
VALUE_TEMPLATES = (
    (
        True,
        NEUTRAL_PREFIXES,
        "????ü??.##@?????.com",
        "é????.#@????.example.org",
        "?ö????.???????@???????.????.de",
    ),
    (
        True,
        NEUTRAL_PREFIXES,
        "?? [at] ????? [dot] com",
        "???.????(at)????.de",
        "?ñ?@??.es",
    ),
    (
        True,
        NEUTRAL_PREFIXES + ACCOUNT_PREFIXES,
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
    ),
    (
        True,
        NEUTRAL_PREFIXES + ACCOUNT_PREFIXES,
        "DE## #### #### #### #### ##",
        "GB##^^^^" + "#" * 14,
        "FR" + "#" * 25,
    ),
    (True, ACCOUNT_PREFIXES, "3### ###### #####", "3" + "#" * 14, "#" * 10, "#" * 12),
    (
        True,
        NEUTRAL_PREFIXES + PHONE_PREFIXES,
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0## #### ####",
    ),
    (
        True,
        PHONE_PREFIXES,
        "###-####",
        "0###/#######",
        "### ### ###",
        "0#########",
        "+# ######",
    ),
    (True, (*NEUTRAL_PREFIXES, "SSN ", "social security number: "), "###-##-####"),
    (
        True,
        (*NEUTRAL_PREFIXES, "address "),
        "2001:db8:%%%%:%%%::%%%%",
        ":".join(["%%%%"] * 8),
        ":".join(["%%"] * 6),
    ),
    (True, SECRET_PREFIXES, "%" * 40, "%" * 32, "#" + "*" * 23, "#" + "*" * 42 + "="),
    (
        True,
        NEUTRAL_PREFIXES + SECRET_PREFIXES,
        "AKIA^^#^^^^#^^^^^#^^",
        "ghp_#" + "*" * 35,
        "sk-#" + "*" * 39,
    ),
    (
        False,
        NEUTRAL_PREFIXES,
        "##",
        "###",
        "19##",
        "20##",
        "#####",
        "#######",
        "## ###",
        "# ### ###",
        "##-##",
        "###-###",
    ),
    (
        False,
        NEUTRAL_PREFIXES,
        "##.##",
        "###.###",
        "####.##",
        "3." + "#" * 14,
        "0." + "#" * 16,
        "##/##",
        "+#.##",
        "+## ##",
    ),
    (
        False,
        NEUTRAL_PREFIXES + PHONE_PREFIXES,
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/2#/20##",
        "19##-20##",
        "20##-1#-2# 1#:3#:4#",
    ),
    (
        False,
        NEUTRAL_PREFIXES,
        "19## 19## 20## 20##",
        "# # # # # # # #",
        "## " * 7,
        "978-#-###-#####-#",
        "17" + "#" * 11,
    ),
    (
        False,
        NEUTRAL_PREFIXES,
        "#" * 24,
        "#" * 40,
        "#" * 90,
        "# " * 20,
        "### " * 25,
        "#.#.#." + "#" * 22,
    ),
    (False, ACCOUNT_PREFIXES + PHONE_PREFIXES, "##", "###", "20##", "##.##"),
    (
        False,
        NON_PII_PREFIXES,
        "#" * 16,
        "#" * 10,
        "####-####-####-####",
        "###-###-####",
        "###-##-####",
    ),
    (False, NON_PII_PREFIXES, "^^##^^^^####", "### ### ###", "#########"),
    (
        False,
        NEUTRAL_PREFIXES + NON_PII_PREFIXES,
        "#.#.3###.##",
        "1#.0.1####.#",
        "3##.4##.5##.6##",
    ),
    (
        False,
        (*NEUTRAL_PREFIXES, "commit ", "sha256: ", "md5="),
        "%" * 40,
        "%" * 64,
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    ),
    (
        False,
        (*NEUTRAL_PREFIXES, "???.org/", "name = "),
        "?????-???-??????-20##-????",
        "??????_?????_????_v#",
    ),
)

SYNTHETIC_TEXT_COUNT = 8000


def _choose_by_hash(choices: Column, *seed: Column) -> Column:
    return choices[pmod(F.hash("id", *seed), size(choices))]


def _fill_template(templates: Column, output_col: str) -> Column:
    """Choose a template and replace its placeholders with pseudorandom characters."""
    alphabets = create_map(
        *(
            lit(item)
            for placeholder, alphabet in PLACEHOLDERS.items()
            for item in (placeholder, alphabet)
        )
    )

    def fill_char(char: Column, index: Column) -> Column:
        return _choose_by_hash(
            split(coalesce(try_element_at(alphabets, char), char), ""),
            lit(output_col),
            index,
        )

    return array_join(
        transform(split(_choose_by_hash(templates, lit(output_col)), ""), fill_char), ""
    ).alias(output_col)


def generate_synthetic_texts(
    spark: SparkSession, count: int = SYNTHETIC_TEXT_COUNT, first: int = 0
) -> DataFrame:
    """Generate sentences containing one value each, as ``text`` and labelled ``spans``.

    ``first`` is the starting row id; change it to generate different sentences.
    """
    structs = [
        struct(lit(is_pii), lit(list(prefixes)), lit(values))
        for is_pii, prefixes, *values in VALUE_TEMPLATES
    ]
    templates = array(*structs).cast(
        "ARRAY<STRUCT<personal: BOOLEAN, leads: ARRAY<STRING>, values: ARRAY<STRING>>>"
    )
    templates_df = spark.range(first, first + count, numPartitions=1).select(
        "id", inline(array(_choose_by_hash(templates)))
    )
    parts = {"lead": col("leads"), "value": col("values"), "rest": lit(list(SUFFIXES))}
    filled_df = templates_df.select(
        "personal", *(_fill_template(choices, name) for name, choices in parts.items())
    )
    span = struct(
        length("lead").alias("start"), length(concat("lead", "value")).alias("end")
    )
    spans = when(col("personal"), array(span)).otherwise(array())
    return filled_df.select(concat(*parts).alias("text"), spans.alias("spans"))


@cache
def starter_span_model(spark: SparkSession) -> SpanModel:
    """Return a model trained on the synthetic sentences, cached per Spark session."""
    return train_span_model(generate_synthetic_texts(spark))
