"""Generate candidate PII spans and extract their features using only column expressions.

Each generator is a regex that favours recall over precision, and spans from different generators may overlap.
Every pattern runs in linear time and without recursion on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    flatten,
    forall,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from rotorwatch.functions.columns import let, array_scan

# Number of context characters on each side of a span.
CONTEXT_LENGTH = 32

# Prefilter: every generator requires one of these characters, so texts without them are skipped.
TRIGGER_PATTERN = r"[0-9@\[(]"

# Context cues: preceding words that make PII more or less likely, and units that follow a quantity.
POSITIVE_CUE_PATTERN = (
    "account|address|amex|api|auth|bearer|call|card|cell|contact|credential|fax|iban|key|mail|mastercard|mobile|"
    "passw|phone|secret|social security|ssn|tel|token|visa"
)
NEGATIVE_CUE_PATTERN = (
    "article|build|checksum|commit|date|digest|doi|hash|invoice|isbn|md5|model|order|page|part|price|release|score|"
    "serial|sha1|sha256|sku|timestamp|total|tracking|version"
)
UNIT_PATTERN = r"^ ?(?:(?:bytes|dollars|euros|km|kg|ms|people|units)\b|[€£])"
DATE_PATTERN = r"^(?:(?:19|20)\d\d[-./ ](?:[01]\d[-./ ][0-3]\d|(?:19|20)\d\d)|[0-3]\d[-./ ][0-3]\d[-./ ](?:19|20)\d\d)(?!\d)"

# Character classes whose counts within a span are used as features.
COUNTED_CHARACTERS = ("0-9", "A-Z", "a-f", "g-z", " ", ".", ":", "_-", "()", r"@\[")


def _keep_characters(char_class: str, value: Column) -> Column:
    return regexp_replace(value, f"[^{char_class}]+", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return F.ascii(when(index % 2 == 1, doubled).otherwise(digit)) - ord("0")

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _is_card(value: Column, fewest_digits: int = 16) -> Column:
    digits = _keep_characters("0-9", value)
    return length(digits).between(fewest_digits, 19) & _passes_luhn(digits)


def _is_phone(value: Column) -> Column:
    return length(_keep_characters("0-9", value)).between(8, 15)


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?$"),
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for candidates of one ``kind``. Matches validated by ``proof`` are classified as ``proven_kind``."""

    kind: str
    pattern: str
    proven_kind: str | None = None
    proof: Callable[[Column], Column] | None = None


# If two generators match the same span and neither validates it, the later, more specific one sets its kind.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "mailbox",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "email",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "host", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "ip", _is_ipv4_address
    ),
    CandidateGenerator("account", r"[0-9](?:[ -]?[0-9])++", "card", _is_card),
    CandidateGenerator("telephone", r"\+[0-9][ ().0-9-]+[0-9]", "phone", _is_phone),
    CandidateGenerator(
        "secret", r"(?<![0-9A-Za-z_+-])(?=[A-Za-z_+-]*+[0-9])[0-9A-Za-z_+-]{20,}+={0,2}"
    ),
    CandidateGenerator(
        "mailbox",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++(?:@| ?[\[(]at[\])] ?)[\p{L}0-9-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?)[\p{L}0-9-]++)++",
    ),
    CandidateGenerator(
        "host",
        r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
    ),
    CandidateGenerator(
        "account", r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "account",
        r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?![0-9A-Za-z])",
    ),
    CandidateGenerator(
        "telephone",
        r"(?<!\d)(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{2,8}(?:[ .-]\d{2,4}){0,3}(?!\d)",
    ),
    CandidateGenerator("identity", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
)

CANDIDATE_SCHEMA = (
    "STRUCT<generator: INT, value: STRING, before: STRING, after: STRING, start: INT, end: INT, "
    "byte_start: INT, byte_end: INT, proven: BOOLEAN>"
)


def _with_match_offsets(found: Column) -> Column:
    """Build candidates from one generator's matches, deriving offsets from cumulative match and gap lengths."""
    values, gaps = found["values"], found["gaps"]

    def build_offset(char_offset: Column, byte_offset: Column) -> Column:
        return struct(char_offset.alias("characters"), byte_offset.alias("octets"))

    def advance_offset(offset: Column, segment: Column) -> Column:
        return build_offset(
            offset["characters"] + length(segment),
            offset["octets"] + octet_length(segment),
        )

    def build_candidate(
        end_offset: Column, value: Column, match_index: Column
    ) -> Column:
        validators = [
            (index, generator.proof)
            for index, generator in enumerate(CANDIDATE_GENERATORS)
            if generator.proof
        ]
        return struct(
            found["generator"],
            value,
            right(gaps[match_index], lit(CONTEXT_LENGTH)),
            left(gaps[match_index + 1], lit(CONTEXT_LENGTH)),
            end_offset["characters"] - length(value),
            end_offset["characters"],
            end_offset["octets"] - octet_length(value),
            end_offset["octets"],
            coalesce(
                *(
                    when(found["generator"] == index, validate(value))
                    for index, validate in validators
                ),
                lit(False),
            ),
        ).cast(CANDIDATE_SCHEMA)

    segments = transform(values, lambda value, index: concat(gaps[index], value))
    offsets = array_scan(segments, build_offset(lit(0), lit(0)), advance_offset)
    return let(
        offsets,
        lambda offsets: transform(
            values,
            lambda value, index: build_candidate(offsets[index + 1], value, index),
        ),
    )


def find_candidates(text: Column) -> Column:
    """Return all candidates in a non-null text. Each generator's matches are leftmost and non-overlapping."""

    def extract_matches(generator_index: int, pattern: str) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = when(size(values) > 0, split(text, pattern))
            return struct(
                lit(generator_index).alias("generator"),
                values.alias("values"),
                gaps.alias("gaps"),
            )

        return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)

    matches_by_generator = array(
        *(
            extract_matches(index, generator.pattern)
            for index, generator in enumerate(CANDIDATE_GENERATORS)
        )
    )
    candidates = transform(
        F.filter(matches_by_generator, lambda found: found["gaps"].isNotNull()),
        _with_match_offsets,
    )
    return when(text.rlike(TRIGGER_PATTERN), flatten(candidates)).otherwise(array())


def features(candidate: Column) -> Column:
    """Return a candidate's format and context features as an array of doubles."""
    value = candidate["value"]
    before = lower(candidate["before"])
    after = lower(candidate["after"])
    format_features = [
        candidate["generator"],
        length(value),
        *(
            length(_keep_characters(char_class, value))
            for char_class in COUNTED_CHARACTERS
        ),
        length(regexp_extract(value, "[0-9]+", 0)),
        _is_card(value, fewest_digits=13),
        value.rlike(DATE_PATTERN),
        value.rlike(r"^\(?0"),
    ]
    context_features = [
        before.rlike(f"(?<![a-z])(?:{POSITIVE_CUE_PATTERN})"),
        before.rlike(f"(?<![a-z])(?:{NEGATIVE_CUE_PATTERN})s?(?![a-z])"),
        before.rlike("[=:] ?[\"']?$"),
        before.rlike(r"\p{L}\z"),
        before.rlike(r"(?:[0-9/#]|[0-9][.,:-]|(?<![$])[$€£])\z"),
        after.rlike(r"^(?:[\p{L}0-9/]|[.,:-][\p{L}0-9])"),
        after.rlike(UNIT_PATTERN),
    ]
    return array(
        *(feature.cast("double") for feature in [*format_features, *context_features])
    )
