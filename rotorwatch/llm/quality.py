"""Quality rules for documents, run as a cascade that stops at the first rule that rejects.

The order of the rules does not change a verdict, only its cost. So each rule's cost and rejections are
measured on a sample, and the rules that reject most per second of work go first.
"""

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, rand

from rotorwatch.llm.rows import wrap_rows, unwrap_rows, sanitise_text

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
BULLETS = tuple(mark.encode() for mark in ("-", "*", "•", "‣", "◦"))
ELLIPSES = tuple(mark.encode() for mark in ("...", "…"))

# Any character beyond ASCII counts as a letter.
LETTER_PATTERN = re.compile(rb"[A-Za-z\x80-\xff]")

SAMPLE_DOCUMENTS = 1000


def _measure(compute: Callable) -> property:
    """A property that is computed when it is first read."""

    def read(document: "Document"):
        if compute.__name__ not in document.measured:
            document.measured[compute.__name__] = compute(document)
        return document.measured[compute.__name__]

    return property(read, doc=compute.__doc__)


class Document:
    """A text in UTF-8 and its measures, of which only those that are asked for cost anything."""

    def __init__(self, text: bytes) -> None:
        self.text, self.measured = text, {}

    @_measure
    def words(self) -> list[bytes]:
        """What lies between ASCII white space."""
        return self.text.split()

    @_measure
    def lines(self) -> list[bytes]:
        """The lines that hold a word."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @_measure
    def n_words(self) -> int:
        return len(self.words)

    @_measure
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text.translate(None, b" \t\n\v\f\r").decode())

    @_measure
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @_measure
    def n_capitals(self) -> int:
        return len(self.text) - len(self.text.translate(None, CAPITALS))

    @_measure
    def n_letterless_words(self) -> int:
        return sum(
            1
            for word in self.words
            if not word.isalpha() and not LETTER_PATTERN.search(word)
        )

    @_measure
    def n_dup_lines(self) -> int:
        """Lines that equal an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @_measure
    def n_bullet_lines(self) -> int:
        return sum(line.lstrip().startswith(BULLETS) for line in self.lines)

    @_measure
    def n_ellipsis_lines(self) -> int:
        return sum(line.rstrip().endswith(ELLIPSES) for line in self.lines)

    @_measure
    def n_repeat_words(self) -> int:
        """Words inside a window of three words that the text has more than once."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        times = Counter(windows)
        if len(times) == len(windows):
            return 0
        repeated = np.fromiter(map(times.__getitem__, windows), np.int64) > 1
        return int(np.count_nonzero(np.convolve(repeated, [1, 1, 1])))


@dataclass(frozen=True)
class Rule:
    """A reason to reject a document. It must give an answer for any text, whatever ran before it."""

    name: str
    rejects: Callable[[Document], bool]


# After the rules of Rae et al. (2021), without those that assume English or a greatest length.
QUALITY_RULES = (
    Rule("too_short", lambda doc: doc.n_words < 50),
    Rule("repeated_phrases", lambda doc: 100 * doc.n_repeat_words > 50 * doc.n_words),
    Rule("repeated_lines", lambda doc: 100 * doc.n_dup_lines > 50 * len(doc.lines)),
    Rule(
        "odd_word_length",
        lambda doc: not 3 * doc.n_words <= doc.word_chars <= 12 * doc.n_words,
    ),
    Rule("symbols", lambda doc: 100 * doc.n_symbols > 4 * len(doc.text)),
    Rule("shouting", lambda doc: 100 * doc.n_capitals > 35 * len(doc.text)),
    Rule("few_letters", lambda doc: 100 * doc.n_letterless_words > 30 * doc.n_words),
    Rule("bullet_list", lambda doc: 100 * doc.n_bullet_lines > 90 * len(doc.lines)),
    Rule(
        "teasers",
        lambda doc: doc.n_ellipsis_lines > 1
        and 100 * doc.n_ellipsis_lines > 30 * len(doc.lines),
    ),
    Rule("placeholder", lambda doc: b"lorem ipsum" in doc.text.lower()),
)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = QUALITY_RULES,
    text_col: str = "text",
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> tuple[np.ndarray, np.ndarray]:
    """Try each rule alone on at most ``sample_documents`` random rows: (seconds, rejected), by row and rule."""

    def try_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            seconds, rejected = (
                np.zeros((len(batch), len(rules)), kind) for kind in (float, bool)
            )
            for row, text in enumerate(batch["text"].to_pylist()):
                for column, rule in enumerate(rules):
                    started = time.perf_counter()
                    rejected[row, column] = rule.rejects(Document(text))
                    seconds[row, column] = time.perf_counter() - started
            yield pa.record_batch(
                {"seconds": list(seconds), "rejected": list(rejected)}
            )

    sample = docs.sample(min(1.0, sample_documents / max(1, docs.count())), seed=0)
    texts = sample.select(sanitise_text(text_col).cast("binary").alias("text"))
    trials = texts.mapInArrow(
        try_rules, "seconds ARRAY<DOUBLE>, rejected ARRAY<BOOLEAN>"
    )
    rows = trials.orderBy(rand(0)).limit(sample_documents).collect()
    shape = len(rows), len(rules)
    return (
        np.reshape([row.seconds for row in rows], shape),
        np.reshape([row.rejected for row in rows], shape) > 0,
    )


def order_rules(
    rules: Sequence[Rule], seconds: np.ndarray, rejected: np.ndarray
) -> list[Rule]:
    """The rules by rejections per second, each judged on the sampled rows that those before it let through."""
    waiting, ordered = list(range(len(rules))), []
    while waiting:
        # Half a rejection is granted to every rule, so that those which rejected nothing go by cost.
        worth = (rejected.sum(axis=0) + 0.5) / (seconds.sum(axis=0) + 1e-9)
        best = max(waiting, key=worth.__getitem__)
        waiting.remove(best)
        ordered.append(rules[best])
        seconds = seconds[~rejected[:, best]]
        rejected = rejected[~rejected[:, best]]
    return ordered


def _apply_rules(
    docs: DataFrame, rules: Sequence[Rule], text_col: str, measures: Sequence[str]
) -> DataFrame:
    cascade = order_rules(rules, *profile_rules(docs, rules, text_col))
    fields = pa.struct(
        [("rejected_by", pa.string()), *((name, pa.int64()) for name in measures)]
    )

    def verdict(document: Document) -> tuple:
        reason = next((rule.name for rule in cascade if rule.rejects(document)), None)
        return reason, *(getattr(document, name) for name in measures)

    @arrow_udf(
        ", ".join(["rejected_by STRING", *(f"{name} LONG" for name in measures)])
    )
    def run_cascade(texts: pa.Array) -> pa.Array:
        return pa.array([verdict(Document(text.as_py())) for text in texts], fields)

    return wrap_rows(
        docs, run_cascade(sanitise_text(text_col).cast("binary")).alias("verdict")
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = QUALITY_RULES,
    text_col: str = "text",
    measures: Sequence[str] = (),
) -> DataFrame:
    """Add the named counts of :class:`Document`, ``kept``, and the rule that a row was ``rejected_by``.

    Where several rules would reject, the one named depends on the measured order; ``kept`` never does.
    Texts are read whole, and a null text counts as empty. Each row is judged alone, repeated or not. Other
    columns pass through, but for those named like a result. An empty table gives an empty result.
    """
    counts = {name: col("verdict")[name] for name in measures}
    reason = col("verdict.rejected_by")
    return unwrap_rows(
        _apply_rules(docs, rules, text_col, measures),
        **counts,
        kept=reason.isNull(),
        rejected_by=reason,
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = QUALITY_RULES, text_col: str = "text"
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, unchanged."""
    return unwrap_rows(
        _apply_rules(docs, rules, text_col, ()).filter("verdict.rejected_by IS NULL")
    )
