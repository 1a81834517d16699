"""Synthetic documents and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter

import xxhash
from pyspark.sql.functions import lit

from rotorwatch.sources.tables import create_small_dataframe

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "owner",
    "version",
    "salt",
    "bytes",
    "spans",
    "count",
    "start",
    "shape",
    "node",
    "a.b",
)

WORD_PATTERN = re.compile("[^\x20\x09-\x0d]+")


def prose(seed, n_words):
    """Generate a sequence of random words that is unique to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulnrstdmé", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) rows, with extra columns that test for name collisions."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id LONG, text STRING")
    )


def preserves_conflicting_columns(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def row_multiset(rows):
    return Counter(map(tuple, rows))


def min_id_per_component(ids, is_linked):
    """Return the minimum non-null ID in each node's connected component, with edges given by ``is_linked(i, j)``."""
    components = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if components[i] != components[j] and is_linked(i, j):
                old, new = components[i], components[j]
                components = [
                    new if component == old else component for component in components
                ]
    min_ids = {}
    for component, node_id in zip(components, ids):
        if node_id is not None:
            min_ids[component] = min(node_id, min_ids.get(component, node_id))
    return [min_ids.get(component) for component in components]


def reference_simhash(text):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        format(xxhash.xxh64(shingle.encode(), seed=42).intdigest(), "064b")
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_repeated_spans(texts, length):
    """Return each text's maximal byte spans covered by ``length``-byte windows that repeat in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + length])
        for data in encoded
        for i in range(len(data) - length + 1)
    )
    result = []
    for data in encoded:
        spans = []
        for i in range(len(data) - length + 1):
            if counts[hash(data[i : i + length])] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= i else i
                spans.append((start, i + length))
        result.append(spans)
    return result


def reference_passage_counts(texts, n_words):
    """Count each text's words covered by repeated n-grams of ``n_words``, and the maximal runs they form."""
    tokenized = [WORD_PATTERN.findall(text or "") for text in texts]
    ngrams_by_text = [
        list(zip(*(words[i:] for i in range(n_words)))) for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    result = []
    for ngrams in ngrams_by_text:
        repeated = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n_words)
        }
        result.append((len(repeated), sum(i - 1 not in repeated for i in repeated)))
    return result


def reference_repeated_passages(texts, length, n_words):
    """Return the spans of :func:`reference_repeated_spans`, merged with those of repeated n-grams of ``n_words``."""
    tokenized = [
        list(re.finditer(WORD_PATTERN.pattern.encode(), (text or "").encode()))
        for text in texts
    ]
    ngrams_by_text = [
        list(zip(*([word[0] for word in words[i:]] for i in range(n_words))))
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    result = []
    for words, ngrams, spans in zip(
        tokenized, ngrams_by_text, reference_repeated_spans(texts, length)
    ):
        repeated = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n_words)
        }
        spans += [
            (words[i].start(), words[i + (i + 1 in repeated)].end()) for i in repeated
        ]
        covered = {i for span in spans for i in range(*span)}
        boundaries = sorted(covered ^ {i + 1 for i in covered})
        result.append(list(zip(boundaries[::2], boundaries[1::2])))
    return result


def outside(text, spans):
    """Return the byte segments of a text that the spans do not cover."""
    data = (text or "").encode()
    boundaries = [0, *(boundary for span in spans for boundary in span), len(data)]
    return [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
