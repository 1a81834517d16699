"""URL classification using explicit rules, with a fallback to a path template tree learned per host.

1. Replace variable segments with wildcards: numbers and identifiers by pattern, and any segment that is rare
   for the host at that depth.
2. Starting at the root, merge sibling subtrees whose bad-label rates do not differ significantly, so that
   their label counts are pooled.
3. Smooth each template's bad-label rate towards that of the neighbouring branches. Reject templates that
   reach the purity threshold.

Everything runs in the JVM. Trees are built from leaf counts using grouped sums and salted joins, so a large host
is spread over many tasks. All trees are built together, in one pass per branching node on the path to a leaf.
"""

import itertools
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    get,
    isnull,
    least,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    translate,
    try_divide,
    unhex,
    when,
    zip_with,
)

from rotorwatch.llm.rows import wrap_rows, salted_join, unwrap_rows
from rotorwatch.sources.folders import materialize, read_parts, new_work_path

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Patterns for the variable parts of a path, most specific first: hexadecimal identifiers, then numbers.
WILDCARD_PATTERNS = (
    (r"(?<![0-9A-Za-z-])[0-9A-Fa-f-]{16,}+(?![0-9A-Za-z])", "{id}"),
    (r"[0-9]+", "{n}"),
)

# Host name keywords that indicate gambling, drug and link spam.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Key columns identifying a leaf's current node in its host's tree.
NODE_KEY = ["host", "template"]

# Prior bad-label rate for the root, which has no parent to inherit one from.
ROOT_PRIOR = 0.5


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for the path template tree.

    A segment stays literal if at least ``min_support`` of the host's URLs have it at that level. Siblings are bucketed
    into ``bands`` by bad-label rate, and those within ``max_z`` standard errors of their band's rate are merged.
    ``prior_weight`` is the smoothing pseudo-count. A template is rejected if it has at least one label and its purity
    is at least ``min_purity``.
    """

    min_support: int = 5
    bands: int = 4
    max_z: float = 2.0
    prior_weight: float = 4.0
    min_purity: float = 0.8


def url_host(url: Column) -> Column:
    """Extract the host after the first ``://``, lower-casing ASCII letters only. Empty if there is no host."""
    host = regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query and fragment. Empty if there is no host."""
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 2)


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""

    def match_rule(rule: UrlRule) -> Column:
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(
            matches,
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )

    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    return coalesce(
        *map(match_rule, ranked_rules),
        lit(None).cast("STRUCT<name: STRING, verdict: STRING>"),
    )


def seed_label(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Derive a label for unlabelled crawls: bad if the host has a spam word, else per the matching rule, else null."""
    host = url_host(url)
    has_spam_word = arrays_overlap(split(host, "[^a-z]+"), lit(list(SPAM_WORDS)))
    return has_spam_word | (
        match_longest_rule(host, url_path(url), rules)["verdict"] == BLOCK
    )


def _split_path_segments(path: Column) -> Column:
    """Split a path into segments, replacing identifiers and numbers with wildcards."""
    for pattern, wildcard in WILDCARD_PATTERNS:
        path = regexp_replace(path, pattern, wildcard)
    return split(regexp_replace(path, "^/", ""), "/")


def _generalise_rare_segments(urls: DataFrame, config: TemplateTree) -> DataFrame:
    """Convert ``segments`` to a ``branch``, replacing segments that are rare for their host and level with ``*``."""
    # Key on a hash of host and path to avoid copying a long path once per exploded segment.
    urls = materialize(
        urls.withColumn("shape", unhex(sha2(concat_ws("/", "host", "segments"), 256)))
    )
    path_counts = urls.groupBy("host", "shape", "segments").count()
    segments = path_counts.select(
        "host", "shape", "count", posexplode("segments").alias("level", "segment")
    )
    keys = ["host", "level", "segment"]
    frequent = (
        segments.groupBy(keys)
        .agg(F.sum("count").alias("support"))
        .filter(col("support") >= config.min_support)
    )

    with_support = salted_join(segments, frequent, keys, ["shape"], "left")
    entry = struct(
        "level", when(isnull("support"), "*").otherwise(col("segment")).alias("segment")
    )
    branches = with_support.groupBy("shape").agg(
        sort_array(collect_list(entry))["segment"].alias("branch")
    )
    return salted_join(urls, branches, ["shape"], ["lot"], "inner").drop(
        "segments", "shape"
    )


def _label_sums(prefix: str = "") -> list[Column]:
    """Return sum aggregates for the ``bad`` and ``labelled`` counts, aliased with the given prefix."""
    return [F.sum(name).alias(prefix + name) for name in ("bad", "labelled")]


def _smoothed_bad_rate(
    bad_count: Column, labelled_count: Column, config: TemplateTree
) -> Column:
    return (bad_count + config.prior_weight * col("prior")) / (
        labelled_count + config.prior_weight
    )


def _extend_to_next_fork(leaves: DataFrame, config: TemplateTree) -> DataFrame:
    """Add node label counts and ``prior`` to each leaf, and extend its ``template`` until the node ``forks`` or ends.

    A node's prior is derived from its parent's prior and its siblings' labels, so no label is counted twice.
    Levels with no siblings or no labels cause no merges or prior updates, so they are traversed in a single step.
    """
    level, length = col("level"), size("branch")
    suffix = F.slice("branch", level + 1, length)
    # The common prefix of a set of paths equals that of its lexicographic minimum and maximum.
    matches = zip_with(
        F.min(suffix), F.max(suffix), lambda left, right: left.eqNullSafe(right)
    )
    nodes = leaves.groupBy(NODE_KEY).agg(
        *_label_sums("node_"), array_position(matches, False).alias("fork")
    )

    has_fork = (col("fork") > 0) & (col("node_labelled") > 0)
    num_levels = when(has_fork, col("fork").cast("int") - 1).otherwise(length)
    updates = {
        "template": concat_ws(
            "/", "template", F.slice("branch", level + 1, num_levels)
        ),
        "level": level + num_levels,
        "prior": _smoothed_bad_rate(
            expr("parent_bad - node_bad"),
            expr("parent_labelled - node_labelled"),
            config,
        ),
        "forks": has_fork,
    }
    return (
        salted_join(leaves, nodes, NODE_KEY, ["branch"], "inner")
        .withColumns(updates)
        .fillna({"prior": ROOT_PRIOR})
    )


def _descend(leaves: DataFrame, config: TemplateTree) -> DataFrame:
    """Extend each leaf's ``template`` by one level, merging similar siblings. The current node becomes the parent."""
    leaves = leaves.withColumn(
        "step", coalesce(concat(lit("/"), get("branch", col("level"))), lit(""))
    )
    bad_rate = try_divide("bad", "labelled")
    labelled_count = col("labelled")
    children = (
        leaves.filter((col("step") != "") & (labelled_count > 0))
        .groupBy(*NODE_KEY, "step")
        .agg(*_label_sums())
    )
    children = children.withColumn(
        "band", least(floor(bad_rate * config.bands), lit(config.bands - 1))
    )
    bands = children.groupBy(*NODE_KEY, "band").agg(*_label_sums("band_"))

    pooled_rate = try_divide("band_bad", "band_labelled")
    has_band_siblings = labelled_count < col("band_labelled")
    is_similar = (
        bad_rate - pooled_rate
    ) ** 2 * labelled_count <= config.max_z**2 * pooled_rate * (1 - pooled_rate)
    merged = salted_join(
        children, bands, [*NODE_KEY, "band"], ["step"], "inner"
    ).filter(has_band_siblings & is_similar)

    return salted_join(
        leaves,
        merged.select(*NODE_KEY, "step", "band"),
        [*NODE_KEY, "step"],
        ["branch"],
        "left",
    ).select(
        *("host", "branch", "bad", "labelled", "prior"),
        concat("template", coalesce(concat(lit("/~"), "band"), "step")).alias(
            "template"
        ),
        (col("level") + 1).alias("level"),
        col("node_bad").alias("parent_bad"),
        col("node_labelled").alias("parent_labelled"),
    )


def _build_templates(branches: DataFrame, config: TemplateTree) -> DataFrame:
    """Return the ``template``, its ``purity`` and a ``rejected`` flag for each ``host`` and ``branch``."""
    spark, null = branches.sparkSession, lit(None)
    counts = count("is_bad").alias("labelled"), count_if("is_bad").alias("bad")
    leaves = branches.groupBy("host", "branch").agg(*counts)
    leaves = leaves.withColumns(
        {"template": lit(""), "level": lit(0), "prior": null.cast("double")}
    )
    leaves = leaves.withColumns(
        {"parent_bad": null.cast("long"), "parent_labelled": null.cast("long")}
    )

    folder = new_work_path(spark, "templates")
    for iteration in itertools.count():
        extended = materialize(
            _extend_to_next_fork(materialize(leaves), config),
            f"{folder}/pass-{iteration}",
        )
        pending = extended.filter("forks")
        if pending.isEmpty():
            break
        leaves = _descend(pending, config)

    completed = read_parts(spark, folder, extended.schema).filter(~col("forks"))
    purity = _smoothed_bad_rate(col("node_bad"), col("node_labelled"), config)
    is_rejected = (col("node_labelled") > 0) & (purity >= config.min_purity)
    return completed.select(
        "host",
        "branch",
        "template",
        purity.alias("purity"),
        is_rejected.alias("rejected"),
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
    id_col: str | None = None,
    config: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the ``verdict``, and the path's ``template`` and its ``purity``.

    ``is_bad`` is the label, null for unlabelled rows. ``id_col`` is only used as a salt to spread duplicate URLs
    across tasks. A matching rule determines the verdict; otherwise a URL is blocked if its template is rejected. In
    a template, ``*`` denotes rare segments, and ``~`` followed by a band number denotes merged ones.

    A URL that is null or has no ``://`` has an empty host and path. Paths are not truncated and rows are not
    deduplicated. Other columns pass through unless their names collide with an output column; they are shuffled, so
    drop large ones first. Empty input gives an empty result.
    """
    url = col(url_col)
    host = col("host")
    path = col("path")
    salt = F.hash(url, id_col or url_col).alias("lot")
    urls = wrap_rows(
        pages,
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        is_bad.alias("is_bad"),
        salt,
    )
    branches = materialize(
        _generalise_rare_segments(
            urls.withColumn("segments", _split_path_segments(path)), config
        )
    )
    scored = salted_join(
        branches,
        _build_templates(branches, config),
        ["host", "branch"],
        ["lot"],
        "inner",
    )

    rule = match_longest_rule(host, path, rules)
    verdict = coalesce(rule["verdict"], when(col("rejected"), BLOCK).otherwise(ALLOW))
    template_cols = {name: col(name) for name in ("template", "purity")}
    return unwrap_rows(
        scored,
        host=host,
        path=path,
        rule=rule["name"],
        verdict=verdict,
        **template_cols,
    )
