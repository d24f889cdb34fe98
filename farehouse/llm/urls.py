"""URL classification using allow/block rules, with a per-host tree of path templates as the fallback.

The tree is built one path level at a time. Id-like segments, and rare segments with many siblings, are replaced by a
wildcard. Siblings whose labels do not differ significantly from the others' are also merged into that wildcard, along
with their subtrees. A template is rejected if the smoothed rate of bad labels among its URLs is high.

Only aggregations and joins are used. URLs are pre-aggregated to counts per distinct path shape, so even a host with a
third of the crawl contributes just one row per shape.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, cycle, repeat
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from farehouse.llm.frames import (
    aggregate_for_join,
    temp_column_name,
    with_struct_fields,
    with_lookup,
)
from farehouse.operators.scratch import Scratch, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Numbers, dates, hashes and UUIDs, with or without a file extension.
_ID_SEGMENT_PATTERN = r"(?<=/)(?:[0-9][0-9_.-]*|(?=[a-fA-F-]*[0-9])[0-9a-fA-F-]{8,})(?:\.[A-Za-z0-9]{1,5})?(?=/|\z)"
_WILDCARD = "*"
_NODE_KEY = ["host", "template"]
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and classifying path templates."""

    # A segment with fewer URLs than this is treated as variable if its parent has at least `many_siblings` children.
    least_urls: int = 5
    many_siblings: int = 10
    # Siblings are merged unless their bad-label rates differ by more than this many standard errors.
    significance: float = 1.96
    # Smoothing prior: each template starts with `prior_weight` pseudo-counts, a `prior_share` fraction of them bad.
    prior_share: float = 0.5
    prior_weight: float = 2.0
    reject_from: float = 0.8
    # Beyond this depth, the remaining segments collapse into one wildcard once they can no longer change a verdict.
    depth: int = 8


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`. Empty if null or missing `://`."""
    host = coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to `?` or `#`. Empty if the URL is null or missing `://`."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule as a (rule, verdict) struct. Ties go to the rule listed first."""
    matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _normalise_path(path: Column) -> Column:
    """Drop empty path segments and replace id-like segments with wildcards."""
    return concat_ws(
        "/",
        array_remove(
            split(regexp_replace(path, _ID_SEGMENT_PATTERN, _WILDCARD), "/"), ""
        ),
    )


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _find_branches_to_merge(segments: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the (host, template, segment) branches to merge into their parent's wildcard."""
    branches = (
        segments.where("segment != ''")
        .groupBy("host", "template", "segment")
        .agg(*_sum_counts())
    )
    parents = aggregate_for_join(
        branches, _NODE_KEY, count("*").alias("children"), *_sum_counts("all_")
    )
    n_labels = col("labelled")
    n_sibling_labels = col("all_labelled") - col("labelled")
    pooled_rate = try_divide("all_bad", "all_labelled")
    rate_diff = try_divide("bad", n_labels) - try_divide(
        col("all_bad") - col("bad"), n_sibling_labels
    )
    std_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (try_divide(lit(1), n_labels) + try_divide(lit(1), n_sibling_labels))
    )
    # Null if either side has no labels, as there is then no evidence for or against merging.
    is_similar = F.abs(rate_diff) <= settings.significance * std_error
    is_variable = (col("urls") < settings.least_urls) & (
        col("children") >= settings.many_siblings
    )
    to_merge = branches.join(parents, _NODE_KEY).where(
        coalesce(is_similar, is_variable)
    )
    return to_merge.select(
        "host", "template", "segment", lit(_WILDCARD).alias("branch")
    )


def _purity(n_bad: Column, n_labelled: Column, settings: TreeSettings) -> Column:
    return try_divide(
        n_bad + settings.prior_share * settings.prior_weight,
        n_labelled + settings.prior_weight,
    )


def _descend_one_level(placed: DataFrame, settings: TreeSettings) -> DataFrame:
    """Advance each shape one level, appending the first segment of `rest`, or a wildcard, to its template."""
    segments = placed.withColumn("segment", coalesce(get("rest", 0), lit("")))
    joined = segments.join(
        _find_branches_to_merge(segments, settings),
        ["host", "template", "segment"],
        "left",
    )
    next_template = concat_ws(
        "/", "template", coalesce("branch", nullif("segment", lit("")))
    )
    updates = {"template": next_template, "rest": F.slice("rest", 2, size("rest"))}
    return joined.withColumns(updates).drop("segment", "branch")


def _descend_to_next_fork(placed: DataFrame, settings: TreeSettings) -> DataFrame:
    """Advance each template's shapes to their first differing segment, collapsing `settled` suffixes to one wildcard.

    Suffixes are `settled` if they are all identical, or if every subset of them would get the same verdict.
    """
    has_suffix = size("rest") > 0
    n_bad = F.sum("bad")
    min_purity = _purity(lit(0), F.sum("labelled") - n_bad, settings)
    max_purity = _purity(n_bad, n_bad, settings)
    same_verdict = (
        (count("*") == 1)
        | (max_purity < settings.reject_from)
        | (min_purity >= settings.reject_from)
    )
    nodes = aggregate_for_join(
        placed.where(has_suffix), _NODE_KEY, same_verdict.alias("settled")
    )
    levels = placed.select(
        *_NODE_KEY, posexplode("rest").alias("level", "segment")
    ).groupBy(*_NODE_KEY, "level")
    forks = levels.agg((F.min("segment") < F.max("segment")).alias("differ")).where(
        "differ"
    )
    forks = aggregate_for_join(forks, _NODE_KEY, F.min("level").alias("fork"))
    should_collapse = has_suffix & col("settled")
    common_length = coalesce("fork", size("rest"))
    consumed = when(should_collapse, array(lit(_WILDCARD * 2))).otherwise(
        F.slice("rest", 1, common_length)
    )
    remaining = F.slice(
        "rest", common_length + 1, when(should_collapse, 0).otherwise(size("rest"))
    )
    updates = {"template": concat_ws("/", "template", consumed), "rest": remaining}
    return (
        placed.join(nodes, _NODE_KEY, "left")
        .join(forks, _NODE_KEY, "left")
        .withColumns(updates)
        .drop("settled", "fork")
    )


def _templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each (host, shape) to its `template` and the template's smoothed bad-label rate, `purity`."""
    root_columns = {"template": lit(""), "rest": array_remove(split("shape", "/"), "")}
    with Scratch() as scratch:
        placed = scratch.keep(shapes.withColumns(root_columns))
        steps = chain(
            repeat(_descend_one_level, settings.depth),
            cycle((_descend_to_next_fork, _descend_one_level)),
        )
        while not placed.where("size(rest) > 0").isEmpty():
            placed = scratch.advance(placed, next(steps)(placed, settings))
        purity = _purity(F.sum("bad"), F.sum("labelled"), settings)
        scored = placed.join(
            aggregate_for_join(placed, _NODE_KEY, purity.alias("purity")), _NODE_KEY
        )
        return materialize(
            scored.select(struct("host", "shape").alias("key"), "template", "purity")
        )


def with_url_verdicts(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
    url: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the matching `rule` (or null), `verdict`, `template` and the template's `purity`.

    A matching rule determines the verdict. Otherwise it is `block` for a rejected template and `allow` for any other.
    The tree is trained on rule verdicts and, for unmatched rows, on `is_bad`: true, false, or null if unlabelled.

    Null URLs and URLs without `://` have an empty host and path, and share a template. A template with no labels uses
    the prior as its purity. Duplicate rows are each counted and preserved, and empty input produces empty output.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    parts_col = temp_column_name()
    rule_col = temp_column_name()
    match_col = temp_column_name()
    host = col(parts_col)["host"]
    path = col(parts_col)["path"]
    rule = col(rule_col)
    parsed = pages.withColumn(
        parts_col, struct(url_host(url).alias("host"), url_path(url).alias("path"))
    )
    parsed = parsed.withColumn(rule_col, _match_longest_rule(host, path, rules))
    key = struct(host.alias("host"), _normalise_path(path).alias("shape"))
    label = coalesce(rule["verdict"] == BLOCK, lit(is_bad).cast("boolean"))

    by_shape = parsed.select(key.alias("key"), label.alias("is_bad")).groupBy(
        "key.host", "key.shape"
    )
    shapes = by_shape.agg(count("*"), count("is_bad"), count_if("is_bad")).toDF(
        "host", "shape", *_COUNT_COLUMNS
    )
    purity = col(match_col)["purity"]
    result = struct(
        host.alias("host"),
        path.alias("path"),
        rule["rule"].alias("rule"),
        coalesce(
            rule["verdict"],
            when(purity >= settings.reject_from, BLOCK).otherwise(ALLOW),
        ).alias("verdict"),
        col(match_col)["template"].alias("template"),
        purity.alias("purity"),
    )
    return with_struct_fields(
        with_lookup(parsed, key, _templates(shapes, settings), match_col), result
    ).drop(parts_col, rule_col, match_col)
