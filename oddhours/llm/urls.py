"""URL filtering by explicit rules and by host reputation, using built-in Spark operations.

The bad-page rate of a host with few labelled pages is noisy. It is therefore shrunk toward the rate of its
registered domain, the domain's toward its suffix, and the suffix's toward the crawl-wide rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sin,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
)

from oddhours.llm.columns import let, unwrap_rows, wrap_rows
from oddhours.llm.quality import assess_quality
from oddhours.operators.joins import join_aggregate
from oddhours.sources.scratch import materialize

# Common multi-label public suffixes. For any other host, the suffix is its last label.
MULTI_LABEL_SUFFIXES = (
    *"ac.uk co.uk gov.uk org.uk com.au net.au org.au co.nz co.za co.in co.jp co.kr".split(),
    *"com.ar com.br com.cn com.mx com.tr com.tw".split(),
)

# Host hierarchy levels, from coarsest to finest.
_LEVELS = ("suffix", "domain", "host")

# Bounds on the prior weight, as a pseudo-count of pages. The lower bound is the weight of a uniform prior.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 200.0


@dataclass(frozen=True)
class UrlRule:
    """An `allow` or `block` rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's host and path, as in `example.org/ads/`."""
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the text between the first `://` and the next `/`, `?` or `#`, lowercasing A-Z; empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def _parse_host_hierarchy(
    host: Column, multi_label_suffixes: Sequence[str]
) -> dict[str, Column]:
    """Return a host's `suffix` and registered `domain`, stripped of user info, port and trailing dot.

    An IP address is treated as its own domain.
    """
    hostname = regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    is_ip_address = hostname.rlike(r"^[\d.]+$|^\[")
    is_multi_label = substring_index(hostname, ".", -2).isin(*multi_label_suffixes)

    def get_last_labels(count: int) -> Column:
        return when(
            is_multi_label, substring_index(hostname, ".", -count - 1)
        ).otherwise(substring_index(hostname, ".", -count))

    return {
        "suffix": when(is_ip_address, "").otherwise(get_last_labels(1)),
        "domain": when(is_ip_address, hostname).otherwise(get_last_labels(2)),
    }


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null. Ties resolve to `block`."""
    branches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.name), rule.verdict, rule.name),
            reverse=True,
        )
    ]
    return coalesce(*branches, lit(None).cast("struct<name: string, verdict: string>"))


def _lookup_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` for each distinct `host` and `path` that has a match.

    This is the join-based equivalent of `_match_longest_rule`, for a rules table of any size. To avoid comparing
    a URL with every rule for its host, it joins on each parent host and then on the path prefixes whose lengths
    occur among that host's rules.
    """
    join_keys = ["rule_host", "rule_path"]
    valid_rules = rules.selectExpr(
        "host AS rule_host", "coalesce(path, '/') AS rule_path", "verdict"
    ).dropna()
    rules = materialize(
        valid_rules.groupBy(join_keys).agg(F.max("verdict").alias("verdict"))
    )
    max_labels = rules.select(F.max(size(split("rule_host", r"\.")))).first()[0] or 1
    parent_hosts = expr(
        f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    )
    rule_name = concat(*join_keys)
    return (
        urls.select("host", "path", explode(parent_hosts).alias("rule_host"))
        .join(
            rules.select("rule_host", length("rule_path").alias("length")).distinct(),
            "rule_host",
        )
        .withColumn("rule_path", left("path", "length"))
        .join(rules, join_keys)
        .groupBy("host", "path")
        .agg(
            F.max(struct(length(rule_name), "verdict", rule_name.alias("name"))).alias(
                "rule"
            )
        )
    )


def _with_rule(urls: DataFrame, rules: Sequence[UrlRule] | DataFrame) -> DataFrame:
    if isinstance(rules, DataFrame):
        return join_aggregate(
            urls, _lookup_longest_rules(urls, rules), ["host", "path"], "left"
        )
    return urls.withColumn("rule", _match_longest_rule(col("host"), col("path"), rules))


def derive_weak_labels(pages: DataFrame) -> DataFrame:
    """Derive weak labels for an unlabelled crawl: a page is `bad` if its text fails the quality rules.

    Pages with null `html` are dropped.
    """
    boilerplate_pattern = (
        r"<(?is:(script|style|nav|footer|head)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))"
    )
    body = regexp_replace("html", boilerplate_pattern, " ")
    lines = regexp_replace(body, r"(?i)</?(?:p|br|div|li|tr|h\d)\b[^<>]*>", "\n")
    text = regexp_replace(lines, r"<[^<>]*>|&#?\w+;", " ")
    return pages.filter("html IS NOT NULL").select(
        "url",
        (~let(text, lambda page_text: assess_quality(page_text).kept)).alias("bad"),
    )


def _estimate_prior_weight(group_stats: DataFrame) -> float:
    """Estimate the prior weight of the parent `mean`, as a pseudo-count of pages, by the method of moments.

    For n pages, the beta-binomial variance is the binomial variance times 1 + (n - 1) / (weight + 1). Each child
    group is weighted by at most n / (n + 1), so that one very large host cannot dominate the estimate.
    """
    overdispersion = expr(
        "pow(bad - pages * mean, 2) / (pages * mean * (1 - mean)) - 1"
    )
    correlation_expr = try_divide(
        F.sum(overdispersion / (col("pages") + 1)),
        F.sum(expr("(pages - 1) / (pages + 1)")),
    )
    correlation = group_stats.filter("pages > 1").select(correlation_expr).first()[0]
    if correlation is None:
        return _WEAKEST_PRIOR
    return max(1 / max(correlation, 1 / (_STRONGEST_PRIOR + 1)) - 1, _WEAKEST_PRIOR)


def host_reputation(
    page_labels: DataFrame,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Compute `labelled_pages` and the posterior bad-page rate for each `host` in `page_labels` (`url`, `bad`).

    `bad_share` is the posterior mean, and `bad_share_bound` is the lower credible bound at the given confidence.
    Null labels are not counted: a host with only null labels gets its domain's prior.
    """
    host_stats = materialize(
        page_labels.groupBy(extract_host(col("url")).alias("host"))
        .agg(F.count("bad").alias("pages"), count_if("bad").alias("bad"))
        .withColumns(
            {
                "crawl": lit(""),
                **_parse_host_hierarchy(col("host"), multi_label_suffixes),
            }
        )
    )
    sum_exprs = F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
    parent_keys = ["crawl"]
    posterior = materialize(
        host_stats.groupBy(*parent_keys).agg(
            expr("(sum(bad) + 1) / (sum(pages) + 2) AS mean")
        )
    )
    for level in _LEVELS:
        group_stats = materialize(
            host_stats.groupBy(*parent_keys, level)
            .agg(*sum_exprs)
            .join(posterior.select(*parent_keys, "mean"), parent_keys)
        )
        prior_weight = _estimate_prior_weight(group_stats)
        evidence = col("pages") + prior_weight
        posterior = group_stats.withColumns(
            {
                "mean": (col("bad") + col("mean") * prior_weight) / evidence,
                "evidence": evidence,
            }
        )
        parent_keys.append(level)

    # The beta posterior is close to normal after an arcsine transform, with a variance of 1 / (4 * (evidence + 1)).
    margin = NormalDist().inv_cdf(confidence) / (2 * sqrt(col("evidence") + 1))
    lower_bound = F.pow(sin(greatest(asin(sqrt("mean")) - margin, lit(0.0))), 2)
    return posterior.select(
        "host",
        col("pages").alias("labelled_pages"),
        col("mean").alias("bad_share"),
        lower_bound.alias("bad_share_bound"),
    )


def classify_urls(
    pages: DataFrame,
    page_labels: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_share` and `bad_share_bound` based on each row's `url`.

    The longest matching rule sets the verdict. If none matches, a page is blocked when its host's bad-page rate
    exceeds `max_bad_share` with the given confidence. Null and malformed URLs are grouped under the empty host,
    and all hosts are allowed when there are no labels. Duplicate rows get the same verdict.

    A list of rules is compiled into one expression, which suits up to a few hundred. Pass a large blocklist as a
    DataFrame of `verdict`, `host` and `path` instead. In that case a null path defaults to `/`, and rows with a
    null host or verdict are ignored.
    """
    unlabelled = pages.select("url", lit(None).cast("boolean").alias("bad"))
    reputation = host_reputation(
        page_labels.select("url", "bad").union(unlabelled),
        confidence,
        multi_label_suffixes,
    )
    enriched_pages = wrap_rows(
        pages, host=extract_host(col("url")), path=extract_path(col("url"))
    ).join(reputation, "host", "left")
    reputation_verdict = when(
        col("bad_share_bound") > max_bad_share, "block"
    ).otherwise("allow")
    return unwrap_rows(
        _with_rule(enriched_pages, rules),
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce("rule.verdict", reputation_verdict),
        bad_share=col("bad_share"),
        bad_share_bound=col("bad_share_bound"),
    )
