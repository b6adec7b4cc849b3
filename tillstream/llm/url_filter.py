"""URL filtering by explicit allow and block rules, with host reputation as the fallback.

Reputation is an empirical-Bayes estimate of the share of bad pages. The estimate for a suffix is
shrunk towards the global rate, that of a registered domain towards its suffix, and that of a host
towards its domain. Each level has a beta prior whose strength is fitted to the data. Only native
DataFrame operations are used.
"""

from collections.abc import Sequence
from dataclasses import replace
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    when,
)

from tillstream.functions.text import ascii_lower
from tillstream.llm.tables import lean_scratch
from tillstream.operators.groups import ROW_COUNT, Groups
from tillstream.scratch import materialize

# Common two-label public suffixes. For any other host, the suffix is the last label.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "net.au",
    "org.au",
    "com.br",
    "com.cn",
    "co.in",
    "co.jp",
    "co.kr",
    "com.mx",
    "co.nz",
    "com.tr",
    "co.za",
)

_LEVELS = ("suffix", "domain", "site")
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 200.0


class Rule(NamedTuple):
    """An allow or block `verdict` for the `path` prefix on `host` and its subdomains."""

    verdict: str
    host: str
    path: str


@lean_scratch
def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_share` and `bad_share_bound` for each `url`.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is
    blocked when its host's share of bad pages exceeds `max_bad_share` with the given `confidence`,
    based on the labelled (`url`, `bad`) rows in `outcomes`. A host without labels inherits the
    estimate of its domain or suffix. Ports and user names are ignored for reputation.

    URLs that are null or lack `://` get an empty host and path, and are scored as one group. Null
    outcomes are ignored and duplicates each count; with no outcomes, the prior is uniform. Returns
    one row per input row, so empty input returns no rows. Other columns pass through, unless an
    output column of the same name replaces them.
    """
    pages = pages.drop("rule", "verdict", "bad_share", "bad_share_bound").withColumns(
        _parse_url()
    )
    page_hosts = pages.select("host", lit(True).alias("judged"), lit(None).alias("bad"))
    labelled = outcomes.select(
        _parse_url()["host"], lit(False), col("bad").cast("boolean")
    )
    hosts = page_hosts.union(labelled).groupBy("host")
    hosts = hosts.agg(
        count_if("judged").alias("pages"),
        F.count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    )
    hosts = materialize(hosts.withColumns(_host_hierarchy(col("host"), long_suffixes)))

    host_scores = _compute_site_reputations(hosts).join_to(
        hosts.select("host", "site", "pages")
    )
    host_scores = host_scores.where("pages > 0").select(
        "host",
        col("pages").alias(ROW_COUNT),
        col("mean").alias("bad_share"),
        _beta_lower_bound(col("mean"), col("weight"), confidence).alias(
            "bad_share_bound"
        ),
    )
    wrapped_pages = pages.select("host", struct("*").alias("page"))
    scored_pages = Groups.counted(host_scores, ["host"]).join_to(wrapped_pages)
    scored_pages = scored_pages.select("page.*", "bad_share", "bad_share_bound")
    rule = _longest_matching_rule(rules)
    fallback_verdict = when(col("bad_share_bound") > max_bad_share, "block").otherwise(
        "allow"
    )
    return scored_pages.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], fallback_verdict)}
    )


def _parse_url() -> dict[str, Column]:
    url, pattern = coalesce(col("url").cast("string"), lit("")), "://([^/?#]*)([^?#]*)"
    return {
        "host": ascii_lower(regexp_extract(url, pattern, 1)),
        "path": regexp_extract(url, pattern, 2),
    }


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest rule matching `host` and `path`, or null."""
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is allow or block")
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict == "allow")
    )
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{host.lower()}") & col("path").startswith(path),
            struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in ranked
    ]
    return coalesce(*matches, lit(None).cast("struct<name:string,verdict:string>"))


def _host_hierarchy(host: Column, long_suffixes: Sequence[str]) -> dict[str, Column]:
    """Extract the bare hostname (`site`), registered `domain` and public `suffix` of a host.

    Each IP address is its own domain, and all IP addresses share the empty suffix.
    """
    site = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?$", "")
    is_ip_address = site.rlike(r"^([\d.]+|\[.*)$")
    num_suffix_labels = lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in long_suffixes}):
        candidates = [
            suffix for suffix in long_suffixes if suffix.count(".") + 1 == count
        ]
        is_listed = substring_index(site, ".", -count).isin(candidates)
        num_suffix_labels = when(is_listed, count).otherwise(num_suffix_labels)

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", site, lit("."), -count)

    return {
        "site": site,
        "domain": when(is_ip_address, site).otherwise(
            get_last_labels(num_suffix_labels + 1)
        ),
        "suffix": when(is_ip_address, "").otherwise(get_last_labels(num_suffix_labels)),
    }


def _compute_site_reputations(hosts: DataFrame) -> Groups:
    """Compute the beta posterior of the bad share per `site`: its `mean` and `weight` in pages."""
    sums = [F.sum(name).alias(name) for name in ("labelled", "bad")]
    num_labelled, num_bad = hosts.agg(*sums).first()
    global_mean = ((num_bad or 0) + 1) / ((num_labelled or 0) + 2)
    host_priors = hosts.withColumn("prior", lit(global_mean))
    posteriors = None
    for level in _LEVELS:
        groups = Groups.of(host_priors, [level], *sums, F.max("prior").alias("prior"))
        strength = min(
            _estimate_prior_strength(groups.totals),
            (num_labelled or 0) + _WEAKEST_PRIOR,
        )
        weight = col("labelled") + strength
        mean = (col("bad") + strength * col("prior")) / weight
        totals = groups.totals.select(
            level, ROW_COUNT, mean.alias("mean"), weight.alias("weight")
        )
        posteriors = replace(groups, totals=totals)
        host_priors = posteriors.join_to(hosts).select(
            *hosts.columns, col("mean").alias("prior")
        )
    return posteriors


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the prior's pseudo-count in pages, using the beta-binomial method of moments.

    The more overdispersed the group counts are relative to binomial variance, the weaker the prior.
    """
    labelled = col("labelled").cast("double")
    prior = col("prior")
    binomial_var = labelled * prior * (1 - prior)
    excess_var, max_excess_var = groups.agg(
        F.sum((col("bad") - labelled * prior) ** 2 - binomial_var),
        F.sum(binomial_var * (labelled - 1)),
    ).first()
    if not max_excess_var or excess_var <= 0:
        return _STRONGEST_PRIOR
    return min(max(max_excess_var / excess_var - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def _beta_lower_bound(mean: Column, weight: Column, confidence: float) -> Column:
    """Return a lower beta quantile, using Paulson's cube-root approximation (1942)."""
    alpha, beta = (greatest(share * weight, lit(1 / 8)) for share in (mean, 1 - mean))
    alpha_var = 1 / (9 * alpha)
    beta_var = 1 / (9 * beta)
    z = NormalDist().inv_cdf(confidence)
    constant_term = greatest((1 - alpha_var) ** 2 - z**2 * alpha_var, lit(0.0))
    margin = z * sqrt(beta_var * constant_term + (1 - beta_var) ** 2 * alpha_var)
    odds = (
        alpha
        / beta
        * (constant_term / ((1 - alpha_var) * (1 - beta_var) + margin)) ** 3
    )
    return 1 - 1 / (1 + odds)
