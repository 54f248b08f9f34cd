"""Allow or block pages using URL rules, and propagate those verdicts to each page's aliases.

Redirects and canonical links indicate that two addresses refer to the same content. The connected components of
these links form alias groups, which may include addresses that were never fetched. A rule matching a page's own URL
always takes precedence. Any other page is allowed if a rule allows one of its aliases, else blocked if one is blocked.

The HTML is read once, and only addresses are shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoledger.llm.corpus import optional_text
from genoledger.llm.page_links import (
    extract_alias_tags,
    parse_alias_links,
    resolve_redirects,
)
from genoledger.llm.skew import join_skewed_groups, join_lookup
from genoledger.operators.graph import connected_components
from genoledger.operators.spreading import with_join_hint
from genoledger.storage.workspace import write_scratch_table

ALLOW, BLOCK = "allow", "block"

_RULE_SCHEMA = pa.schema(dict.fromkeys(("action", "host", "path"), pa.string()))
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_ADDRESS_PARTS = r"\A([^/?]*)([^?]*)"
# Parts that do not change a host's identity: userinfo, a trailing dot and default ports.
_HOST_STRIP_PATTERN = r"\A[^/?]*@|\.?(?::(?:80|443)?)?\z"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for :func:`classify_urls` from a short list of (action, host, path) tuples."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(_RULE_SCHEMA.names, rule)) for rule in rules], _RULE_SCHEMA
        )
    )


def extract_address(url: Column) -> Column:
    """Return the URL between its first ``://`` and any ``#``, with the host ASCII-lowercased. Empty without ``://``."""
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3)
    )
    return F.coalesce(F.concat(_ascii_lower(host), path, query), F.lit(""))


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, redirects_df: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict``, ``alias`` and ``alias_rule`` per row.

    ``rules_df`` has ``action`` (allow or block), ``host`` and ``path``, and may be of any size. A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest match wins; ties prefer allow, then
    lexicographic order. Rules without a host are ignored, a null path matches all paths, and any other action raises
    an error.

    Links come from the pages' optional ``html`` column and from a crawler's ``redirects_df``, which has ``url`` and
    ``location``. For an inherited verdict, ``alias`` is the first address matched by a rule with that verdict, and
    ``alias_rule`` is that rule. Pages with no direct or inherited rule are allowed.

    A null URL, or one without ``://``, has an empty host and path and is never an alias. Null or empty HTML has no
    links, and HTML of any length is scanned in full. Rows with null or duplicate ids are each classified, other
    columns are not read, and empty input gives no rows.
    """
    url = optional_text(pages_df, "url")
    tags = extract_alias_tags(optional_text(pages_df, "html"))
    parsed_df = pages_df.select(
        "page_id",
        url.alias("url"),
        extract_address(url).alias("address"),
        tags.alias("tags"),
    )
    indexed_df = write_scratch_table(
        parsed_df.withColumn("row_no", F.monotonically_increasing_id())
    )
    links_df = parse_alias_links(indexed_df)
    if redirects_df is not None:
        links_df = links_df.union(resolve_redirects(redirects_df))
    classified_df = _classify_addresses(
        indexed_df.select("address"),
        write_scratch_table(_to_address_links(links_df)),
        rules_df,
    )
    host, path = _host_and_path()
    return join_skewed_groups(
        indexed_df.drop("tags"), classified_df, "address", "row_no"
    ).select(
        "page_id",
        "url",
        host.alias("host"),
        path.alias("path"),
        "rule",
        F.coalesce("action", "inherited.action", F.lit(ALLOW)).alias("verdict"),
        F.col("inherited.address").alias("alias"),
        F.col("inherited.rule").alias("alias_rule"),
    )


def drop_blocked(
    pages_df: DataFrame, rules_df: DataFrame, redirects_df: DataFrame | None = None
) -> DataFrame:
    """Keep the rows that :func:`classify_urls` allows, preserving all columns."""
    verdicts_df = classify_urls(pages_df, rules_df, redirects_df)
    blocked_df = write_scratch_table(
        verdicts_df.filter(F.col("verdict") == BLOCK).select("url").distinct()
    )
    return pages_df.join(
        with_join_hint(blocked_df, blocked_df.count()),
        pages_df["url"] == blocked_df["url"],
        "left_anti",
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_and_path() -> tuple[Column, Column]:
    return F.regexp_extract("address", _ADDRESS_PARTS, 1), F.regexp_extract(
        "address", _ADDRESS_PARTS, 2
    )


def _to_address_links(links_df: DataFrame) -> DataFrame:
    """Convert URL links to deduplicated address pairs (``ends``) in which both addresses have a host."""
    endpoints = F.array_distinct(
        F.array_sort(
            F.array(extract_address(F.col("url")), extract_address(F.col("location")))
        )
    )
    valid_endpoints = F.filter(endpoints, lambda endpoint: endpoint.rlike(r"\A[^/?]"))
    return (
        links_df.select(valid_endpoints.alias("ends"))
        .filter("size(ends) = 2")
        .distinct()
    )


def _build_normalization_links(addresses_df: DataFrame) -> DataFrame:
    """Link the few non-normalized addresses, such as ``me@host.:443``, to their normalized form."""
    host, path = _host_and_path()
    path_and_query = F.substring("address", F.length(host) + 1, F.length("address"))
    normalized = F.concat(
        F.regexp_replace(host, _HOST_STRIP_PATTERN, ""),
        F.when(path == "", "/").otherwise(""),
        path_and_query,
    )
    unnormalized_df = addresses_df.filter(
        (normalized != F.col("address")) & ~normalized.startswith("/")
    )
    return unnormalized_df.select(
        F.array("address", normalized).alias("ends")
    ).distinct()


def _classify_addresses(
    fetched_df: DataFrame, links_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Materialize each ``address`` with its matching ``rule`` and ``action``, or else its ``inherited`` verdict."""
    normalization_links_df = _build_normalization_links(
        fetched_df.union(links_df.select(F.explode("ends")))
    )
    edges_df = write_scratch_table(
        links_df.union(normalization_links_df).withColumn(
            "clique", F.monotonically_increasing_id()
        )
    )
    endpoints_df = edges_df.select("clique", F.explode("ends").alias("address"))
    address_counts_df = (
        fetched_df.union(endpoints_df.select("address"))
        .groupBy("address")
        .agg(F.count("*").alias("n_rows"))
    )
    # Use unique node ids instead of hashes: a collision among billions of addresses would merge unrelated pages.
    nodes_df = write_scratch_table(
        address_counts_df.withColumn("node", F.monotonically_increasing_id())
    )
    cliques_df = write_scratch_table(
        join_skewed_groups(endpoints_df, nodes_df, "address", "clique").select(
            "clique", "node"
        )
    )
    components_df = connected_components(cliques_df)
    node_rules_df = write_scratch_table(
        nodes_df.join(
            _find_best_matching_rules(nodes_df, rules_df), "node", "left"
        ).join(components_df, "node", "left")
    )

    members_df = node_rules_df.withColumn("component", F.coalesce("component", "node"))
    # "allow" sorts before "block", so taking the minimum struct gives an explicit allow precedence.
    component_rule = F.min(
        F.when(F.isnotnull("rule"), F.struct("action", "address", "rule"))
    ).alias("inherited")
    component_stats_df = members_df.groupBy("component").agg(
        F.count("*").alias("n_rows"), component_rule
    )
    alias_groups_df = write_scratch_table(
        component_stats_df.filter("n_rows > 1 AND inherited IS NOT NULL")
    )
    joined_df = join_skewed_groups(
        members_df.withColumnRenamed("n_rows", "mentions"),
        alias_groups_df,
        "component",
        "node",
        "left",
    )
    inherited_expr = "CASE WHEN rule IS NULL THEN inherited END AS inherited"
    return write_scratch_table(
        joined_df.selectExpr(
            "address", "mentions AS n_rows", "rule", "action", inherited_expr
        )
    )


def _find_best_matching_rules(nodes_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``action`` for each ``node`` that matches any rule.

    The first join looks up the rule path lengths for a node's host and each parent domain. The second looks up only
    the node's path prefixes of those lengths, so a node is never joined to non-matching rules, however many exist.
    Domains such as ``com`` are hot keys, and are salted if the rules table is too large to broadcast.
    """
    normalized_df = rules_df.select(
        "action",
        _ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("start"),
    )
    distinct_rules_df = write_scratch_table(
        normalized_df.filter("domain != ''").distinct()
    )
    invalid_count_expr = F.count_if(
        ~F.coalesce(F.col("action").isin(ALLOW, BLOCK), F.lit(False))
    )
    num_rules, max_labels, num_invalid = distinct_rules_df.agg(
        F.count("*"), F.max(F.size(F.split("domain", r"\."))), invalid_count_expr
    ).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} rules have an action other than {ALLOW} or {BLOCK}"
        )
    prefix_lengths_df = write_scratch_table(
        distinct_rules_df.groupBy("domain").agg(
            F.collect_set(F.length("start")).alias("lengths")
        )
    )
    host, path = _host_and_path()
    domains_expr = f"array_distinct(transform(sequence(1, {max_labels or 1}), kept -> substring_index(host, '.', -kept)))"
    parsed_df = nodes_df.select("node", host.alias("host"), path.alias("path"))
    node_domains_df = parsed_df.selectExpr(
        "node", "path", f"explode({domains_expr}) AS domain"
    )
    prefixes_df = join_lookup(
        node_domains_df, prefix_lengths_df, num_rules, "domain", "node"
    ).selectExpr(
        "node",
        "domain",
        "explode(transform(lengths, kept -> left(path, kept))) AS start",
    )
    # Addresses never contain "#", so it is a safe delimiter for the composite join key.
    join_key = F.expr("domain || '#' || start AS scope")
    actions_df = distinct_rules_df.groupBy(join_key).agg(
        F.min("action").alias("action")
    )
    matches_df = join_lookup(
        prefixes_df.select("*", join_key), actions_df, num_rules, "scope", "node"
    )
    best_match_expr = "min(struct(-length(domain || start) AS shortness, action, domain || start AS rule)) AS winner"
    return (
        matches_df.groupBy("node")
        .agg(F.expr(best_match_expr))
        .select("node", "winner.rule", "winner.action")
    )
