"""Match URLs against allow and block rules with a sort-merge range join built from native Spark functions.

Reversing its labels turns `www.example.net` into `net.example.www.`, so a host and its subdomains form one key
interval, and the paths under a prefix form an interval inside it. These intervals are either nested or disjoint. Rules
and URLs are sorted together, and a sweep line tracks the stack of open intervals. Neither side is broadcast, and the
sort spreads a skewed host with many URLs or rules across many tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.names import unique_column_name
from tarnhouse.llm.columns import ascii_lower
from tarnhouse.operators.sequences import with_preceding_maxima, with_preceding_sums
from tarnhouse.operators.skew import skew_join
from tarnhouse.session import create_local_dataframe
from tarnhouse.sources.raw import read_table
from tarnhouse.storage.scratch import materialize, materialize_and_measure

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
SITE_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys that start with the prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add the URL's `host` and `path`, the matched `rule` (host + path, or null) and the `verdict` to each row.

    The host runs from the first `://` to `/`, `?` or `#` and is ASCII-lowercased. The path runs from there to `?` or
    `#`. Both are empty if the URL is null or has no `://`.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains by path prefix. The longest
    rule takes precedence, then the longer host, then block over allow. Unmatched URLs get the `default` verdict. A null
    path is treated as empty. Rules with no host, or with a verdict other than allow or block, are ignored.
    """
    join_key = unique_column_name(pages.columns, "address")
    match_col = unique_column_name(pages.columns, "decision")
    host, path = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumn(
        join_key, F.struct(ascii_lower(host).alias("host"), path.alias("path"))
    )
    matches = _match_rules(
        parsed.select(F.col(join_key).alias("address")).distinct(), rules
    ).toDF(join_key, match_col)
    output_cols = {
        "host": F.col(join_key)["host"],
        "path": F.col(join_key)["path"],
        "rule": F.col(match_col)["rule"],
        "verdict": F.coalesce(F.col(match_col)["verdict"], F.lit(default)),
    }
    return (
        skew_join(parsed, matches, [join_key], "left", [])
        .withColumns(output_cols)
        .drop(join_key, match_col)
    )


def _host_key(host: Column) -> Column:
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")
    ).cast("binary")


def _path_key(host_key: Column, path: Column) -> Column:
    return F.concat(host_key, F.lit(b"/"), path.cast("binary"))


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each `address` that matches a rule, with its `decision`.

    The first sweep finds the rule hosts that match each address. The second finds the longest matching path prefix
    among each of those hosts' rules.
    """
    intervals, depth = materialize_and_measure(
        _build_nested_intervals(rules), F.max("depth")
    )
    by_host = addresses.withColumn("key", _host_key(F.col("address.host")))
    hosts = _find_enclosing_intervals(by_host, intervals, depth or 1).select(
        "address", F.explode("stack").alias("site")
    )
    by_path = hosts.select(
        "address", _path_key(F.col("site.start"), F.col("address.path")).alias("key")
    )
    innermost = F.try_element_at("stack", F.lit(-1))["decision"]
    matches = _find_enclosing_intervals(
        materialize(by_path), intervals, depth or 1
    ).filter(innermost.isNotNull())
    return materialize(
        matches.groupBy("address").agg(F.max(innermost).alias("decision"))
    )


def _build_nested_intervals(rules: DataFrame) -> DataFrame:
    """Return the start `key` and nesting `depth` of each host and rule interval. Outermost intervals have depth 1.

    Rule intervals also have a `decision` struct, where the greater value takes precedence.
    """
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    decision = F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("reach"),
        "verdict",
        rule.alias("rule"),
    )
    valid_rules = rules.filter(
        F.col("host").rlike("^[^/?#]+\\z") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    intervals = (
        valid_rules.select(
            _path_key(_host_key(host), path).alias("key"), decision.alias("decision")
        )
        .unionByName(
            valid_rules.select(_host_key(host).alias("key")), allowMissingColumns=True
        )
        .groupBy("key")
        .agg(F.max("decision").alias("decision"))
    )
    endpoints = F.stack(
        F.lit(2),
        "key",
        F.lit(1),
        F.concat("key", F.lit(_UPPER_BOUND_SENTINEL)),
        F.lit(-1),
    ).alias("key", "change")
    sweep_df = with_preceding_sums(
        intervals.select(endpoints, "decision"), [], ["key"], enclosing=F.col("change")
    )
    return sweep_df.filter("change = 1").select(
        "key", "decision", (F.col("enclosing") + 1).alias("depth")
    )


def _find_enclosing_intervals(
    probes: DataFrame, intervals: DataFrame, max_depth: int
) -> DataFrame:
    """Return each probe's `address` with the `stack` of intervals that contain its `key`, outermost first.

    An interval is pushed by writing it to the stack slot for its depth. Stale entries from intervals that have already
    ended are filtered out when a probe reads the stack.
    """
    events = intervals.unionByName(probes, allowMissingColumns=True)
    stack_entry = F.struct(F.col("key").alias("start"), "decision")
    slots = {
        f"slot_{depth}": F.when(F.col("depth") == depth, stack_entry)
        for depth in range(1, max_depth + 1)
    }
    # Intervals have a null address, so they sort before probes with the same key.
    sweep_df = with_preceding_maxima(events, [], ["key", "address"], **slots).filter(
        "address IS NOT NULL"
    )
    stack = F.filter(
        F.array(*slots), lambda slot: F.startswith(F.col("key"), slot["start"])
    )
    return sweep_df.select("address", stack.alias("stack"))


def query_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `SITE_RULES` and return the verdict for every page."""
    df = apply_url_rules(
        read_table(spark, data_dir, "pages"),
        create_local_dataframe(spark, SITE_RULES, RULE_SCHEMA),
    )
    return df.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(site, prefix, verdict) AS (VALUES {", ".join(map(str, SITE_RULES))}),
addresses AS (
    SELECT row_number() OVER () AS row_no, page_id,
        translate(regexp_extract(coalesce(url, ''), '{_HOST_AND_PATH_PATTERN}', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '{_HOST_AND_PATH_PATTERN}', 2) AS path
    FROM pages
)
SELECT page_id, host, path, site || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(site || prefix) DESC) = 1
"""
