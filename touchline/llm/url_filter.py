"""Rule-based URL filtering that uses a token index to avoid testing every rule against every URL.

A token is a maximal run of ASCII letters and digits. A rule can only match URLs that contain all of
its literal tokens, so it is indexed by the one that is rarest in the corpus. Each URL's tokens are
joined to the index to find candidate rules, and only their regular expressions are evaluated.

Only built-in Spark functions are used. Rules are supplied as a DataFrame of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    struct,
    when,
)

from touchline.llm.columns import (
    ascii_lower,
    join_lookup,
    text_or_empty,
    unused_prefix,
    with_prefixed_columns,
)
from touchline.operators.joins import join_skewed
from touchline.storage.scratch import Scratch, materialize

ALLOW, BLOCK = "allow", "block"

# URL patterns for gambling, spam, adult content, ad servers and pages with no content.
BLOCKED_PATTERNS = (
    *("^casino^", "^bets^", "^betting^", "^poker^"),
    *("^spam^", "^pills^", "^viagra^", "^adult^", "^porn^", "^xxx^"),
    *("^ads^", "^adserver^", "/wp-login.php", "/cart^*^add^"),
)

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)(([^?#]*).*)"
_TOKEN_PATTERN = "[a-z0-9]+"
_WHOLE_TOKEN_PATTERN = f"(?<=[^a-z0-9*]){_TOKEN_PATTERN}(?=[^a-z0-9*])"
# Added to every URL's tokens, so a rule with no literal token is tested against all URLs.
_MATCH_ALL_TOKEN = ""


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from `host`, `path` and `action` rows, naming each by its host plus path.

    A site rule matches its host and all subdomains when the URL's path starts with the rule's path.
    It takes priority over all pattern rules and shorter site rules. A null path is treated as
    empty, and rows without a host are ignored.
    """
    host = ascii_lower(col("host"))
    path = text_or_empty("path")
    rule_name = concat(host, path)
    regex = concat(
        lit(r"^(?:[^/?#]*\.)?"),
        _escape_regex(host),
        lit("(?![^/?#])"),
        _escape_regex(path),
    )
    return sites.where(host != "").select(
        rule_name.alias("rule"),
        "action",
        length(rule_name).alias("priority"),
        regex.alias("regex"),
        _extract_whole_tokens(concat(lit("."), host, lit("/"), path)).alias("tokens"),
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build priority-0 rules from `pattern` and `action` rows, ignoring empty patterns.

    Patterns match anywhere after `://` and are ASCII case-insensitive. `*` matches any text, and
    `^` matches either end of the address or any character other than an ASCII letter or digit.
    """
    regex = _escape_regex(col("pattern"))
    for wildcard, replacement in ((r"\^", r"(?:[^a-z0-9]|\A|\z)"), (r"\*", ".*")):
        regex = replace(regex, lit(wildcard), lit(replacement))
    return patterns.where(col("pattern") != "").select(
        col("pattern").alias("rule"),
        "action",
        lit(0).alias("priority"),
        concat(lit("(?is)"), regex).alias("regex"),
        _extract_whole_tokens(col("pattern")).alias("tokens"),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, url_column: str = "url", prefix: str = ""
) -> DataFrame:
    """Add each URL's `host` and `path`, its best matching `rule` and `priority`, and a `verdict`.

    The highest-priority rule applies; ties prefer block rules, then the lowest rule name. Unmatched
    URLs are allowed, and rules with an action other than allow or block are ignored.

    A null URL, or one without `://`, has an empty host and path. URLs are never truncated for
    matching. Duplicate rows are preserved and empty input returns an empty result. Other columns
    pass through unless a result column of the same name (including `prefix`) overwrites them.
    """
    host, suffix, path = (
        regexp_extract(text_or_empty(url_column), _URL_PARTS_PATTERN, n)
        for n in (1, 2, 3)
    )
    address = concat(ascii_lower(host), suffix)
    addresses = pages.select(address.alias("address"))
    rule_index = index_rules(rules, addresses)
    candidates = join_skewed(_explode_tokens(addresses.distinct()), rule_index, "token")
    sort_key = struct(
        (-col("priority")).alias("order"),
        (col("action") == ALLOW).alias("allows"),
        "rule",
    )
    best_matches = (
        candidates.where(rlike("address", "regex"))
        .groupBy("address")
        .agg(F.min(sort_key))
    )
    match_column = f"{unused_prefix(pages)}winner"
    result_columns = {
        "host": ascii_lower(host),
        "path": path,
        "rule": col(match_column)["rule"],
        "priority": -col(match_column)["order"],
        "verdict": when(~col(match_column)["allows"], BLOCK).otherwise(ALLOW),
    }
    return with_prefixed_columns(
        join_lookup(pages, address, best_matches, match_column), prefix, result_columns
    ).drop(match_column)


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return one row per distinct rule, keyed by its least frequent `token` in `addresses`."""
    rule_columns = ["rule", "action", "priority", "regex"]
    with Scratch(rules.sparkSession, "rule-tokens") as scratch:
        rule_tokens = scratch.materialize(
            rules.where(col("action").isin(ALLOW, BLOCK))
            .select(*rule_columns, explode_outer("tokens").alias("token"))
            .fillna({"token": _MATCH_ALL_TOKEN})
        )
        occurrences = join_skewed(
            _explode_tokens(addresses).select("token"),
            rule_tokens,
            "token",
            "left_semi",
        )
        token_counts = join_skewed(
            rule_tokens, occurrences.groupBy("token").count(), "token", "left"
        )
        sort_key = struct(coalesce("count", lit(0)), "token")
        rule_index = token_counts.groupBy(*rule_columns).agg(
            min_by("token", sort_key).alias("token")
        )
        return materialize(rule_index, "rule-index")


def _explode_tokens(addresses: DataFrame) -> DataFrame:
    tokens = regexp_extract_all(ascii_lower(col("address")), lit(_TOKEN_PATTERN), 0)
    lookup_tokens = array_append(array_distinct(tokens), _MATCH_ALL_TOKEN)
    return addresses.select("address", explode(lookup_tokens).alias("token"))


def _extract_whole_tokens(literal: Column) -> Column:
    """Extract tokens delimited on both sides, since any other could be part of a longer token."""
    return regexp_extract_all(ascii_lower(literal), lit(_WHOLE_TOKEN_PATTERN), 0)


def _escape_regex(literal: Column) -> Column:
    return regexp_replace(literal, r"\p{Punct}", r"\\$0")
