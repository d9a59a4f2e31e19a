"""Match URLs against large allowlists and blocklists in pure Spark SQL.

Evaluating every rule against every URL does not scale. A token is a run of ASCII letters and digits, and a rule
can only match URLs that contain all of its whole tokens. Each rule is therefore indexed by its whole token that
is rarest among the URLs. Joining a URL's tokens to this index gives a few candidate rules, and only their
regular expressions are run. Each distinct URL is evaluated once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.documents import ascii_lower, coalesce_empty
from footfall.operators.joins import bloom_filter_rows
from footfall.sources.tables import materialize_table

ALLOW, BLOCK = "allow", "block"

# Added to every URL's tokens, as the join key for rules that have no whole token.
_CATCH_ALL_TOKEN = ""

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HOST_LABEL_PREFIX = r"\A(?>.*?://)(?:[^/?#]*\.)?"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase A to Z. Empty if there is none."""
    return ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if the URL has no host part."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile rows of `host`, `path` and `verdict` into rules for `apply_url_rules`, each named host + path.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. Only the path is
    case-sensitive. A null path is treated as empty. Rules without a host or a verdict are ignored.
    """
    host = ascii_lower(F.col("host"))
    path = coalesce_empty("path")
    template = f"(?s){_HOST_LABEL_PREFIX}(?i:%s)(?![^/?#])%s"
    return sites.where("host != '' AND verdict IS NOT NULL").select(
        F.concat(host, path).alias("rule"),
        F.lit(True).alias("is_site"),
        "verdict",
        F.format_string(template, _escape_regex(host), _escape_regex(path)).alias(
            "regex"
        ),
        _whole_tokens(F.concat(F.lit("|"), host, F.lit("|"), path)).alias("tokens"),
    )


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile rows of `pattern` and `verdict` into rules for `apply_url_rules`.

    Patterns use Adblock-style syntax: they match anywhere in the URL and ignore ASCII case. `*` matches any
    text, and `^` matches the end of the URL or any character other than an ASCII letter or digit. A leading `||`
    anchors the pattern to the start of a host label, and `|` at either end anchors it to that end of the URL.
    Rules without a pattern or a verdict are ignored.
    """
    pattern = F.col("pattern")
    body = _escape_regex(F.regexp_replace(pattern, r"\A\|\|?|\|\z", ""))
    body = F.replace(
        F.replace(body, F.lit(r"\*"), F.lit(".*")),
        F.lit(r"\^"),
        F.lit(r"(?:[^a-z0-9]|\z)"),
    )
    start_anchor = (
        F.when(pattern.startswith("||"), _HOST_LABEL_PREFIX)
        .when(pattern.startswith("|"), r"\A")
        .otherwise("")
    )
    end_anchor = F.when(pattern.endswith("|"), r"\z").otherwise("")
    return patterns.where("pattern != '' AND verdict IS NOT NULL").select(
        pattern.alias("rule"),
        F.lit(False).alias("is_site"),
        "verdict",
        F.concat(F.lit("(?is)"), start_anchor, body, end_anchor).alias("regex"),
        _whole_tokens(pattern).alias("tokens"),
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, `verdict`, and the winning site `rule` or `pattern` to a DataFrame with a `url` column.

    `rules` is a union of the outputs of `compile_site_rules` and `compile_pattern_rules`. Site rules take
    precedence over patterns. Within each kind the longest rule wins, then `block` over `allow`, then the last in
    code point order. If no rule matches, the verdict is `default`.

    A null URL is treated as empty and, like any URL without `://`, gets an empty host and path. All rows are
    preserved, including duplicates and rows with other nulls, and empty input gives empty output. Other columns
    pass through, except that any sharing a name with one of the five added columns are replaced.
    """
    urls = materialize_table(
        pages.select(coalesce_empty("url").alias("url")).distinct(), "urls"
    )
    url_tokens = urls.select(
        "url",
        F.explode(
            F.array_append(_tokens(F.col("url"), "[A-Za-z0-9]+"), _CATCH_ALL_TOKEN)
        ),
    )
    url_tokens = url_tokens.toDF("url", "token")

    index = index_rules(rules, url_tokens)
    matches = (
        bloom_filter_rows(url_tokens, index, ["token"])
        .join(index, "token")
        .where(F.regexp_like("url", "regex"))
    )
    precedence = F.struct(
        "is_site", F.length("rule").alias("length"), "verdict", "rule"
    )
    best_matches = materialize_table(
        matches.groupBy("url").agg(F.max(precedence).alias("winner")), "winners"
    )

    added_cols = {
        "host": extract_host(F.col("url")),
        "path": extract_path(F.col("url")),
        "rule": F.when(F.col("winner.is_site"), F.col("winner.rule")),
        "pattern": F.when(~F.col("winner.is_site"), F.col("winner.rule")),
        "verdict": F.coalesce("winner.verdict", F.lit(default)),
    }
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_cols
    ]
    joined = pages.select(
        coalesce_empty("url").alias("url"), F.struct("*").alias("row")
    ).join(best_matches, "url", "left")
    return joined.select(
        *passthrough_cols, *(column.alias(name) for name, column in added_cols.items())
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its join key, `token`: whichever of its tokens appears in the fewest URLs.

    The index is materialized, so Spark knows its size and broadcasts it only if it is small.
    """
    rule_tokens = rules.withColumn(
        "token", F.explode(F.array_append("tokens", _CATCH_ALL_TOKEN))
    )
    token_counts = (
        bloom_filter_rows(url_tokens, rule_tokens, ["token"])
        .groupBy("token")
        .agg(F.count("*").alias("urls"))
    )
    rule_tokens = rule_tokens.join(
        materialize_table(token_counts, "token_popularity"), "token", "left"
    )
    rarest = F.min_by(
        "token", F.struct(F.zeroifnull("urls"), -F.length("token"), "token")
    )
    return materialize_table(
        rule_tokens.groupBy("rule", "is_site", "verdict", "regex").agg(
            rarest.alias("token")
        ),
        "rule_index",
    )


def _tokens(text: Column, pattern: str) -> Column:
    return F.array_distinct(
        F.transform(
            F.regexp_extract_all(text, F.lit(pattern), 0), lambda token: F.lower(token)
        )
    )


def _whole_tokens(pattern: Column) -> Column:
    """Extract the tokens that cannot be part of a longer token, i.e. those not adjacent to `*` or an unanchored end."""
    return _tokens(pattern, "(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])")


def _escape_regex(text: Column) -> Column:
    """Escape `text` so that it matches literally in a regular expression."""
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
