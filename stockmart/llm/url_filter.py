"""Rule-based URL filtering, using an inverted index to avoid testing every rule on every URL.

Each rule is indexed by its literal token that occurs in the fewest URLs. URLs are joined to the
index on their tokens, and only the resulting candidate rules have their regexes evaluated.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockmart.llm.tasks import LowFootprintStaging
from stockmart.operators.skew import skew_join
from stockmart.sources.shared import checkpoint

RULE_SCHEMA = "verdict string, host string, path string"

_TOKEN = "[A-Za-z0-9]+"
# Exclude pattern tokens next to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])"
# Added to every URL, so that rules with no literal token are tested against all URLs.
_CATCH_ALL_TOKEN = ""
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the applied ``rule`` and ``verdict`` for each row.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns, where ``*`` is a wildcard. A rule
    matches its host and all subdomains (any host if unset) when its path is a prefix of the URL's
    path. The longest matching rule takes precedence, then block over allow, then the
    lexicographically greatest. If none matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Null ids and duplicate rows are
    preserved, URLs are never truncated, and other columns are ignored. Rules with a null verdict
    are dropped. Either input may be empty.
    """
    url_or_empty = F.coalesce(url, F.lit(""))
    urls = pages.select(
        F.col(id_column).alias("page_id"),
        _lower(F.regexp_extract(url_or_empty, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url_or_empty, _HOST_AND_PATH, 2).alias("path"),
    )
    host_and_path = F.concat("host", "path")
    url_tokens = urls.withColumn("token", F.explode(_tokens(host_and_path, _TOKEN)))
    with LowFootprintStaging(pages.sparkSession) as staging:
        # Staging gives the index a known size, so it is broadcast if small and shuffled otherwise.
        rule_index = staging.stage(index_rules(rules, url_tokens))
        is_match = F.regexp_like(host_and_path, F.col("expression"))
        precedence = F.struct(
            F.length("rule"), F.col("verdict") == "block", "rule", "verdict"
        )
        return checkpoint(
            skew_join(url_tokens, rule_index, ["token"], "inner")
            .filter(is_match)
            .select(
                *urls.columns, F.lit(0).alias("copies"), precedence.alias("decision")
            )
            .unionByName(urls.withColumn("copies", F.lit(1)), allowMissingColumns=True)
            .groupBy(*urls.columns)
            .agg(F.sum("copies").alias("copies"), F.max("decision").alias("decision"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(
                *urls.columns,
                "decision.rule",
                F.coalesce("decision.verdict", F.lit(default)).alias("verdict"),
            )
        )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``verdict``, regex ``expression`` and ``token`` join key."""
    host = _lower(F.coalesce("host", F.lit("")))
    path = F.coalesce("path", F.lit(""))
    host_regex = F.when(host == "", "[^/]*").otherwise(
        F.concat(F.lit(r"(?:[^/]*\.)?"), _glob_to_regex(host, "[^/]*"))
    )
    regex = F.concat(
        F.lit("(?s)^"), host_regex, F.lit(r"(?=/|\z)"), _glob_to_regex(path, ".*")
    )
    rule_tokens = (
        rules.filter(F.col("verdict").isNotNull())
        .select(
            "verdict",
            F.concat(host, path).alias("rule"),
            regex.alias("expression"),
            path,
        )
        .toDF("verdict", "rule", "expression", "path")
        # Paths match by prefix, which is equivalent to a trailing wildcard.
        .withColumn(
            "pattern", F.concat("rule", F.when(F.col("path") != "", "*").otherwise(""))
        )
        .withColumn("token", F.explode(_tokens(F.col("pattern"), _WHOLE_TOKEN)))
    )
    frequencies = url_tokens.groupBy("token").count()
    sort_key = F.struct(
        F.col("token") == _CATCH_ALL_TOKEN, F.coalesce("count", F.lit(0)), "token"
    )
    return (
        skew_join(rule_tokens, frequencies, ["token"], "left")
        .groupBy("verdict", "rule", "expression")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _tokens(text: Column, pattern: str) -> Column:
    return F.array_union(
        F.regexp_extract_all(text, F.lit(pattern), 0), F.array(F.lit(_CATCH_ALL_TOKEN))
    )


def _glob_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.replace(escaped, F.lit("*"), F.lit(wildcard_regex))
