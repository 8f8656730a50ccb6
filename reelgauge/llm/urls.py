"""URL filtering with a curated allow/block list, falling back to rules mined from labelled URLs.

FP-growth is used to mine class association rules, following Liu, Hsu and Ma, "Integrating
classification and association rule mining" (KDD 1998).
"""

import math
from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    array_repeat,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    forall,
    greatest,
    lit,
    md5,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from reelgauge.llm.text import lower_ascii
from reelgauge.session import get_task_count
from reelgauge.sources.scratch import materialise, release
from reelgauge.sources.tables import create_local_df

ALLOW, BLOCK = "allow", "block"

# Maps each role to a URL part and the regex that extracts its token. A URL yields at most one
# token per role, regardless of its length.
_ROLES = {
    "tld": ("host", r"(?:\A|\.)([^.]*+)\z"),
    "domain": ("host", r"(?:\A|\.)([^.]*+)\.[^.]*+\z"),
    "site": ("host", r"(?:\A|\.)([^.]*+)(?:\.[^.]*+){2}\z"),
    "subdomain": ("host", r"(?s)\A(.*)(?:\.[^.]*+){3}\z"),
    "section": ("shape", r"\A/([^/]*+)/"),
    "folders": ("shape", r"(?s)\A/[^/]*+/(.*)/."),
    "page": ("shape", r"/([^/.]*+)[^/]*+/?\z"),
    "extension": ("shape", r"/[^/.]*+\.([^/]*+)\z"),
    "parameters": ("parameters", r"(?s)(.*)"),
}
# Each run of letters in the host, path or query is also a token, regardless of position.
_WORD = r"[\p{L}\p{M}]++"
# Lower support produces more rules, and the rules must stay small enough to broadcast.
SUPPORT_FLOOR = 0.001

_RULE_SCHEMA = "key string, tokens array<string>, verdict string, confidence double, support double"


def _with_url_parts(df: DataFrame) -> DataFrame:
    """Parse `url` and add the `host`, `path` and `tokens` columns."""
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, r"://([^/?#]*+)([^?#]*+)\??([^#]*+)", group)
        for group in (1, 2, 3)
    )
    param_names = split(regexp_replace(lower_ascii(query), "=[^&]*", ""), "&")
    parts = {
        "host": lower_ascii(host),
        "path": path,
        "shape": regexp_replace(lower_ascii(path), "[0-9]+", "0"),
        "parameters": array_join(sort_array(array_distinct(param_names)), "&"),
    }
    tokens = [
        concat(lit(f"{role}="), nullif(regexp_extract(part, pattern, 1), lit("")))
        for role, (part, pattern) in _ROLES.items()
    ]
    words = regexp_extract_all(
        lower_ascii(concat_ws(" ", host, path, query)), lit(_WORD), 0
    )
    words = transform(array_distinct(words), lambda word: concat(lit("word="), word))
    tokens = concat(array_compact(array(*tokens)), words)
    return df.withColumns(parts).withColumn("tokens", tokens)


def _with_listed_rule(pages: DataFrame, curated_rules: Mapping[str, str]) -> DataFrame:
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in curated_rules.items()
    ):
        raise ValueError(f"a listed rule maps 'host/path' to {ALLOW!r} or {BLOCK!r}")

    def match_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        host_matches = (col("host") == host) | col("host").endswith(f".{host}")
        path_matches = col("path").startswith(slash + path)
        return when(host_matches & path_matches, lit([rule, curated_rules[rule]]))

    longest_first = sorted(
        curated_rules, key=lambda rule: (-len(rule), curated_rules[rule] != BLOCK, rule)
    )
    best_match = coalesce(
        *map(match_rule, longest_first), lit(None).cast("array<string>")
    )
    parsed = _with_url_parts(pages.select("page_id", "url"))
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def label_by_list(pages: DataFrame, curated_rules: Mapping[str, str]) -> DataFrame:
    """Return the `url` and `verdict` of pages matching a curated rule, as labels for mining."""
    return (
        _with_listed_rule(pages, curated_rules)
        .filter("rule is not null")
        .select("url", "verdict")
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules for which removing one token gives equal or higher confidence."""
    exploded = rules.select("*", explode("tokens").alias("dropped"))
    subsets = exploded.withColumn("shorter", array_remove("tokens", col("dropped")))
    parent_rules = rules.select("tokens", "verdict", "confidence").toDF(
        "shorter", "verdict", "before"
    )
    redundant = subsets.join(parent_rules, ["shorter", "verdict"]).filter(
        "before >= confidence"
    )
    return rules.join(
        redundant.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti"
    )


def _frequent_items(occurrences: DataFrame, min_count: int) -> DataFrame:
    """Group frequent `tokens` that occur in exactly the same URLs into a single `item`.

    A token is frequent if it occurs at least `min_count` times with one verdict. `certain` is the
    verdict shared by all of the item's URLs, or null if their verdicts differ.
    """
    token_stats = occurrences.groupBy("token").agg(
        count("*").alias("count"),
        count_if(col("verdict") == BLOCK).alias("blocked"),
        bit_xor(xxhash64("example")).alias("examples"),
    )
    blocked = col("blocked")
    allowed = col("count") - col("blocked")
    frequent = token_stats.filter(greatest(blocked, allowed) >= min_count)
    frequent = frequent.groupBy("count", "blocked", "examples")
    items = frequent.agg(
        F.min("token").alias("item"), collect_list("token").alias("tokens")
    )
    return items.withColumn(
        "certain", when(blocked == 0, ALLOW).when(allowed == 0, BLOCK)
    )


def _expand_item_rules(rules: DataFrame, items: DataFrame) -> DataFrame:
    """Expand item rules into one rule per token combination, with the rarest token as `key`."""
    item_tokens = items.select(
        "item", struct("count", "item", "tokens").alias("choices")
    )
    joined = rules.withColumn("item", explode("tokens")).join(item_tokens, "item")
    df = joined.groupBy(*rules.columns).agg(
        sort_array(collect_list("choices")).alias("all")
    )

    def extend_combinations(acc: Column, tokens: Column) -> Column:
        def append_each_token(prefix: Column) -> Column:
            return transform(tokens, lambda token: array_append(prefix, token))

        return flatten(transform(acc, append_each_token))

    combinations = aggregate(
        "all.tokens", array(array()).cast("array<array<string>>"), extend_combinations
    )
    df = df.withColumn("tokens", explode(combinations)).withColumn(
        "key", col("tokens")[0]
    )
    return df.withColumn("tokens", sort_array("tokens")).select("key", *rules.columns)


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.95,
    min_urls: int = 5,
) -> DataFrame:
    """Mine association rules from `tokens` to `verdict`, using all (`url`, `verdict`) rows.

    A rule must hold for at least a `min_support` fraction of the distinct labelled URLs and for at
    least `min_urls` of them, with a confidence of at least `min_confidence`. `key` is its rarest
    token. Duplicate rows count once, rows without a valid verdict are ignored, and empty input
    returns no rules.
    """
    if not SUPPORT_FLOOR <= min_support <= 1:
        raise ValueError(f"min_support must be from {SUPPORT_FLOOR} to 1")
    spark = labelled.sparkSession
    examples = labelled.select("url", "verdict").filter(
        col("verdict").isin(ALLOW, BLOCK)
    )
    example_id = unhex(md5(concat_ws(" ", "verdict", "url"))).alias("example")
    examples = _with_url_parts(examples.distinct()).select(
        example_id, "verdict", "tokens"
    )
    examples = materialise(examples, "url-examples")
    if (num_examples := examples.count()) < max(min_urls, 1):
        return create_local_df(spark, [], _RULE_SCHEMA)

    support = max(min_support, (min_urls - 0.5) / num_examples)
    occurrences = examples.select(
        "example", "verdict", explode_outer("tokens").alias("token")
    )
    items = materialise(
        _frequent_items(occurrences.dropna(), math.ceil(support * num_examples)),
        "url-items",
    )
    # Exclude items with 100% confidence: no longer rule can improve on them, and each extra item
    # can double the cost of FP-growth.
    ambiguous_items = items.filter("certain is null").select(
        "item", col("item").alias("token")
    )
    baskets = occurrences.join(broadcast(ambiguous_items), "token", "left").groupBy(
        "example", "verdict"
    )
    baskets = baskets.agg(
        array_append(collect_list("item"), col("verdict")).alias("items")
    )
    baskets = materialise(baskets.select("items"), "url-baskets")
    model = FPGrowth(
        minSupport=support,
        minConfidence=min_confidence,
        numPartitions=get_task_count(spark),
    ).fit(baskets)
    rules = model.associationRules.select(
        sort_array("antecedent").alias("tokens"),
        col("consequent")[0].alias("verdict"),
        "confidence",
        "support",
    )
    rules = materialise(
        rules.filter(col("verdict").isin(ALLOW, BLOCK)), "url-candidate-rules"
    )

    exact_rules = items.filter("certain is not null")
    exact_rules = exact_rules.select(
        array("item"), "certain", lit(1.0), col("count") / num_examples
    )
    pruned = materialise(
        _expand_item_rules(_drop_redundant_rules(rules).union(exact_rules), items),
        "url-rules",
    )
    release(examples, items, baskets, rules)
    return pruned


def _with_mined_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `mined`: the best rule whose tokens are a subset of the row's `tokens`, or null.

    Rules are broadcast as an inverted index keyed by their rarest token. Each row does one lookup
    per token and checks the candidate rules, so common hosts or words cause no partition skew.
    """
    entry = struct("confidence", "support", -size("tokens"), "verdict", "tokens")
    index = broadcast(rules.groupBy("key").agg(collect_list(entry).alias("listed")))

    def matches_rule(rule: Column) -> Column:
        return forall(rule["tokens"], lambda token: array_contains("tokens", token))

    exploded = df.select("*", posexplode_outer("tokens").alias("place", "key"))
    candidates = exploded.join(index, "key", "left").select(
        struct("page_id", "url", "host", "path", "rule", "verdict").alias("row"),
        (zeroifnull("place") == 0).alias("is_first"),
        array_max(F.filter("listed", matches_rule)).alias("mined"),
    )
    row_count = count_if("is_first").cast("int").alias("copies")
    best_matches = candidates.filter("is_first or mined is not null").groupBy("row")
    best_matches = best_matches.agg(F.max("mined").alias("mined"), row_count)
    return best_matches.select(
        "row.*", "mined", explode(array_repeat(lit(True), "copies"))
    )


def filter_urls(
    pages: DataFrame,
    curated_rules: Mapping[str, str],
    mined_rules: DataFrame,
    default: str = ALLOW,
) -> DataFrame:
    """Return the `host`, `path` and `verdict` for each row of `pages` (`page_id`, `url`).

    `curated_rules` maps rules such as "example.com/en/" to verdicts. A rule matches its host and
    all subdomains by path prefix. The longest match sets the verdict and is returned as `rule`.
    Otherwise, the best match in `mined_rules` (from `mine_rules`) applies and is returned as
    `mined_rule` with its `confidence`. Mined rules rank by highest confidence, then highest
    support, then fewest tokens. Ties resolve to blocking. Unmatched URLs get `default`.

    A URL that is null or has no "://" has an empty host and path, and gets `default`. URLs are
    never truncated. Rows with a null or duplicate `page_id` are classified normally, empty input
    returns an empty result, and extra columns are ignored.
    """
    df = _with_mined_rule(_with_listed_rule(pages, curated_rules), mined_rules)
    fallback_rule = when(col("rule").isNull(), col("mined"))
    return df.select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", fallback_rule["verdict"], lit(default)).alias("verdict"),
        array_join(fallback_rule["tokens"], " ").alias("mined_rule"),
        fallback_rule["confidence"].alias("confidence"),
    )
