"""URL filtering by hashed host-suffix and path-prefix expressions, using only built-in functions.

A rule such as `example.net/en/` matches its host and all subdomains when the URL path starts with
the rule's path. Each URL is expanded into a few candidate lookup expressions. These are equi-joined
to the rules on the first four bytes of their SHA-256, and the full digest confirms each match.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.frames import salted_join, unwrap_rows, wrap_rows
from spokewise.llm.texts import ascii_lower, text_or_empty

VERDICTS = ("allow", "block")
MAX_RULE_CHARS = 2_048
BROADCAST_THRESHOLD_BYTES = 64 * 2**20
# Conservative size estimate for a rule's digest, verdict and hash table entry.
_BYTES_PER_RULE = 160

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Create the rules DataFrame for `with_verdicts` from a small rule-to-verdict mapping."""
    verdict_map = F.create_map(
        *[F.lit(text) for pair in verdicts.items() for text in pair]
    )
    rules = F.explode(verdict_map.cast("map<string, string>")).alias("rule", "verdict")
    return spark.range(1, numPartitions=1).select(rules)


def _with_hash_prefix(df: DataFrame, column: str, prefix_bytes: int) -> DataFrame:
    df = df.withColumn("digest", F.unhex(F.sha2(column, 256)))
    prefix = F.conv(F.hex(F.substring("digest", 1, prefix_bytes)), 16, 10).cast("long")
    # A non-nullable join key stops Spark from adding a null check that would recompute the hash.
    return df.withColumn("prefix", F.coalesce(prefix, F.lit(0)))


def _parse_rules(rules: DataFrame) -> DataFrame:
    parsed = rules.select(
        ascii_lower(F.substring_index("rule", "/", 1)).alias("host"),
        F.regexp_extract("rule", "(?s)/.*", 0).alias("path"),
        "verdict",
    )
    return parsed.filter(F.col("host") != "").withColumn(
        "rule", F.concat("host", "path")
    )


def _build_lookup_expressions(
    label_counts: list[int], path_lengths: list[int]
) -> Column:
    """Combine each host suffix of a URL with each path prefix, for the sizes used by the rules."""

    def host_suffix(label_count: int) -> Column:
        return F.substring_index("url.host", ".", -label_count)

    lengths = F.filter(
        F.lit(path_lengths), lambda length: length <= F.length("url.path")
    )
    expressions = F.transform(
        F.array_distinct(F.array(*map(host_suffix, label_counts))),
        lambda host: F.transform(
            lengths, lambda length: F.concat(host, F.left("url.path", length))
        ),
    )
    return F.flatten(expressions)


def _resolve_matching_rules(
    urls: DataFrame, rules: DataFrame, prefix_bytes: int, broadcast_bytes: int
) -> DataFrame:
    """Return the highest-precedence `rule` and its `verdict` for each `url` that matches a rule."""
    is_valid = F.col("verdict").isin(*VERDICTS) & (F.length("rule") <= MAX_RULE_CHARS)
    invalid_rule, estimated_bytes, label_counts, path_lengths = rules.agg(
        F.min(F.when(~F.coalesce(is_valid, F.lit(False)), F.left("rule", F.lit(80)))),
        F.zeroifnull(F.sum(F.octet_length("rule") + _BYTES_PER_RULE)),
        F.collect_set(F.when(is_valid, F.size(F.split("host", r"\.")))),
        F.collect_set(F.when(is_valid, F.length("path"))),
    ).first()
    if invalid_rule:
        raise ValueError(
            f"the rule {invalid_rule} is too long, or its verdict is not in {VERDICTS}"
        )

    expressions = _build_lookup_expressions(
        sorted(label_counts) or [1], sorted(path_lengths) or [0]
    )
    expanded = urls.select("url", F.explode_outer(expressions).alias("expression"))
    probes = _with_hash_prefix(
        expanded.dropna(subset="expression"), "expression", prefix_bytes
    )
    hashed_rules = _with_hash_prefix(rules, "rule", prefix_bytes).withColumnRenamed(
        "digest", "rule_digest"
    )
    if estimated_bytes <= broadcast_bytes:
        candidates = probes.join(F.broadcast(hashed_rules), "prefix")
    else:
        candidates = salted_join(
            probes, hashed_rules.hint("merge"), "prefix", spread_by="url"
        )

    # Digests have equal length, so startswith tests equality without becoming part of the join key.
    matches = candidates.filter(F.startswith("digest", "rule_digest"))
    precedence = F.struct(F.length("rule"), "verdict", "rule")
    best_matches = matches.groupBy("url").agg(F.max(precedence).alias("winner"))
    return best_matches.select("url", "winner.rule", "winner.verdict")


def with_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
    prefix_bytes: int = 4,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Add each page's `host`, `path`, best matching `rule` and `verdict`.

    `rules` has the columns `rule` and `verdict` ('allow' or 'block'); rules without a host are
    ignored. The longest matching rule takes precedence. Ties go to 'block', then to the last rule
    in code point order. If no rule matches, `rule` is null and the verdict is `default`.

    The host runs from the first `://` to `/`, `?` or `#`, with ASCII letters lowercased, and the
    path from there to `?` or `#`. Both are empty if the URL is null or lacks `://`. Each input row
    yields one output row, including duplicates and null ids, and empty input gives empty output.

    Rules are broadcast if their estimated size is at most `broadcast_bytes`. Otherwise they are
    shuffled, and hot hosts are salted. The id is only used to spread a hot URL across tasks.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(f"default must be in {VERDICTS}, and prefix_bytes from 1 to 7")
    raw_url = text_or_empty(url_column)
    url = F.struct(
        F.col(id_column).alias("id"),
        ascii_lower(F.regexp_extract(raw_url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(raw_url, _HOST_AND_PATH, 2).alias("path"),
    )
    urls = wrap_rows(pages, url=url)
    best_matches = _resolve_matching_rules(
        urls, _parse_rules(rules), prefix_bytes, broadcast_bytes
    )
    classified = urls.join(best_matches, "url", "left").fillna({"verdict": default})
    classified = classified.select("row", "url.host", "url.path", "rule", "verdict")
    return unwrap_rows(classified, "host", "path", "rule", "verdict")
