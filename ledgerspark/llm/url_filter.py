"""Match URLs against host and path allow/block rules using only DataFrame operations.

Each URL is expanded into lookup keys: every combination of a host suffix and a directory prefix of its path. Keys are
equi-joined to the rules on the first four bytes of their SHA-256 digests. Candidates are then verified against the
full digest, and the longest matching rule takes precedence. The work per URL does not depend on the number of rules,
and Spark broadcasts the rule table only if it is small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.staging import join_lookup, stage_table

ALLOW, BLOCK = "allow", "block"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the applied `rule` (or null) and the `verdict` to every row.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains if its path is a prefix of the
    URL's path; a null path matches every path. Ties in rule length are broken by longer host, then by block over
    allow. Rules with a missing host or an invalid verdict are ignored.

    The host extends from the first `://` to the next `/`, `?` or `#`, with A-Z lower-cased; the path continues to `?`
    or `#`. Both are empty for a null URL or one without `://`, which gets the default verdict. Duplicate rows are
    kept, and other columns are preserved unless an output column has the same name.
    """
    rule_index = stage_table(_index_rules(rules, prefix_bytes), "url-rules")
    max_labels, max_depth = rule_index.agg(
        F.max(_count_parts("rule_host", r"\.")),
        F.max(_count_parts("rule_path", "/") - 1),
    ).first()

    host = _ascii_lower(
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )
    path = F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, 2)
    parsed_pages = pages.withColumns({"host": host, "path": path})
    lookup_digests = _generate_lookup_digests(
        parsed_pages.select("host", "path").distinct(), max_labels or 1, max_depth or 0
    )
    candidates = lookup_digests.withColumn(
        "prefix", _digest_prefix("digest", prefix_bytes)
    ).join(rule_index, "prefix")
    # Compare digests with startswith because Spark would add an equality predicate to the join key.
    matches = candidates.filter(
        F.startswith("digest", "rule_digest") & F.startswith("path", "rule_path")
    )
    precedence = F.struct(
        F.length("rule"),
        F.length("rule_host"),
        F.col("verdict") == BLOCK,
        "rule",
        "verdict",
    )
    best_matches = matches.groupBy("host", "path").agg(
        F.max(precedence).alias("winner")
    )
    best_matches = stage_table(
        best_matches.select(F.struct("host", "path").alias("address"), "winner"),
        "url-verdicts",
    )

    joined, match_col = join_lookup(
        parsed_pages, F.struct("host", "path"), best_matches
    )
    verdict = F.coalesce(F.col(match_col)["verdict"], F.lit(default_verdict))
    return joined.withColumns(
        {"rule": F.col(match_col)["rule"], "verdict": verdict}
    ).drop(match_col)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _count_parts(col_name: str, separator: str) -> Column:
    return F.size(F.split(col_name, separator))


def _folder(path: Column, depth: Column) -> Column:
    """Return the path prefix up to and including the `depth`th slash."""
    return F.when(depth == 0, "").otherwise(
        F.concat(_substring_index(path, "/", depth), F.lit("/"))
    )


def _substring_index(text: Column, separator: str, count: Column) -> Column:
    return F.call_function("substring_index", text, F.lit(separator), count)


def _hash_host_and_folder(host: Column, folder: Column) -> Column:
    """Return the SHA-256 digest of host and folder, delimited by `?` because neither can contain it."""
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), folder), 256))


def _digest_prefix(digest_col: str, prefix_bytes: int) -> Column:
    return F.conv(F.hex(F.substring(digest_col, 1, prefix_bytes)), 16, -10).cast("long")


def _index_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Index valid rules by the digest of their host and folder. The path after the last slash is checked later."""
    return (
        rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .select(
            _ascii_lower(F.col("host")).alias("rule_host"),
            F.coalesce("path", F.lit("")).alias("rule_path"),
            "verdict",
        )
        .distinct()
        .withColumn("rule", F.concat("rule_host", "rule_path"))
        .withColumn(
            "rule_digest",
            _hash_host_and_folder(
                F.col("rule_host"), F.regexp_extract("rule_path", "(?s)^.*/", 0)
            ),
        )
        .withColumn("prefix", _digest_prefix("rule_digest", prefix_bytes))
    )


def _generate_lookup_digests(
    urls: DataFrame, max_labels: int, max_depth: int
) -> DataFrame:
    """Generate a `digest` for each (host suffix, folder prefix) pair, up to the maximum depth of any rule."""
    label_counts = F.sequence(
        F.lit(1), F.least(_count_parts("host", r"\."), F.lit(max_labels))
    )
    depths = F.sequence(
        F.lit(0), F.least(_count_parts("path", "/") - 1, F.lit(max_depth))
    )
    suffix = _substring_index(F.col("host"), ".", -F.col("labels"))
    folder = _folder(F.col("path"), F.col("depth"))
    return (
        urls.withColumn("labels", F.explode(label_counts))
        .withColumn("depth", F.explode(depths))
        .select("host", "path", _hash_host_and_folder(suffix, folder).alias("digest"))
    )
