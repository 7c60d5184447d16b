"""Detect secrets in texts and use ownership to classify which are live. Uses only built-in Spark functions.

A tutorial key appears in the repositories of many unrelated owners, whereas a leaked credential is confined to its
owner, regardless of repository count. Each candidate value is therefore hashed, and the hashes are counted across the
corpus. Plaintext values never leave the task that reads the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.frames import (
    document_key,
    select_with_document_key,
    text_or_empty,
    add_findings,
)
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import materialise


@dataclass(frozen=True)
class SecretPattern:
    """A Java regex whose capture ``group`` is the secret. A text can match only if it contains ``clue``."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 8
    clue: str = ""


# Matches of these patterns are always reported.
BASE_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", min_length=16, clue="AKIA"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
# Matches of these patterns are reported only if live: service tokens, JWTs, passwords in URLs, private keys, and any
# long string of mixed-case letters and digits.
EXTENDED_SECRET_PATTERNS = (
    SecretPattern(
        "service",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,}",
    ),
    SecretPattern(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", clue=".eyJ"
    ),
    SecretPattern("url", r"://[^\s:/@]++:([^\s/@]++)@", group=1, clue="://"),
    SecretPattern(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]+)",
        group=1,
        clue="PRIVATE KEY",
    ),
    SecretPattern(
        "random",
        r"(?<![\w+/-])(?=[A-Za-z0-9+]{32})(?=\w*?[0-9])(?=\w*?[A-Z])(?=\w*?[a-z])[A-Za-z0-9+/]+={0,2}",
    ),
)
# Common placeholders used instead of a real secret.
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|password|x{5}|12345678|abcdefgh"


@dataclass(frozen=True)
class OwnershipConfig:
    """The provenance column names and the thresholds for classifying a secret as an example.

    A secret is an example if it has at least ``example_owners`` owners, or multiple owners and at least
    ``example_repositories`` repositories. Otherwise it is live, unless it looks like a placeholder or has too few
    distinct characters.
    """

    repository: str = "repository"
    owner: str = "owner"
    example_owners: int = 3
    example_repositories: int = 10
    min_distinct_characters: int = 6


def scan_secrets(
    documents: DataFrame, config: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Add a ``secrets`` column listing the matches in each full ``text``, sorted by ``start``, then pattern order.

    Each match has its ``kind``, the ``start`` and exclusive ``end`` of the full match in code points, a ``base`` flag
    for base patterns, the ``secret_sha256`` of its value, that value's ``n_repositories`` and ``n_owners``, and the
    ``verdict``: ``example``, ``placeholder`` or ``live``. Matches of the same kind do not overlap.

    Null or empty texts have no matches. A null owner or repository counts as one distinct value. Duplicate rows get
    identical results and do not inflate the counts, and ids may be null or non-unique. An existing ``secrets`` column
    is replaced.
    """
    candidates_df = materialise(_find_candidate_secrets(documents, config)).rows
    by_owner = (
        candidates_df.select("secret_sha256", "owner", "repository")
        .distinct()
        .groupBy("secret_sha256", "owner")
    )
    counts_df = (
        by_owner.count()
        .groupBy("secret_sha256")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )
    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    is_example = (n_owners >= config.example_owners) | (n_owners > 1) & (
        n_repositories >= config.example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("placeholder")
    )
    classified_df = lookup_join(
        candidates_df, counts_df, ["secret_sha256"], "inner"
    ).select(
        *document_key(),
        *("start", "rank", "kind", "end"),
        (F.col("rank") < len(BASE_SECRET_PATTERNS)).alias("base"),
        *("secret_sha256", "n_repositories", "n_owners"),
        verdict.alias("verdict"),
    )
    return add_findings(
        documents, classified_df.where("base OR verdict = 'live'"), "secrets"
    )


def _find_candidate_secrets(documents: DataFrame, config: OwnershipConfig) -> DataFrame:
    """Return one row per match. Spark cannot list all match offsets, so they are a running sum of gaps and lengths."""
    provenance_cols = [
        F.col(config.owner).alias("owner"),
        F.col(config.repository).alias("repository"),
    ]
    matches = F.concat(
        *(
            _extract_matches(rank, pattern)
            for rank, pattern in enumerate(
                BASE_SECRET_PATTERNS + EXTENDED_SECRET_PATTERNS
            )
        )
    )
    texts_df = select_with_document_key(
        documents, *provenance_cols, text_or_empty().alias("text")
    )
    matches_df = texts_df.select(
        *document_key(), "owner", "repository", F.inline(matches)
    )
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split("value", ""))) >= config.min_distinct_characters
    )
    hashed_df = matches_df.withColumns(
        {
            "secret_sha256": F.sha2("value", 256),
            "looks_live": has_enough_distinct_chars
            & ~F.col("value").rlike(PLACEHOLDER_PATTERN),
        }
    )
    window = Window.partitionBy(*document_key(), "owner", "repository", "rank").orderBy(
        "number"
    )
    with_end_df = (
        hashed_df.drop("value")
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(window))
    )
    spans_df = with_end_df.where("long_enough").withColumn(
        "start", F.col("end") - F.col("length")
    )
    return spans_df.drop("number", "gap", "length", "long_enough")


def _extract_matches(rank: int, secret_pattern: SecretPattern) -> Column:
    text = F.col("text")
    regex = F.lit(secret_pattern.pattern)
    parts = F.arrays_zip(
        F.regexp_extract_all(text, regex, 0).alias("match"),
        F.regexp_extract_all(text, regex, secret_pattern.group).alias("value"),
        F.split(text, secret_pattern.pattern).alias("before"),
    )

    def build_match_struct(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"),
            F.lit(secret_pattern.name).alias("kind"),
            index.alias("number"),
            F.length(part["before"]).alias("gap"),
            F.length(part["match"]).alias("length"),
            part["value"].alias("value"),
            (F.length(part["value"]) >= secret_pattern.min_length).alias("long_enough"),
        )

    matches = F.transform(
        F.filter(parts, lambda part: part["match"].isNotNull()), build_match_struct
    )
    return F.when(
        text.contains(secret_pattern.clue) & text.rlike(secret_pattern.pattern), matches
    ).otherwise(F.array())
