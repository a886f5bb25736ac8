"""Secret scanning that distinguishes live credentials from examples by their number of distinct owners.

A key copied from a tutorial appears under many unrelated owners, whereas a leaked key appears under one owner,
possibly in many repositories. Candidates are therefore counted across the whole corpus, keyed by hash:
no secret is ever shuffled, stored or returned in plaintext.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import read_corpus
from footfall.llm.expressions import (
    count_occurrences,
    let,
    find_regex_matches,
    sort_array_by,
    format_spans,
    sanitize_text,
)
from footfall.operators.lookup import skew_aware_lookup
from footfall.scratch import materialize

# A candidate with at least this many distinct owners is classified as a copied example.
EXAMPLE_OWNER_THRESHOLD = 3


class SecretKind(NamedTuple):
    """A regex whose capture ``group`` holds a secret of at least ``min_chars`` characters.

    ``clue`` is a substring prefilter: only texts that contain it can match.
    """

    name: str
    pattern: str
    clue: str = ""
    group: int = 0
    min_chars: int = 1


# Kinds that are always reported, regardless of verdict.
BASE_KINDS = (
    SecretKind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
    ),
    SecretKind("access", "AKIA[A-Z0-9]{12,}", "AKIA"),
    SecretKind("hex", "[0-9a-f]{32,}"),
)
# The published formats of common credentials.
EXTENDED_KINDS = (
    SecretKind("session", r"\bASIA[A-Z0-9]{16}\b", "ASIA"),
    SecretKind("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})", "_"),
    SecretKind("gitlab", r"\bglpat-[\w-]{20,}", "glpat-"),
    SecretKind("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    SecretKind("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}", "k_live_"),
    SecretKind("google", r"\bAIza[\w-]{35}", "AIza"),
    SecretKind("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", "eyJ"),
    SecretKind("bearer", r"\bBearer ([\w.~+/-]{20,}=*)", "Bearer ", group=1),
    SecretKind("url", r"://[^\s/:@]++:([^\s/@]{6,}+)@", "://", group=1),
    SecretKind(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{64,}+)-----END [A-Z ]{0,20}PRIVATE KEY-----",
        "PRIVATE KEY",
        group=1,
    ),
)
KINDS = BASE_KINDS + EXTENDED_KINDS
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|password|x{6}|12345678|[$<{]"


def _looks_live(secret: Column) -> Column:
    """Check whether a secret has the character diversity of a generated credential and matches no placeholder pattern."""
    n_char_classes = sum(
        secret.rlike(char_class).cast("int")
        for char_class in ("[0-9]", "[a-z]", "[A-Z]")
    )
    return (
        (n_char_classes >= 2)
        & (F.size(F.array_distinct(F.split(secret, ""))) >= 6)
        & ~secret.rlike(_PLACEHOLDER_PATTERN)
    )


def _find_candidates(text: Column, kind: SecretKind) -> Column:
    def extract_secret(match: Column) -> Column:
        return (
            F.regexp_extract(match.value, kind.pattern, kind.group)
            if kind.group
            else match.value
        )

    def build_candidate(match: Column, secret: Column) -> Column:
        candidate = F.struct(
            F.lit(kind.name).alias("kind"),
            match.start.alias("start"),
            match.end.alias("end"),
            F.sha2(secret, 256).alias("secret_sha256"),
            _looks_live(secret).alias("looks_live"),
        )
        return F.when(F.length(secret) >= kind.min_chars, candidate)

    matches = find_regex_matches(text, F.lit(kind.pattern))
    candidates = F.transform(
        matches,
        lambda match: let(
            extract_secret(match), lambda secret: build_candidate(match, secret)
        ),
    )
    return F.when(text.contains(kind.clue), F.array_compact(candidates)).otherwise(
        F.array()
    )


def aggregate_secret_ownership(candidates_df: DataFrame) -> DataFrame:
    """Count the ``copies`` of each ``secret_sha256``, and its distinct ``owners`` and ``repositories`` as ``spread``.

    The aggregation runs in stages, so a very common secret (a hot key) does not overload a single task.
    """
    by_repository_df = candidates_df.groupBy(
        "secret_sha256", "owner", "repository"
    ).agg(F.count("*").alias("copies"))
    by_owner_df = by_repository_df.groupBy("secret_sha256", "owner").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("repositories")
    )
    distinct_counts = F.struct(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories")
    )
    return by_owner_df.groupBy("secret_sha256").agg(
        F.sum("copies").alias("copies"), distinct_counts.alias("spread")
    )


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    min_example_owners: int = EXAMPLE_OWNER_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for each row, with all candidates sorted by start offset, then ``KINDS`` order.

    Each candidate has a ``kind``, the ``start`` and ``end`` of the full match in code points, ``secret_sha256``, the
    number of ``owners`` and ``repositories`` with the same secret, and a ``verdict``:

    * ``example``: found under at least ``min_example_owners`` owners;
    * ``placeholder``: does not look like a generated credential;
    * ``shared``: found under a few owners, for example after a fork;
    * ``live``: looks generated and has a single owner.

    Null or empty text yields no secrets, and long texts are not truncated. Nulls count as one owner,
    or as one repository per owner. Duplicate rows are preserved but do not increase the owner or
    repository counts. Other columns are ignored, regardless of name.
    """
    candidates = let(
        sanitize_text(),
        lambda text: F.concat(*(_find_candidates(text, kind) for kind in KINDS)),
    )
    projected_df = docs.select(
        F.monotonically_increasing_id(), "doc_id", owner_col, repository_col, candidates
    )
    scanned_df = materialize(
        projected_df.toDF("row", "doc_id", "owner", "repository", "candidates"),
        "secret-candidates",
    )
    candidates_df = scanned_df.select(
        "row", "doc_id", "owner", "repository", F.inline("candidates")
    )
    ownership_df = materialize(
        aggregate_secret_ownership(candidates_df), "secret-ownership"
    )

    verdict = (
        F.when(F.col("spread.owners") >= min_example_owners, "example")
        .when(~F.col("looks_live"), "placeholder")
        .when(F.col("spread.owners") > 1, "shared")
        .otherwise("live")
    )
    secret = F.struct(
        "kind", "start", "end", "secret_sha256", "spread.*", verdict.alias("verdict")
    )
    kind_order = F.lit([kind.name for kind in KINDS])
    sorted_secrets = sort_array_by(
        F.collect_list(secret),
        lambda span: [span.start, F.array_position(kind_order, span.kind)],
    )
    joined_df = skew_aware_lookup(
        candidates_df,
        ownership_df,
        "secret_sha256",
        "spread",
        weight="copies",
        spread_by=["row"],
    )
    secrets_df = (
        joined_df.groupBy("row", "doc_id")
        .agg(sorted_secrets.alias("secrets"))
        .drop("row")
    )
    return secrets_df.union(
        scanned_df.filter("size(candidates) = 0").select("doc_id", F.array())
    )


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts and digest, the spans to redact, and counts by verdict.

    Each document is treated as a repository and its source as the owner. Spans of ``EXTENDED_KINDS`` are
    listed only if they are live or shared.
    """
    secrets = F.col("secrets")
    base_names = [kind.name for kind in BASE_KINDS]
    base_spans = F.filter(secrets, lambda span: span.kind.isin(base_names))
    reported_spans = F.filter(
        secrets,
        lambda span: span.kind.isin(base_names) | span.verdict.isin("live", "shared"),
    )
    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            count_occurrences(secrets.kind, name).alias(f"n_{name}")
            for name in base_names
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(reported_spans).alias("spans"),
        *(
            count_occurrences(secrets.verdict, name).alias(f"n_{name}")
            for name in ("live", "shared", "example", "placeholder")
        ),
    )
