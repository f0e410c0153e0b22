"""Data quality checks for gold snapshots. Failures are reported but never block a load.

Each snapshot is a single row, so its checks are computed within that row and need no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline_outer, transform

from presslake.functions.dates import parse_iso
from presslake.operators.rows import with_columns_computed_once
from presslake.schemas import BREAKDOWN_SECTIONS, COUNT_SECTIONS

# The accepted sentiment labels and language codes, as SQL lists.
SENTIMENTS = "'positive', 'neutral', 'negative'"
LANGUAGES = "'en', 'fr', 'ar', 'es', 'de', 'it', 'pt', 'unknown'"

CHECK_STATUS_FIELDS = ("check_name", "dimension", "position", "status", "severity")
CHECK_FIELDS = (*CHECK_STATUS_FIELDS, "observed_value", "expected_value", "details")


class RuleCategory(Enum):
    HEADER = auto()
    COHERENCE = auto()
    ARTICLES = auto()


@dataclass(frozen=True)
class Rule:
    """A data quality rule for a snapshot row.

    ``passes``, ``observed``, ``expected`` and ``applies`` are SQL expressions. A ``per_entry`` rule is evaluated
    for each ``entry``, at index ``i``, of the array named by ``dimension``. The check fails if ``passes`` is null.
    """

    family: RuleCategory
    name: str
    dimension: str
    passes: str
    observed: str
    expected: str
    details: str
    severity: str = "error"
    per_entry: bool = False
    applies: str = "true"

    def sql(self, fields: Sequence[str]) -> str:
        field_exprs = {
            "check_name": f"'{self.name}'",
            "dimension": f"'{self.dimension}'",
            "position": "i + 1" if self.per_entry else "0",
            "status": f"if({self.passes}, 'passed', 'failed')",
            "severity": f"'{self.severity}'",
            "observed_value": f"string({self.observed})",
            "expected_value": f"string({self.expected})",
            "details": f"'{self.details}'",
        }
        return f"if({self.applies}, struct({', '.join(f'{field_exprs[name]} AS {name}' for name in fields)}), NULL)"


def sum_counts_sql(counts: str) -> str:
    """Return SQL that sums an array of counts, treating a null element or array as zero."""
    return f"aggregate(coalesce({counts}, array()), 0L, (total, n) -> try_add(total, coalesce(n, 0)))"


def _snapshot_rules() -> Iterator[Rule]:
    yield Rule(
        RuleCategory.HEADER,
        "required_header_fields",
        "completeness",
        passes="generated_at <> '' AND record_count IS NOT NULL",
        observed="to_json(struct(generated_at, record_count))",
        expected="'a run time and a record count'",
        details="Without its time and size a snapshot cannot be told from other runs.",
    )
    yield Rule(
        RuleCategory.HEADER,
        "non_empty_snapshot",
        "completeness",
        passes="record_count > 0",
        observed="record_count",
        expected="'1 or more'",
        details="A snapshot without articles points to a failure upstream.",
    )


def _section_rules() -> Iterator[Rule]:
    for section in COUNT_SECTIONS:
        yield Rule(
            RuleCategory.HEADER,
            "section_present",
            section,
            passes=f"{section} IS NOT NULL",
            observed=f"coalesce(array_size({section}) || ' entries', 'missing')",
            expected="'a list'",
            details="Every chart needs its list, even an empty one.",
        )
        if section in BREAKDOWN_SECTIONS:
            total_sql = sum_counts_sql(f"{section}.count")
            yield Rule(
                RuleCategory.COHERENCE,
                "count_total_matches_record_count",
                section,
                applies="record_count IS NOT NULL",
                passes=f"{total_sql} = record_count",
                observed=total_sql,
                expected="record_count",
                details="A breakdown counts every article exactly once.",
            )


def _source_rules() -> Iterator[Rule]:
    common_kwargs = {
        "family": RuleCategory.COHERENCE,
        "dimension": "average_sentiment_by_source",
        "per_entry": True,
    }
    source_count_sql = "get(_source_counts, int(array_position(_source_keys, coalesce('=' || entry.source, ''))) - 1)"
    yield Rule(
        name="source_sentiment_count_matches_source_count",
        passes=f"coalesce(entry.article_count, 0) = {source_count_sql}",
        observed="concat_ws(': ', entry.source, coalesce(entry.article_count, 0))",
        expected=source_count_sql,
        details="Both lists of sources describe the same articles.",
        **common_kwargs,
    )
    yield Rule(
        name="average_sentiment_score_range",
        passes="abs(entry.average_sentiment_score) <= 1",
        observed="entry.average_sentiment_score",
        expected="'-1 to 1'",
        details="A mean of sentiment scores cannot leave their scale.",
        **common_kwargs,
    )


def _article_rules() -> Iterator[Rule]:
    common_kwargs = {
        "family": RuleCategory.ARTICLES,
        "dimension": "latest_articles",
        "per_entry": True,
    }
    required_fields = ("article_id", "source", "title", "url")
    present_fields_sql = ", ".join(
        f"if(entry.{name} <> '', '{name}', NULL)" for name in required_fields
    )
    yield Rule(
        name="latest_article_required_fields",
        passes=" AND ".join(f"entry.{name} <> ''" for name in required_fields),
        observed=f"concat_ws(', ', {present_fields_sql})",
        expected=f"'{', '.join(required_fields)}'",
        details="The drill-down table shows these four fields.",
        **common_kwargs,
    )
    yield Rule(
        name="latest_article_unique_id",
        passes="entry.article_id <> '' AND array_position(_article_ids, entry.article_id) = i + 1",
        observed="entry.article_id",
        expected="'an id that no earlier entry has'",
        details="A missing or repeated id means that deduplication was skipped.",
        **common_kwargs,
    )
    yield Rule(
        name="latest_article_url_valid",
        passes="startswith(entry.url, 'http://') OR startswith(entry.url, 'https://')",
        observed="entry.url",
        expected="'an http or https address'",
        details="The dashboard links to this address.",
        **common_kwargs,
    )
    yield Rule(
        name="latest_article_sentiment_valid",
        passes=f"entry.sentiment IN ({SENTIMENTS})",
        observed="entry.sentiment",
        expected=f"array({SENTIMENTS})",
        details="Only three labels of tone exist.",
        **common_kwargs,
    )
    yield Rule(
        name="latest_article_quality_score_range",
        passes="entry.quality_score >= 0 AND entry.quality_score <= 1",
        observed="entry.quality_score",
        expected="'0 to 1'",
        details="Quality is shown as a percentage.",
        **common_kwargs,
    )
    yield Rule(
        name="latest_article_timestamp_parseable",
        passes="entry.publication_timestamp IS NULL OR _published_at[i] IS NOT NULL",
        observed="entry.publication_timestamp",
        expected="'an ISO-8601 date or none'",
        details="The warehouse stores an unreadable date as null.",
        severity="warning",
        **common_kwargs,
    )


_UNKNOWN_LANGUAGES_SQL = (
    f"array_except(coalesce(articles_by_language.value, array()), array({LANGUAGES}))"
)

# Listed in dashboard display order.
RULES = (
    *_snapshot_rules(),
    *_section_rules(),
    *_source_rules(),
    Rule(
        RuleCategory.HEADER,
        "average_quality_score_range",
        "validity",
        passes="average_quality_score >= 0 AND average_quality_score <= 1",
        observed="average_quality_score",
        expected="'0 to 1'",
        details="A mean of quality scores cannot leave their scale.",
    ),
    *_article_rules(),
    Rule(
        RuleCategory.HEADER,
        "language_codes_valid",
        "articles_by_language",
        passes=f"size({_UNKNOWN_LANGUAGES_SQL}) = 0",
        observed=_UNKNOWN_LANGUAGES_SQL,
        expected=f"array({LANGUAGES})",
        details="Another code points to a mistake in the source catalogue.",
        severity="warning",
    ),
)


def _build_lookup_columns() -> dict[str, Column]:
    """Build the lookup arrays used by per-entry rules, to be computed once per snapshot.

    Source arrays are reversed so that the last duplicate takes precedence. Their keys are encoded to be null-safe.
    """
    return {
        "_source_keys": expr(
            "reverse(transform(articles_by_source, one -> coalesce('=' || one.value, '')))"
        ),
        "_source_counts": expr(
            "reverse(transform(articles_by_source, one -> coalesce(one.count, 0)))"
        ),
        "_article_ids": col("latest_articles.article_id"),
        "_published_at": transform("latest_articles.publication_timestamp", parse_iso),
    }


def with_checks(
    snapshots: DataFrame,
    rules: Sequence[Rule] = RULES,
    fields: Sequence[str] = CHECK_FIELDS,
) -> DataFrame:
    """Add a ``checks`` array with the results of ``rules`` in order, each as a struct of ``fields``."""
    array_exprs = []
    for array_col, rule_group in groupby(
        rules, lambda rule: rule.per_entry and rule.dimension
    ):
        results_sql = f"array({', '.join(rule.sql(fields) for rule in rule_group)})"
        if array_col:
            results_sql = f"coalesce(flatten(transform({array_col}, (entry, i) -> {results_sql})), array())"
        array_exprs.append(results_sql)
    checks_sql = f"array_compact(concat({', '.join(array_exprs)}))"
    lookups = {
        name: lookup
        for name, lookup in _build_lookup_columns().items()
        if name in checks_sql
    }
    return (
        with_columns_computed_once(snapshots, **lookups)
        .withColumn("checks", expr(checks_sql))
        .drop(*lookups)
    )


def check_rows(
    snapshots: DataFrame, key_col: str, category: RuleCategory | None = None
) -> DataFrame:
    """Return one row per snapshot (identified by ``key_col``) and check, optionally filtered by rule category."""
    rules = [rule for rule in RULES if category in (None, rule.family)]
    # With a plain inline, Spark would evaluate each array a second time just to check that it is non-empty.
    return (
        with_checks(snapshots, rules)
        .select(key_col, inline_outer("checks"))
        .filter("check_name IS NOT NULL")
    )


def with_summary(checks_df: DataFrame) -> DataFrame:
    """Add each snapshot's check counts and overall ``status``."""
    failed_count_template = (
        "size(filter(checks, c -> c.status = 'failed' AND c.severity = '{}'))"
    )
    counts_df = checks_df.selectExpr(
        "*",
        "bigint(size(checks)) AS total_checks",
        "bigint(size(filter(checks, c -> c.status = 'passed'))) AS passed_checks",
        f"bigint({failed_count_template.format('error')}) AS failed_errors",
        f"bigint({failed_count_template.format('warning')}) AS failed_warnings",
    )
    status_sql = "CASE WHEN failed_errors > 0 THEN 'failed' WHEN failed_warnings > 0 THEN 'warning' ELSE 'passed' END"
    return counts_df.withColumn("status", expr(status_sql))
