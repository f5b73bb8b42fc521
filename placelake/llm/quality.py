"""Document quality rules, with results recorded in a ledger of failure bitmasks.

Texts are scanned once. The ledger stores each document's metrics and one bit per failed rule, so a policy is a
bitmask, and the impact of any rule or policy can be computed from the counts of distinct bit patterns.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from placelake.llm.measurements import TOXIC_TERMS, measure_text
from placelake.llm.rows import wrap_row, unwrap_row, sanitize_text


@dataclass(frozen=True)
class QualityRule:
    """A quality check whose failure condition, ``fails``, is a SQL predicate on the metrics.

    Never reassign a rule's ``bit``: stored ledgers depend on it.
    """

    bit: int
    name: str
    fails: str


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned rule set. A document is kept if it passes every rule."""

    version: str
    rules: tuple[QualityRule, ...]

    @property
    def mask(self) -> int:
        return _rule_bitmask(self.rules)


RULES = (
    QualityRule(0, "too_few_words", "n_words < 50"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(
        3, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"
    ),
    QualityRule(4, "few_real_words", "100 * n_letter_words < 70 * n_words"),
    QualityRule(
        5,
        "repeated_lines",
        "100 * n_dup_lines > 30 * n_lines AND 100 * n_dup_line_words > 20 * n_words",
    ),
    QualityRule(6, "shouting", "100 * n_capitals > 50 * n_letters"),
    QualityRule(7, "insults", "n_insults >= 2 AND 1000 * n_insults > 2 * n_words"),
    QualityRule(8, "too_many_words", "n_words > 100000"),
    QualityRule(9, "unfinished_lines", "100 * n_finished_lines < 12 * n_lines"),
)

BASE_POLICY = QualityPolicy("1", RULES[:2])
STANDARD_POLICY = QualityPolicy("2", RULES[:8])
STRICT_POLICY = QualityPolicy("2-strict", RULES)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def build_ledger(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    insults: Collection[str] = TOXIC_TERMS,
) -> DataFrame:
    """Return ``doc_id``, the text metrics, and bitmasks of the ``evaluated`` and ``failed`` rules for each document.

    Every row gets an entry, including rows with null or duplicate ids. Null text has zero words, long text is not
    truncated, empty input gives empty output, and other columns are ignored. No shuffle is required.
    """
    metrics_df = docs.select(
        "doc_id", measure_text(sanitize_text(), insults).alias("measured")
    )
    return evaluate_rules(metrics_df.select("doc_id", "measured.*"), rules)


def write_ledger(
    docs: DataFrame,
    path: str,
    rules: Sequence[QualityRule] = RULES,
    insults: Collection[str] = TOXIC_TERMS,
) -> DataFrame:
    """Write the ledger to a new Parquet directory and read it back, so later queries do not rescan the texts."""
    ledger = build_ledger(docs, rules, insults)
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def evaluate_rules(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Compute ``evaluated`` and ``failed`` from the metrics. Run this on a stored ledger to test new thresholds."""
    if len({rule.bit for rule in rules if 0 <= rule.bit < 63}) < len(rules):
        raise ValueError("each rule needs a bit of its own from 0 to 62")
    bits = (when(expr(rule.fails), 1 << rule.bit).otherwise(0) for rule in rules)
    failed = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits, lit(0).cast("bigint"))
    return metrics_df.withColumns(
        {"evaluated": lit(_rule_bitmask(rules)).cast("bigint"), "failed": failed}
    )


def passes_policy(policy: QualityPolicy) -> Column:
    """Return whether a ledger row passes ``policy``. The expression raises if any of its rules was not evaluated."""
    missing_rule_error = raise_error(
        f"the ledger lacks a rule of policy {policy.version}"
    )
    all_evaluated = col("evaluated").bitwiseAND(policy.mask) == policy.mask
    return when(all_evaluated, col("failed").bitwiseAND(policy.mask) == 0).otherwise(
        missing_rule_error
    )


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``policy`` version, the ``kept`` flag, and the names of the failed rules as ``reasons``."""
    reasons = array(
        *(
            when(col("failed").bitwiseAND(1 << rule.bit) != 0, rule.name)
            for rule in policy.rules
        )
    )
    return ledger.withColumns(
        {
            "policy": lit(policy.version),
            "kept": passes_policy(policy),
            "reasons": array_compact(reasons),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Return ``n_failed``, ``n_kept`` and ``n_kept_without`` (rule disabled) for each ``policy`` and ``rule``.

    ``n_only_reason`` is ``n_kept_without - n_kept``. ``implied`` holds the bits shared by all documents that fail the
    rule, which helps identify redundant rules; it is null if no document fails. An empty ledger returns no rows.
    """
    rule_outcomes = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            (col("failed").bitwiseAND(1 << rule.bit) != 0).alias("fails"),
            (col("failed").bitwiseAND(policy.mask) == 1 << rule.bit).alias("only"),
            passes_policy(policy).alias("kept"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    totals = (
        _count_failure_patterns(ledger)
        .select("failed", "count", inline(array(*rule_outcomes)))
        .groupBy("policy", "rule")
        .agg(
            expr("sum(IF(fails, count, 0)) AS n_failed"),
            expr("sum(IF(only, count, 0)) AS n_only_reason"),
            expr("sum(IF(kept, count, 0)) AS n_kept"),
            expr("bit_and(IF(fails, failed, NULL)) AS implied"),
        )
    )
    return totals.withColumn("n_kept_without", col("n_kept") + col("n_only_reason"))


def compare_policies(
    ledger: DataFrame, old_policy: QualityPolicy, new_policy: QualityPolicy
) -> DataFrame:
    """Return ``n_documents`` for each observed combination of ``kept_before`` and ``kept_after``."""
    kept_flags = passes_policy(old_policy).alias("kept_before"), passes_policy(
        new_policy
    ).alias("kept_after")
    return (
        _count_failure_patterns(ledger)
        .groupBy(*kept_flags)
        .agg(F.sum("count").alias("n_documents"))
    )


def filter_by_policy(
    docs: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    insults: Collection[str] = TOXIC_TERMS,
) -> DataFrame:
    """Return the rows that pass ``policy``, unchanged. Each row is evaluated independently, without a shuffle."""
    metrics_df = wrap_row(docs, measured=measure_text(sanitize_text(), insults)).select(
        "row", "measured.*"
    )
    return unwrap_row(
        evaluate_rules(metrics_df, policy.rules).filter(passes_policy(policy))
    )


def _rule_bitmask(rules: Sequence[QualityRule]) -> int:
    return sum({1 << rule.bit for rule in rules})


def _count_failure_patterns(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("evaluated", "failed").count()
