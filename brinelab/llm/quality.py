"""Quality filtering with cutoffs calibrated to bound the false rejection rate.

Cutoffs are chosen by hypothesis testing (Angelopoulos et al. 2021, "Learn then Test"). A policy assigns each rule one
of its candidate cutoffs or disables it, and the policies form a predefined sequence from lenient to strict. In each
stratum, exact binomial tests on the documents labelled good certify that successive policies stay within a given false
rejection rate, stopping at the first failure. Fixed-sequence testing needs no multiple-testing correction within a
stratum; a Bonferroni correction is applied across strata. The certified policy that misclassifies the fewest labelled
documents is selected, with ties going to the most lenient.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from brinelab.cluster import Workspace, store
from brinelab.llm.batches import GOLDEN_RATIO_64, WordBatch, sliced_udf
from brinelab.llm.frames import unused_column_prefix, with_derived_columns
from brinelab.operators.joins import GroupSummaryTable

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
CUTOFFS_SCHEMA = """stratum string, n_good bigint, n_bad bigint, certified boolean, cutoffs array<double>,
    good_rejected bigint, bad_rejected bigint, false_rejection_bound double"""


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose ``score``, a SQL expression over its metrics, exceeds a cutoff from ``candidates``."""

    name: str
    score: str
    candidates: tuple[float, ...]


QUALITY_RULES = (
    QualityRule(
        "symbols", "try_divide(n_symbols, n_words)", (0.05, 0.1, 0.2, 0.3, 0.6, 1.2)
    ),
    QualityRule(
        "duplicate_lines",
        "try_divide(n_dup_lines, n_words)",
        (0.005, 0.01, 0.02, 0.05, 0.1),
    ),
    QualityRule(
        "repeated_words", "try_divide(n_repeat_words, n_words)", (0.1, 0.2, 0.3, 0.4)
    ),
    QualityRule(
        "long_words", "try_divide(word_chars, n_words)", (7.0, 8.0, 10.0, 15.0, 25.0)
    ),
    QualityRule(
        "short_words", "try_divide(n_words, word_chars)", (0.25, 0.3, 0.4, 0.5)
    ),
)


def _find_duplicate_hash_pairs(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that chain together equal hashes within each text."""
    keys = hashes + text_indices.view(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    matches = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[matches], order[matches + 1]


def _compute_batch_metrics(texts: pa.Array) -> pa.StructArray:
    words = WordBatch(texts)

    def get_text_indices(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(words.text_starts, positions, "right") - 1

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    continuations = np.flatnonzero(words.octets >> 6 == 0b10)
    word_bytes = np.bincount(words.owner, words.ends - words.starts, len(texts)).astype(
        np.int64
    )
    word_chars = word_bytes - count_per_text(get_text_indices(continuations))
    symbols = np.flatnonzero(
        np.logical_or.reduce([words.octets == symbol for symbol in SYMBOLS])
    )

    ends = np.flatnonzero(words.octets == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    line_to_text = get_text_indices(starts[has_words])
    _, duplicates = _find_duplicate_hash_pairs(
        words.hash_ranges(starts[has_words], ends[has_words]), line_to_text
    )

    windows = np.flatnonzero(words.fits(REPEAT_WINDOW))
    duplicate_pairs = _find_duplicate_hash_pairs(
        words.window_hashes(REPEAT_WINDOW)[windows], words.owner[windows]
    )
    repeat_starts = windows[np.concatenate(duplicate_pairs)]
    is_repeated = words.covered(repeat_starts, repeat_starts + REPEAT_WINDOW)

    counts = [
        count_per_text(get_text_indices(symbols)),
        count_per_text(line_to_text[duplicates]),
        count_per_text(words.owner[is_repeated]),
    ]
    return pa.StructArray.from_arrays(
        [words.counts, word_chars, *counts], QUALITY_METRICS
    )


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``QUALITY_METRICS`` of each full text, and ``base_failed`` (under 50 words, or over half repeated).

    Words are split on ASCII whitespace. ``word_chars`` counts their code points; ``n_symbols`` the ``SYMBOLS``;
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line; ``n_repeat_words`` the words in three-word
    windows that occur more than once. All metrics are 0 for a null or empty text.
    """
    metrics_udf = sliced_udf(
        _compute_batch_metrics, ", ".join(f"{name} bigint" for name in QUALITY_METRICS)
    )
    metrics_df = with_derived_columns(
        docs,
        metrics_udf("text"),
        lambda metrics: {name: metrics[name] for name in QUALITY_METRICS},
    )
    return metrics_df.withColumn("base_failed", expr(BASE_FAILURE_CONDITION))


def binomial_log_cdf(k: int, n: int, p: float) -> np.ndarray:
    """Return the exact log probabilities of at most 0, 1, ..., ``k`` successes in ``n`` trials."""
    successes = np.arange(k)
    log_ratios = np.log((n - successes) / (successes + 1) * p / (1 - p))
    return np.logaddexp.accumulate(
        n * math.log1p(-p) + np.concatenate([[0], np.cumsum(log_ratios)])
    )


def binomial_upper_bound(k: int, n: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound for ``k`` successes in ``n`` trials at significance level ``alpha``."""
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if binomial_log_cdf(k, n, middle)[-1] > math.log(alpha)
            else (low, middle)
        )
    return high


def build_policy_sequence(rules: Sequence[QualityRule]) -> np.ndarray:
    """Return one row per policy, giving how many of each rule's candidate cutoffs a document may exceed.

    The first policy disables every rule. Each later one tightens a single rule by one candidate, with the rules
    interleaved so that they approach their strictest cutoffs at the same rate.
    """
    sizes = [len(rule.candidates) for rule in rules]
    steps = sorted(
        (step / size, rule_index)
        for rule_index, size in enumerate(sizes)
        for step in range(size)
    )
    tightened = np.eye(len(rules), dtype=int)[[rule_index for _, rule_index in steps]]
    return np.vstack([sizes, sizes - tightened.cumsum(axis=0)])


def choose_policy(
    grade_counts: pa.Table,
    rules: Sequence[QualityRule],
    max_false_rejection: float,
    alpha: float,
) -> pa.Table:
    """Test policies in sequence for one stratum at significance level ``alpha`` and select the best that passes.

    ``grade_counts`` counts labelled documents by ``grades``: how many of each rule's candidate cutoffs they exceed.
    """
    policies = build_policy_sequence(rules)
    grades = np.array(grade_counts["grades"].to_pylist())
    label_counts = np.stack(
        [grade_counts["n_good"].to_numpy(), grade_counts["n_bad"].to_numpy()]
    )
    (n_good, n_bad), (good_rejected, bad_rejected) = label_counts.sum(
        axis=1
    ).tolist(), label_counts @ (grades[:, None] > policies).any(axis=2)
    log_p_values = binomial_log_cdf(
        int(n_good * max_false_rejection), n_good, max_false_rejection
    )
    # Each policy rejects everything that earlier ones do, so once a test fails, all later tests fail too.
    n_certified = np.count_nonzero(
        good_rejected < np.count_nonzero(log_p_values <= math.log(alpha))
    )
    # The first policy rejects nothing, so it needs no certification.
    best = int(np.argmin((good_rejected - bad_rejected)[: max(n_certified, 1)]))
    cutoffs = [
        [*sorted(rule.candidates), None][max_grade]
        for rule, max_grade in zip(rules, policies[best])
    ]
    policy = {
        "stratum": grade_counts["stratum"][:1],
        "n_good": [n_good],
        "n_bad": [n_bad],
        "certified": [bool(n_certified)],
        "cutoffs": pa.array([cutoffs], pa.list_(pa.float64())),
        "good_rejected": [good_rejected[best]],
        "bad_rejected": [bad_rejected[best]],
        "false_rejection_bound": [
            binomial_upper_bound(good_rejected[best], n_good, alpha) if best else 0.0
        ],
    }
    return pa.table(policy)


def _stratum_key(strata: Sequence[str]) -> Column:
    return to_json(
        array(*(col(name).cast("string") for name in strata)).cast("array<string>")
    )


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[QualityRule] = QUALITY_RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Choose ``cutoffs`` for each stratum: one per rule, or null where the rule is disabled.

    With probability ``confidence``, all strata simultaneously reject at most ``max_false_rejection`` of their good
    documents that pass the base rules. This assumes ``labels`` (``doc_id``, ``quality`` 1 or 0) is a random holdout
    that was not used to design ``rules``. All labels are used. A stratum with too few good documents to certify any
    policy has ``certified`` set to false and all rules disabled.

    Null is treated as its own stratum. Null labels and null ids are ignored. Duplicate documents and labels count
    once, and a document with conflicting labels counts as good.
    """

    def count_exceeded_cutoffs(rule: QualityRule) -> Column:
        return F.size(
            F.filter(
                lit(list(rule.candidates)), lambda cutoff: expr(rule.score) > cutoff
            )
        )

    passing = add_quality_metrics(docs).filter("NOT base_failed")
    graded = passing.select(
        "doc_id",
        _stratum_key(strata).alias("stratum"),
        array(*map(count_exceeded_cutoffs, rules)).alias("grades"),
    )
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.max("quality") > 0).alias("good"))
    )
    labelled = graded.join(doc_labels, "doc_id").distinct()
    count_exprs = count_if("good").alias("n_good"), count_if(~col("good")).alias(
        "n_bad"
    )
    with Workspace(docs.sparkSession) as workspace:
        grade_counts = workspace.store(
            labelled.groupBy("stratum", "grades").agg(*count_exprs)
        )
        alpha = (1 - confidence) / max(
            grade_counts.select("stratum").distinct().count(), 1
        )
        # Group size is bounded: a stratum has at most one row per grade combination, regardless of document count.
        apply_per_stratum = grade_counts.groupBy("stratum").applyInArrow
        return store(
            apply_per_stratum(
                lambda group: choose_policy(group, rules, max_false_rejection, alpha),
                CUTOFFS_SCHEMA,
            )
        )


def apply_quality_rules(
    docs: DataFrame,
    cutoffs: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Add the ``add_quality_metrics`` columns, ``failed_rules`` (rule names), ``kept`` and ``guarantee``.

    ``cutoffs`` must come from ``calibrate_cutoffs`` with the same strata and rules. ``guarantee`` is "stratum" if the
    document's stratum is certified. Otherwise it is "none" and only the base rules apply: a cutoff is never used
    outside the stratum it was certified for. Null and empty texts fail the base rules. Each row is evaluated
    independently, regardless of its id.
    """
    stratum_col = unused_column_prefix(docs, "_stratum")
    cutoffs_col = unused_column_prefix(docs, "_cutoffs")
    lookup = GroupSummaryTable(
        cutoffs.filter("certified")
        .select("stratum", "cutoffs")
        .toDF(stratum_col, cutoffs_col),
        [stratum_col],
    )
    metrics_df = add_quality_metrics(
        lookup.join_to(docs.withColumn(stratum_col, _stratum_key(strata)), "left")
    )
    row_cutoffs = col(cutoffs_col)
    failed = array_compact(
        array(
            *(when(expr(r.score) > row_cutoffs[i], r.name) for i, r in enumerate(rules))
        )
    )
    result_columns = {
        "failed_rules": failed,
        "kept": ~col("base_failed") & (F.size(failed) == 0),
        "guarantee": when(col(cutoffs_col).isNotNull(), "stratum").otherwise("none"),
    }
    return metrics_df.withColumns(result_columns).drop(stratum_col, cutoffs_col)


def drop_low_quality(
    docs: DataFrame,
    cutoffs: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, unchanged."""
    row_col = unused_column_prefix(docs, "_row")
    packed = docs.select("text", *strata, struct("*").alias(row_col))
    return (
        apply_quality_rules(packed, cutoffs, strata, rules)
        .filter("kept")
        .select(f"{row_col}.*")
    )
