"""URL filtering with allow/block rules, falling back to gradient-boosted trees on lexical features."""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    length,
    lit,
    log1p,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
)

from brinelab.cluster import Workspace, store
from brinelab.llm.frames import unused_column_prefix
from brinelab.llm.spans import ascii_lower, evaluate_once
from brinelab.operators.joins import GroupSummaryTable

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
N_FOLDS = 5
# Pseudo-count used to smooth each suffix's block rate towards the global block rate.
PRIOR_URLS = 20


def _extract_url_part(group_index: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), URL_PARTS_PATTERN, group_index)


def url_host() -> Column:
    """Extract the ASCII-lowercased host of ``url``, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(_extract_url_part(1))


def url_path() -> Column:
    """Extract the path of ``url``, up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return _extract_url_part(2)


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _match_ratio(text: Column, pattern: str) -> Column:
    return _count_matches(text, pattern) / greatest(length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of ``text``, in bits."""
    characters = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    probs = transform(
        characters,
        lambda character: 1 - length(replace(text, character)) / length(text),
    )
    return aggregate(probs, lit(0.0), lambda acc, prob: acc - prob * log2(prob))


def lexical_features() -> dict[str, Column]:
    """Return the lexical feature expressions for ``url``, keyed by feature name."""
    url = coalesce("url", lit(""))
    host = url_host()
    path = url_path()
    query = _extract_url_part(3)
    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": _count_matches(host, "[^.]+"),
        "path_depth": _count_matches(path, "[^/]+"),
        "url_digit_ratio": _match_ratio(url, "[0-9]"),
        "host_digit_ratio": _match_ratio(host, "[0-9]"),
        "host_vowel_ratio": _match_ratio(host, "[aeiou]"),
        "host_hyphens": _count_matches(host, "-"),
        "url_entropy": evaluate_once(url, _entropy),
        "host_entropy": evaluate_once(host, _entropy),
        "n_parameters": _count_matches(query, "[^&;]+"),
        "n_escapes": _count_matches(url, "%[0-9A-Fa-f]{2}"),
    }


def _suffixes() -> list[Column]:
    """Return the host's last label, its last two labels and the file extension, each prefixed with its type."""
    host = url_host()
    extension = regexp_extract(url_path(), r"\.\w+$", 0)
    suffixes = substring_index(host, ".", -1), substring_index(host, ".", -2), extension
    return [
        concat(lit(f"{suffix_type}:"), suffix)
        for suffix_type, suffix in enumerate(suffixes)
    ]


def _host_fold() -> Column:
    return pmod(F.hash(url_host()), lit(N_FOLDS))


def _suffix_statistics(df: DataFrame, prior: float) -> DataFrame:
    """Compute the out-of-fold block rate and log count for each ``suffix`` and host ``fold``.

    This prevents target leakage: a URL's features never include its own host's labels, in training or at inference.
    """
    urls = df.select(
        explode(array(*_suffixes())).alias("suffix"),
        _host_fold().alias("own_fold"),
        "blocked",
    )
    counts = urls.groupBy("suffix", "own_fold").agg(
        count("*").alias("n"), count_if("blocked").alias("n_blocked")
    )
    out_of_fold = counts.withColumn("fold", explode(lit(list(range(N_FOLDS))))).filter(
        "fold != own_fold"
    )
    rate = (F.sum("n_blocked") + PRIOR_URLS * prior) / (F.sum("n") + PRIOR_URLS)
    return out_of_fold.groupBy("suffix", "fold").agg(
        array(rate, log1p(F.sum("n"))).alias("figures")
    )


def _with_features(
    df: DataFrame, statistics: DataFrame, prior: float, output_col: str
) -> DataFrame:
    """Add the feature vector for ``url`` as ``output_col``. No other column may start with that name."""
    join_keys = [f"{output_col}_suffix", f"{output_col}_fold"]
    lookup = GroupSummaryTable(
        statistics.toDF(*join_keys, f"{output_col}_figures"), join_keys
    )
    df = df.withColumn(
        output_col, array(*lexical_features().values()).cast("array<double>")
    )
    for suffix in _suffixes():
        joined = lookup.join_to(
            df.withColumns(dict(zip(join_keys, (suffix, _host_fold())))), "left"
        )
        suffix_features = coalesce(f"{output_col}_figures", lit([prior, 0.0]))
        df = joined.withColumn(output_col, concat(output_col, suffix_features)).drop(
            *lookup.df.columns
        )
    return df.withColumn(output_col, array_to_vector(col(output_col)))


@dataclass
class UrlClassifier:
    """Gradient-boosted ``trees`` and their suffix ``statistics``. Predicts ``prior`` if ``trees`` is None."""

    trees: GBTClassificationModel | None
    statistics: DataFrame
    prior: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``block_probability``. A null ``url`` is scored as an empty string."""
        if self.trees is None:
            return df.withColumn("block_probability", lit(self.prior))
        features_col = unused_column_prefix(df, "_features")
        prob_col = unused_column_prefix(df, "_chances")
        model = (
            self.trees.copy().setFeaturesCol(features_col).setProbabilityCol(prob_col)
        )
        model.setRawPredictionCol("").setPredictionCol("")
        scored = model.transform(
            _with_features(df, self.statistics, self.prior, features_col)
        )
        return scored.withColumn(
            "block_probability", vector_to_array(col(prob_col))[1]
        ).drop(features_col, prob_col)


def train_url_classifier(
    labelled_df: DataFrame,
    max_training_urls: int = 100_000,
    trees: int = 20,
    depth: int = 4,
    seed: int = 42,
) -> UrlClassifier:
    """Fit the classifier on a DataFrame with ``url`` and boolean ``blocked`` columns.

    Suffix statistics use all labelled URLs, while the trees are fitted on a hash-based sample of at most
    ``max_training_urls``. Rows with a null in either column are dropped. URLs are deduplicated and count as blocked if
    any duplicate is blocked. No trees are fitted unless both classes are present, and with no labels nothing is
    blocked.
    """
    with Workspace(labelled_df.sparkSession) as workspace:
        valid_df = labelled_df.select("url", "blocked").dropna()
        urls = workspace.store(
            valid_df.groupBy("url").agg(F.max("blocked").alias("blocked"))
        )
        prior = urls.agg(avg(col("blocked").cast("int"))).first()[0] or 0.0
        statistics = store(_suffix_statistics(urls, prior))
        if prior in (0, 1):
            return UrlClassifier(None, statistics, prior)
        sample = urls.orderBy(xxhash64("url", lit(seed)), "url").limit(
            max_training_urls
        )
        train_df = _with_features(sample, statistics, prior, "features").withColumn(
            "label", expr("double(blocked)")
        )
        # Use a single sorted partition so the model doesn't depend on input partitioning or row order.
        sorted_df = workspace.store(train_df).coalesce(1).sortWithinPartitions("url")
        return UrlClassifier(
            GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed).fit(sorted_df),
            statistics,
            prior,
        )


def evaluate_on_holdout(
    df: DataFrame, threshold: float = 0.5, **train_kwargs
) -> DataFrame:
    """Evaluate ``train_url_classifier`` on unseen hosts, returning ``n_urls``, accuracy, precision and recall.

    A fifth of the hosts are held out by hash and scored by a classifier trained on the rest. Rows with a null URL or
    label are dropped, and a metric is null if its denominator is zero.
    """
    valid_df = df.select("url", "blocked").dropna()
    is_holdout = pmod(xxhash64(url_host()), lit(5)) == 0
    scored = train_url_classifier(valid_df.filter(~is_holdout), **train_kwargs).score(
        valid_df.filter(is_holdout)
    )
    return scored.withColumn(
        "flagged", col("block_probability") >= threshold
    ).selectExpr(
        "count(*) AS n_urls",
        "try_divide(count_if(flagged = blocked), count(*)) AS accuracy",
        "try_divide(count_if(flagged AND blocked), count_if(flagged)) AS precision",
        "try_divide(count_if(flagged AND blocked), count_if(blocked)) AS recall",
    )


def _with_matching_rule(df: DataFrame, rules: DataFrame, name: str) -> DataFrame:
    """Add the longest matching rule as struct column ``name``, with fields ``rule`` and ``verdict``."""
    valid_rules = rules.select(
        ascii_lower("host").alias("domain"), expr("nvl(path, '') AS path"), "verdict"
    ).dropna()
    rule_expr = "struct(length(domain || path) AS length, verdict, domain || path AS rule, path)"
    by_domain = valid_rules.groupBy("domain").agg(
        collect_set(expr(rule_expr)).alias("rules")
    )
    # Hosts can be very long, so only look up suffixes with the same label count as some rule's host.
    depths = valid_rules.agg(collect_set(size(split("domain", r"\.")))).first()[0]
    suffixes = array_distinct(
        array(*(substring_index("host", ".", -depth) for depth in depths or [1]))
    )
    domains = df.select("host").distinct().withColumn("domain", explode(suffixes))
    by_host = (
        GroupSummaryTable(by_domain, ["domain"])
        .join_to(domains)
        .groupBy(col("host").alias(f"{name}_host"))
    )
    lookup = GroupSummaryTable(
        by_host.agg(flatten(collect_list("rules")).alias(name)), [f"{name}_host"]
    )
    joined = lookup.join_to(df.withColumn(f"{name}_host", col("host")), "left").drop(
        f"{name}_host"
    )
    return joined.withColumn(
        name,
        array_max(F.filter(name, lambda rule: col("path").startswith(rule["path"]))),
    )


def classify_urls(
    df: DataFrame, rules: DataFrame, classifier: UrlClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``block_probability``, the matched ``rule`` (or null) and ``verdict`` for each ``url``.

    ``rules`` has columns ``host``, ``path`` and ``verdict`` ("allow" or "block"). A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match takes precedence, with ties going to
    "block". Unmatched URLs are blocked if their score is at least ``threshold``.

    A null rule path is treated as empty, and rules with a null host or verdict are ignored. A null URL, or one without
    ``://``, has an empty host and path. URLs are never truncated, and each row is classified independently.
    """
    rule_col = unused_column_prefix(df, "_rule")
    with_rules_df = _with_matching_rule(
        df.withColumns({"host": url_host(), "path": url_path()}), rules, rule_col
    )
    model_verdict = when(col("block_probability") >= threshold, "block").otherwise(
        "allow"
    )
    decision_cols = {
        "rule": col(rule_col)["rule"],
        "verdict": coalesce(col(rule_col)["verdict"], model_verdict),
    }
    return classifier.score(with_rules_df).withColumns(decision_cols).drop(rule_col)
