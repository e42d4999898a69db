"""Hard negative mining for contrastive training: find rows with other labels scoring just below an anchor's positives.

Scores are integer inner products of quantised embeddings, so they are exact and independent of summation order.
Both positives and negatives come from an exact search over all rows using an ``AngleIndex``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from brinelab.cluster import Workspace, store
from brinelab.llm.angles import AngleIndex, SearchPlan

# Below this norm, vector components fit in 32 bits and inner products fit in 64 bits.
MAX_NORM = 2.0**31 - 2.0**16


def quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return one row per valid ``vec_id`` with its ``label``, quantised integer ``vector`` and ``is_anchor`` flag."""
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # The norm filter also drops null and NaN components: a null makes the sum null, and Spark orders NaN highest.
    norm = sqrt(aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x))
    valid_rows = embeddings.filter(
        col("vec_id").isNotNull() & col("label").isNotNull() & (norm < MAX_NORM)
    )
    vector = transform(scaled, lambda x: floor(x).cast("int"))
    row = struct("label", vector.alias("vector"), is_anchor.alias("is_anchor"))
    deduplicated = valid_rows.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(row).alias("row")
    )
    return deduplicated.select("vec_id", "row.*")


def _find_positives(index: AngleIndex, anchors: DataFrame, k: int) -> DataFrame:
    """Return each anchor's ``vec_id`` with an array of its top ``k`` ``positives``, sorted by rank."""
    full_score_range = lit([[-(2**63), 2**63 - 1]])
    matches = index.search(
        anchors.withColumn("windows", full_score_range), same_label=True, k=k
    )
    sorted_positives = sort_array(collect_list(struct("rank", "vec_id", "score")))
    return matches.groupBy(col("query_id").alias("vec_id")).agg(
        sorted_positives.alias("positives")
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    min_percent: int = 80,
    scale: int = 256,
    plan: SearchPlan = SearchPlan(),
) -> DataFrame:
    """Mine training triplets from ``vec_id``, ``label`` and ``embedding`` for the rows selected by ``is_anchor``.

    Each component x is quantised to floor(``scale`` * x), and a row's score is its inner product with the anchor. Rows
    are ranked by descending score, then ascending id. An anchor's positives are the top ``n_positives`` other rows with
    the same label. Each positive is paired with the top ``n_negatives`` rows that have a different label and score
    between ``min_percent`` and 100 percent of its score, inclusive. A positive scoring below zero gets no negatives.
    The output columns are ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    A row is dropped if its id, label, embedding or any component is null or not finite, or if its scaled norm reaches
    about 2**31, where scores could overflow 64 bits. Shorter and empty vectors are treated as zero-padded. Rows are
    deduplicated by id, keeping the smallest by label and vector. Other columns are ignored, and the result is empty
    if there are no anchors.
    """
    if min(n_positives, n_negatives) < 1:
        raise ValueError("positives and negatives must be at least 1")

    def get_score_range(positive: Column) -> Column:
        min_score = ceil(positive["score"].cast("decimal(19, 0)") * min_percent / 100)
        return array(min_score.cast("bigint"), positive["score"])

    with Workspace(embeddings.sparkSession) as workspace:
        index = AngleIndex(
            workspace.store(quantize_embeddings(embeddings, is_anchor, scale)),
            workspace,
            plan,
        )
        anchors = index.rows.filter("is_anchor")
        positives = workspace.store(_find_positives(index, anchors, n_positives)).hint(
            "merge"
        )
        queries = anchors.join(
            positives.select(
                "vec_id", transform("positives", get_score_range).alias("windows")
            ),
            "vec_id",
        )
        negatives = index.search(queries, same_label=False, k=n_negatives)
        triplets = negatives.join(
            positives.withColumnRenamed("vec_id", "query_id"), "query_id"
        ).selectExpr(
            "query_id AS anchor_id",
            "positives[window].vec_id AS positive_id",
            "rank",
            "vec_id AS negative_id",
            "positives[window].score AS positive_score",
            "score AS negative_score",
        )
        return store(triplets)
