"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, regardless of how many copies there are.
2. Generate candidate pairs with an LSH forest and verify each document's best candidates on the
   full sets. This connects most of each cluster with only two comparisons per document.
3. Verify the remaining candidates only if they would merge two components. Where an LSH bucket was
   too crowded to compare all of its members, an exact search finds the missing pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandreel.functions.measures import named_exprs
from brandreel.llm.columns import temp_column_name
from brandreel.llm.lsh_forest import (
    find_candidate_pairs,
    estimate_jaccard,
    compute_num_trees,
)
from brandreel.llm.set_overlap import (
    verify_candidate_pairs,
    find_cross_component_links,
    filter_by_doc_ids,
    store_with_count,
)
from brandreel.llm.shingles import LABEL_DIGITS, shingle_set, minhash_signature
from brandreel.operators.graphs import connected_components
from brandreel.operators.skew import lookup_join
from brandreel.runtime import store_as_table, create_scratch_dir


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: two texts match if their Jaccard similarity reaches `percent`.

    Similarity is computed on shingles of `shingle_words` words. The forest uses enough trees to
    miss a pair exactly at the threshold with probability at most `miss_chance`; more similar pairs
    are missed even less often. `leaf_size` affects the cost, but not that probability.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_chance: float = 1e-4
    leaf_size: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (50 <= self.percent <= 100 and 0 < self.miss_chance < 1):
            raise ValueError(
                "percent must lie from 50 to 100, and miss_chance between 0 and 1."
            )
        if self.shingle_words < 1 or self.leaf_size < 2:
            raise ValueError(
                "A shingle needs a word, and a leaf room for two documents."
            )

    @property
    def trees(self) -> int:
        return compute_num_trees(self.percent / 100, self.miss_chance)

    @property
    def least_agreement(self) -> float:
        """Minimum signature agreement: five standard deviations below the similarity threshold."""
        threshold = self.percent / 100
        return threshold - 5 * math.sqrt(
            threshold * (1 - threshold) / (self.trees * LABEL_DIGITS)
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and `kept` (true once per component) per document.

    component_id is the smallest id reachable through verified matches. Words are split on ASCII
    whitespace and compared case-insensitively for A-Z. A text shorter than one shingle yields a
    single shingle of all its words. A null or blank text has no shingles and matches nothing.

    Rows with the same id are deduplicated to the longest text, with ties going to the
    lexicographically greatest. Rows with a null id are never matched; each is kept, with a null
    component. Other columns are dropped.
    """
    return _cluster_documents(
        _deduplicate_by_id(docs.select("doc_id", "text")), similarity
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `group_near_duplicates` keeps, unchanged, one per cluster."""
    unique_docs = _deduplicate_by_id(docs)
    duplicate_ids, n_duplicates = store_with_count(
        _cluster_documents(unique_docs, similarity).where("NOT kept").select("doc_id")
    )
    return filter_by_doc_ids(
        unique_docs, duplicate_ids, "left_anti", count=n_duplicates
    ).to(docs.schema)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    has_id = F.col("doc_id").isNotNull()
    if docs.where(has_id).groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    # Spark applies the window group limit before the shuffle, so a skewed id stays cheap.
    longest_first = Window.partitionBy("doc_id").orderBy(
        F.length("text").desc(), F.desc("text")
    )
    rank_col = temp_column_name()
    ranked = docs.where(has_id).withColumn(rank_col, F.row_number().over(longest_first))
    return ranked.where(F.col(rank_col) == 1).drop(rank_col).union(docs.where(~has_id))


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signature = minhash_signature(
        similarity.shingle_words, similarity.trees, similarity.seed
    )
    signatures = store_as_table(
        docs.select("doc_id", signature.alias("it")).select("doc_id", "it.*")
    )
    by_digest = signatures.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy(
        "digest"
    )
    representatives = by_digest.agg(
        *named_exprs(doc_id="min(doc_id)", labels="first(labels)", copies="count(*)")
    )
    with create_scratch_dir(docs.sparkSession) as folder:
        distinct_sets = store_as_table(representatives, folder)
        components = _find_connected_components(
            distinct_sets, docs, similarity, folder
        ).toDF("doc_id", "component")
        digest_components, n_digests = store_with_count(
            distinct_sets.join(components, "doc_id", "left")
            .where("copies > 1 OR component < doc_id")
            .selectExpr("digest", "coalesce(component, doc_id) AS component")
        )
    clustered = lookup_join(
        signatures, digest_components, ["digest"], "left", lookup_rows=n_digests
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(component < doc_id, component, doc_id) AS component_id",
    )
    return clustered.withColumn("kept", F.expr("doc_id <=> component_id"))


def _find_connected_components(
    distinct_sets: DataFrame, docs: DataFrame, similarity: SimilarityConfig, folder: str
) -> DataFrame:
    """Return `node` and `component` for each document in `distinct_sets` with a verified match."""
    materialize = partial(store_as_table, folder=folder)
    lsh_pairs = materialize(find_candidate_pairs(distinct_sets, similarity.leaf_size))
    crowded_ids = lsh_pairs.where("a = b").selectExpr("a AS doc_id")
    candidates = materialize(
        _filter_by_signature_agreement(
            lsh_pairs.where("a < b"), distinct_sets, similarity
        )
    )
    # Most documents have no candidates, so recompute shingles as needed rather than store them all.
    candidate_ids = candidates.selectExpr("explode(array(a, b))").union(crowded_ids)
    candidate_docs = filter_by_doc_ids(docs, candidate_ids, folder=folder)
    shingle_sets = materialize(
        candidate_docs.select(
            "doc_id", shingle_set(similarity.shingle_words).alias("shingles")
        )
    )
    components = connected_components(
        verify_candidate_pairs(
            _select_best_candidates(candidates),
            shingle_sets,
            similarity.percent,
            folder,
        )
    )

    component_lookup, lookup_rows = store_with_count(
        _build_component_lookup(components, crowded_ids), folder
    )
    crowded_lookup = component_lookup.where("is_crowded").drop("is_crowded")
    crowded_sets = lookup_join(
        shingle_sets, crowded_lookup, ["doc_id"], lookup_rows=lookup_rows, hot=[]
    )
    crowded_edges = find_cross_component_links(
        materialize(crowded_sets), similarity.percent, folder
    )
    unresolved_pairs = _filter_unresolved_pairs(
        candidates, component_lookup, lookup_rows
    )
    new_edges, n_new_edges = store_with_count(
        verify_candidate_pairs(
            unresolved_pairs, shingle_sets, similarity.percent, folder
        ).union(crowded_edges),
        folder,
    )
    return (
        connected_components(new_edges.union(components)) if n_new_edges else components
    )


def _filter_by_signature_agreement(
    pairs: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add the full-signature `agreement` to `pairs` and drop those below `least_agreement`."""
    for side in ("a", "b"):
        pairs = pairs.join(
            signatures.selectExpr(f"doc_id AS {side}", f"labels AS labels_{side}"), side
        )
    scored = pairs.select(
        "a", "b", estimate_jaccard("labels_a", "labels_b").alias("agreement")
    )
    return scored.where(F.col("agreement") >= similarity.least_agreement)


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select each document's best candidate with a smaller id and its best with a larger id."""
    endpoints = candidates.selectExpr("*", "posexplode(array(a, b)) AS (side, doc_id)")
    best = endpoints.groupBy("doc_id", "side").agg(
        *named_exprs(other="max_by(if(side = 0, b, a), agreement)")
    )
    return best.selectExpr(
        "least(doc_id, other) AS a", "greatest(doc_id, other) AS b"
    ).distinct()


def _build_component_lookup(components: DataFrame, crowded_ids: DataFrame) -> DataFrame:
    """Return doc_id, component and `is_crowded` for each matched or crowded document."""
    matched = components.selectExpr(
        "node AS doc_id", "component", "false AS is_crowded"
    )
    combined = matched.union(
        crowded_ids.selectExpr("doc_id", "doc_id AS component", "true")
    )
    agg_exprs = named_exprs(component="min(component)", is_crowded="any(is_crowded)")
    return combined.groupBy("doc_id").agg(*agg_exprs)


def _filter_unresolved_pairs(
    pairs: DataFrame, component_lookup: DataFrame, lookup_rows: int
) -> DataFrame:
    """Keep the `pairs` that span two components, unless both documents are crowded."""
    for side in ("a", "b"):
        side_lookup = component_lookup.toDF(
            side, f"component_{side}", f"crowded_{side}"
        )
        # The join key is not skewed, since a document has only a few neighbors per tree.
        pairs = lookup_join(
            pairs, side_lookup, [side], "left", lookup_rows=lookup_rows, hot=[]
        )
    cross_component = pairs.where(
        "coalesce(component_a, a) != coalesce(component_b, b)"
    )
    return cross_component.where("(crowded_a AND crowded_b) IS NOT TRUE").select(
        "a", "b"
    )
