"""Near-duplicate document detection using MinHash, LSH banding and exact verification."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dishledger.llm.jaccard import Jaccard
from dishledger.llm.similar_groups import Candidates
from dishledger.llm.sketches import LshBanding


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    sketch_size: int = 320,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` and whether it is `kept`.

    Text is split on ASCII whitespace, with A to Z lowercased. Two documents match if the Jaccard
    similarity of their shingle sets is at least `threshold`. `component_id` is the smallest ID in
    the connected component, and that document is the one kept. Matches are verified on the full
    sets, so there are no false positives. A pair exactly at the threshold is missed with
    probability `miss_rate`, and more similar pairs far less often; the LSH bands are tuned for
    that rate within `sketch_size` hash values.

    A text with fewer than `shingle_words` words is one shingle. A null or blank text has no
    shingles, matches nothing and is kept. Texts are never truncated. Rows with a null ID are
    dropped, and duplicate rows get identical results.
    """
    texts = docs.selectExpr("cast(doc_id as long) as id", "text").filter(
        "id is not null"
    )
    banding = LshBanding.tuned(threshold, miss_rate, sketch_size)
    components = Candidates.among(
        texts, Jaccard(threshold, shingle_words), banding
    ).groups(texts)
    return components.selectExpr(
        "id as doc_id",
        "n_shingles",
        "component as component_id",
        "id = component as kept",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate `docs` to one row per `find_near_duplicates` component, keeping all columns."""
    kept_ids = (
        find_near_duplicates(docs, **options)
        .filter("kept")
        .select("doc_id")
        .hint("shuffle_hash")
    )
    return docs.join(
        kept_ids, docs["doc_id"] == kept_ids["doc_id"], "left_semi"
    ).dropDuplicates(["doc_id"])
