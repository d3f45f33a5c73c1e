"""Split oversized buckets with a prefix filter (Chaudhuri, Ganti and Kaushik, 2006).

Texts that share only boilerplate, such as a footer, collide in the same MinHash buckets, where
pairwise comparison takes quadratic time. Under any global n-gram ordering, sufficiently similar
texts must share an n-gram in their prefixes. Ordering rarest first makes each prefix specific to
its text, so candidates are mostly near-duplicates and no matching pair is missed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.minhash import build_inverted_index
from starsift.llm.tiles import SimilarityConfig, group_by_cell, assign_cells
from starsift.operators.joins import join_lookup
from starsift.scratch import materialize


def assign_rare_ngram_buckets(
    candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``bucket`` so that any two matching ``candidates`` share a bucket.

    N-gram counts are pre-aggregated per cell of each ``group``, so common n-grams produce few rows.
    The bucket id is the smallest node containing the n-gram, which collapses the many n-grams
    shared by the same near-duplicates into one bucket.
    """

    def count_ngrams(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("node")
        hashes, text_ids, is_first_posting = build_inverted_index(config.sets_of(cell))
        starts = np.flatnonzero(is_first_posting)
        return pa.table(
            {
                "cell": pa.repeat(cell["cell"][0], len(starts)),
                "gram": hashes[starts].view(np.int64),
                "holders": np.diff(starts, append=len(hashes)),
                "bucket": cell["node"].take(text_ids[starts]),
            }
        )

    def assign_prefix_buckets(cell: pa.Table, shared_ngrams: pa.Table) -> pa.Table:
        hashes, all_text_ids, _ = build_inverted_index(config.sets_of(cell))
        postings = pa.table({"gram": hashes.view(np.int64), "owner": all_text_ids})
        postings = postings.join(
            shared_ngrams, "gram", join_type="inner", use_threads=False
        ).sort_by(
            [
                ("owner", "ascending"),
                ("holders", "descending"),
                ("bucket", "descending"),
            ]
        )
        text_ids = postings["owner"].to_numpy()
        # A match needs min_overlap shared n-grams, so the rarest of them has rank >= min_overlap.
        min_overlap = np.ceil(config.threshold * np.bincount(all_text_ids) - 1e-9)
        rank = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids) + 1
        assignments = pa.table(
            {"node": cell["node"].take(text_ids), "bucket": postings["bucket"]}
        )
        prefix_assignments = assignments.filter(rank >= min_overlap[text_ids])
        return prefix_assignments.group_by(
            ["node", "bucket"], use_threads=False
        ).aggregate([])

    cells = group_by_cell(
        assign_cells(candidates, config).select("cell", "node", "text"), "cell"
    )
    cell_counts = materialize(
        cells.applyInArrow(
            count_ngrams, "cell long, gram long, holders long, bucket long"
        )
    )
    global_counts = cell_counts.groupBy("gram").agg(
        F.sum("holders").alias("holders"), F.min("bucket").alias("bucket")
    )
    shared_ngrams = materialize(global_counts.where("holders > 1"))
    ngrams_by_cell = group_by_cell(
        join_lookup(cell_counts.select("cell", "gram"), shared_ngrams, "gram"), "cell"
    )
    return cells.cogroup(ngrams_by_cell).applyInArrow(
        assign_prefix_buckets, "node long, bucket long"
    )
