"""Test the Jaccard join and connected components against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from starsift.llm import tiles
from starsift.llm.components import find_connected_components
from starsift.llm.jaccard import jaccard_join, deduplicate_by_class
from starsift.llm.minhash import Banding, compute_shingles
from tests.llm.corpora import (
    LONG_TEXT,
    make_document,
    documents_frame,
    documents_from_texts,
    make_prose,
)
from tests.support import collect_sorted


def ngram_set(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def find_component_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(texts: dict[int, str], threshold: float = 0.8) -> list[tuple]:
    ngrams = {doc_id: ngram_set(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(ngrams, 2)
        if (overlap := len(ngrams[a] & ngrams[b]))
        and overlap / len(ngrams[a] | ngrams[b]) >= threshold
    ]
    roots = find_component_roots(ngrams, edges)
    degrees = dict.fromkeys(ngrams, 0)
    for edge in edges:
        for node in edge:
            degrees[node] += 1
    return [(doc_id, roots[doc_id], degrees[doc_id]) for doc_id in sorted(ngrams)]


def edited(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """A loose cluster (a third of the texts), a chain, exact duplicates, and partial overlaps."""
    rng = random.Random(5)
    chain_words = make_prose(3, 600).split()
    corpus = [edited(make_prose(1, 150), rng.randint(0, 3), rng) for _ in range(130)]
    corpus += [" ".join(chain_words[i : i + 100]) for i in range(0, 400, 8)]
    corpus += [make_prose(2)] * 30 + [
        make_prose(2).upper(),
        make_prose(2).replace(" ", "\n "),
    ]
    corpus += [
        f"{make_prose(4, 60)} {make_prose(seed, 25)}" for seed in range(100, 180)
    ]
    corpus += [edited(make_prose(seed // 2), 1, rng) for seed in range(400, 490)]
    corpus += ["two words", "Two  words", "words two", ""]
    return rng.sample(corpus, len(corpus))


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record how many texts each join sends to tiled pairwise verification."""

    def verify_spy(candidates, comparison):
        counts.append(candidates.count())
        return original_verify(candidates, comparison)

    counts, original_verify = [], tiles._verify
    monkeypatch.setattr(tiles, "_verify", verify_spy)
    return counts


@pytest.mark.parametrize(
    ("threshold", "cell_grams", "crowd"),
    [(0.8, 1 << 18, 256), (0.8, 6000, 8), (0.55, 20_000, 1)],
)
def test_classes_and_link_counts_match_brute_force(
    spark, texts, threshold, cell_grams, crowd
):
    documents = documents_from_texts(spark, texts).repartition(3)
    classes = jaccard_join(documents, threshold, cell_grams=cell_grams, crowd=crowd)
    expected = brute_force(dict(enumerate(texts)), threshold)
    assert collect_sorted(classes, "doc_id", "class_id", "n_links") == expected


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, compared):
    rng = random.Random(1)
    near_duplicates = documents_from_texts(
        spark, [edited(make_prose(1, 150), 1, rng) for _ in range(6000)]
    )
    assert (
        collect_sorted(jaccard_join(near_duplicates), "class_id", "n_links")
        == [(0, 5999)] * 6000
    )
    assert compared == [0]


def test_texts_sharing_only_boilerplate_are_not_compared(spark, compared):
    texts = [
        f"{make_prose(1, 120)} page{seed} {make_prose(seed, 40)}"
        for seed in range(10, 6010)
    ]
    classes = jaccard_join(documents_from_texts(spark, [*texts, f"{texts[77]} More."]))
    assert collect_sorted(classes.where("n_links > 0"), "doc_id", "class_id") == [
        (77, 77),
        (6000, 77),
    ]
    assert compared == [2]


@pytest.mark.parametrize("crowd", [256, 1])
def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark, crowd):
    words = make_prose(6, 55).split()
    other_ending = LONG_TEXT[: len(LONG_TEXT) * 3 // 4] + make_prose(7, 40_000)
    texts = [" ".join(words[:n]) for n in (54, 44, 35)] + [LONG_TEXT, other_ending]
    classes = jaccard_join(
        documents_from_texts(spark, [*texts, LONG_TEXT + " more"]), crowd=crowd
    )
    actual = [
        row[1:] for row in collect_sorted(classes, "doc_id", "class_id", "n_links")
    ]
    assert actual == [(0, 1), (0, 1), (2, 0), (3, 1), (4, 0), (3, 1)]


def test_edge_case_rows_are_clustered_and_deduplicated(odd_documents):
    classes = jaccard_join(odd_documents)
    singletons = [(doc_id, doc_id, 0, 1) for doc_id in (-8, 3, 4, 5, 6, 7, 2**63 - 1)]
    assert collect_sorted(classes) == sorted([(1, 1, 1, 2), (2, 1, 1, 1), *singletons])
    deduplicated = deduplicate_by_class(odd_documents, classes)
    assert deduplicated.columns == odd_documents.columns
    retained_ids = [doc_id for (doc_id,) in collect_sorted(deduplicated, "doc_id")]
    assert retained_ids == [None, None, -8, 1, 3, 4, 5, 6, 7, 2**63 - 1]


def test_duplicate_doc_id_keeps_the_compared_text(spark):
    rows = [
        make_document(5, make_prose(1)),
        make_document(5, make_prose(2)),
        make_document(6, make_prose(1)),
    ]
    documents = documents_frame(spark, [*rows, make_document(7, make_prose(2))])
    deduplicated = deduplicate_by_class(documents, jaccard_join(documents))
    assert collect_sorted(deduplicated, "text") == sorted(
        [(make_prose(1),), (make_prose(2),)]
    )


def test_empty_input_returns_no_classes(no_documents):
    classes = jaccard_join(no_documents)
    assert (
        collect_sorted(classes)
        == collect_sorted(deduplicate_by_class(no_documents, classes))
        == []
    )


@pytest.mark.parametrize("threshold", [0.05, 0.5, 0.8, 1.0])
def test_banding_reaches_target_recall(threshold):
    assert Banding.for_recall(threshold, 0.99999).chance_to_meet(threshold) >= 0.99999


def test_collision_rate_at_threshold_matches_banding_probability():
    banding = Banding.for_recall(0.8, 0.9)
    word_lists = [make_prose(n, 54).split() for n in range(3000)]
    long_buckets, short_buckets = (
        banding.buckets(
            compute_shingles([" ".join(words[:n]) for words in word_lists], 5)
        )
        for n in (54, 44)
    )
    assert np.mean(long_buckets == short_buckets) == pytest.approx(
        0.8**banding.rows, abs=0.01
    )
    collision_rate = (long_buckets == short_buckets).any(axis=1).mean()
    assert collision_rate == pytest.approx(banding.chance_to_meet(0.8), abs=0.02)


def test_connected_components_of_long_path_and_large_star_graphs(spark):
    path = random.Random(2).sample(range(-50, 50), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 600)),
        (7000, 7000),
    ]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = find_connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    assert collect_sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
