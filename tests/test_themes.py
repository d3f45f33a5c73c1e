"""Tests for theme clustering against a brute-force dense TF-IDF reference implementation."""

import logging
import re
from collections import Counter, defaultdict
from functools import partial
from itertools import pairwise

import numpy as np
import pytest

from starsift.errors import InputError, NotSettledError
from starsift.jobs.themes import extract_themes_from_exports
from starsift.operators import kmeans
from starsift.operators.themes import ThemeModel, fit_themes
from starsift.plans import inputs, themes, themes_sql
from starsift.scratch import materialize
from starsift.sources.tables import read_table
from tests.support import (
    csv_rows,
    files_frame,
    rows_of,
    run_sql,
    started_early,
    read_table_rows,
    collect_sorted,
)

THEME_QUERIES = (
    "themes",
    "theme_terms",
    "theme_sentiment_by_app",
    "theme_examples",
    "assign_saved_themes",
    "theme_count_sweep",
)
VECTOR_SCHEMA = "corpus string, number int, positions array<int>, weights array<double>"


def tokenizer(data_dir: str):
    stop_words = {row["word"] for row in read_table_rows(data_dir, "stop_words")}
    lemmas = {
        row["surface"]: row["lemma"] for row in read_table_rows(data_dir, "word_lemmas")
    }

    def tokenize(text: str | None) -> list[str]:
        words = re.findall("[a-z]+", (text or "").lower())
        return [lemmas.get(w, w) for w in words if len(w) > 2 and w not in stop_words]

    return tokenize


class DenseCorpus:
    def __init__(self, documents: list[list[str]], size: int = 500):
        counts = [self.term_counts(tokens) for tokens in documents]
        term_freq = Counter(term for tf in counts for term in tf.elements())
        doc_freq = Counter(term for tf in counts for term in tf)
        self.terms = sorted(term_freq, key=lambda term: (-term_freq[term], term))[:size]
        self.idf = (
            np.log([(1 + len(counts)) / (1 + doc_freq[term]) for term in self.terms])
            + 1
        )
        self.vectors = self.vectorize(documents)

    def vectorize(self, documents: list[list[str]]) -> np.ndarray:
        counts = map(self.term_counts, documents)
        weights = (
            np.array([[tf.get(term, 0) for term in self.terms] for tf in counts])
            * self.idf
        )
        return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1)

    def distinct_vectors(self) -> int:
        return len({vector.tobytes() for vector in self.vectors.round(9)})

    @staticmethod
    def term_counts(tokens: list[str]) -> Counter:
        unigrams = [token for token in tokens if len(token) > 1]
        return Counter([*unigrams, *map(" ".join, pairwise(unigrams))])


def distances(vectors: np.ndarray, centroids) -> np.ndarray:
    return np.column_stack(
        [np.linalg.norm(vectors - centroid, axis=1) for centroid in centroids]
    )


def is_assigned_to_nearest_centroid(
    corpus: DenseCorpus, labels: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of documents assigned to their nearest centroid, allowing ties."""
    count = min(5, corpus.distinct_vectors())
    assert sorted(set(labels)) == list(range(count))
    pairs = {
        (vector.tobytes(), label)
        for vector, label in zip(corpus.vectors.round(9), labels)
    }
    assert len(pairs) == corpus.distinct_vectors()
    dists = distances(
        corpus.vectors, [corpus.vectors[labels == k].mean(0) for k in range(count)]
    )
    return dists[np.arange(len(labels)), labels] <= dists.min(axis=1) + 1e-9


@pytest.fixture(scope="module")
def documents(data_dir) -> list[dict]:
    tokenize = tokenizer(data_dir)
    rows = read_table_rows(data_dir, "scored_reviews")
    return [
        row | {"tokens": tokens}
        for row in rows
        if (tokens := tokenize(row["review_text"]))
    ]


@pytest.fixture(scope="module")
def corpus(documents) -> DenseCorpus:
    return DenseCorpus([row["tokens"] for row in documents])


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict[str, list[dict]]:
    def run_query(name: str) -> list[dict]:
        return rows_of(getattr(themes, name)(spark, data_dir))

    with started_early(
        {name: partial(run_query, name) for name in THEME_QUERIES}
    ) as futures:
        return {name: future.result() for name, future in futures.items()}


@pytest.fixture(scope="module")
def labels(results, documents) -> np.ndarray:
    theme_by_row_id = {row["row_id"]: row["theme"] for row in results["themes"]}
    assert len(results["themes"]) == len(documents)
    return np.array([theme_by_row_id[row["row_id"]] for row in documents])


@pytest.fixture(scope="module")
def centres(results, corpus) -> np.ndarray:
    weights = {
        (row["theme"], row["term"]): row["weight"] for row in results["theme_terms"]
    }
    assert len(results["theme_terms"]) == 5 * len(corpus.terms)
    return np.array(
        [[weights[theme, term] for term in corpus.terms] for theme in range(5)]
    )


def test_reviews_are_assigned_to_nearest_centroid(corpus, labels):
    assert is_assigned_to_nearest_centroid(corpus, labels).mean() >= 0.98


def test_theme_term_weights_match_cluster_centroids(results, corpus, labels, centres):
    for theme, centroid in enumerate(centres):
        assert (
            np.linalg.norm(corpus.vectors[labels == theme].mean(axis=0) - centroid)
            <= 0.05
        )
        term_rows = [row for row in results["theme_terms"] if row["theme"] == theme]
        term_rows.sort(key=lambda row: (-row["weight"], row["term"]))
        assert [row["term_rank"] for row in term_rows] == list(
            range(1, len(term_rows) + 1)
        )


def test_sentiment_per_app_and_theme(results, documents, labels):
    groups = defaultdict(list)
    for row, theme in zip(documents, labels):
        if row["app_name"] is not None:
            groups[row["app_name"], theme].append(row)
    app_counts = Counter(row["app_name"] for row in documents)
    assert len(results["theme_sentiment_by_app"]) == len(groups)
    for app, theme, *metrics in (
        row.values() for row in results["theme_sentiment_by_app"]
    ):
        rows = groups[app, theme]
        scores = [
            row["sentiment_score"] for row in rows if row["sentiment_score"] is not None
        ]
        positive_pct = 100 * np.mean(
            [row["sentiment_label"] == "POSITIVE" for row in rows]
        )
        mean = np.mean(scores) if scores else None
        share = len(rows) / app_counts[app]
        assert metrics == pytest.approx(
            [len(rows), app_counts[app], share, mean, positive_pct]
        )


def test_theme_examples_are_nearest_to_centroid(
    results, documents, corpus, labels, centres
):
    dists = distances(corpus.vectors, centres).min(axis=1)
    for theme in range(5):
        variants, dist_by_vector = defaultdict(Counter), {}
        for i in np.flatnonzero((labels == theme) & corpus.vectors.any(axis=1)):
            vector = corpus.vectors[i].round(9).tobytes()
            variants[vector][documents[i]["review_text"]] += 1
            dist_by_vector[vector] = dists[i]
        rows = [row for row in results["theme_examples"] if row["theme"] == theme]
        rows.sort(key=lambda row: row["example_rank"])
        actual = [
            v
            for row in rows
            for v, texts in variants.items()
            if row["review_text"] in texts
        ]
        expected = pytest.approx(sorted(dist_by_vector.values())[:5], abs=1e-6)
        assert len(set(actual)) == len(rows)
        assert (
            [row["distance"] for row in rows]
            == expected
            == [dist_by_vector[v] for v in actual]
        )
        for row, texts in zip(rows, map(variants.get, actual)):
            assert row["reviews"] == texts.total()
            assert texts[row["review_text"]] == max(texts.values())


def test_saved_model_assigns_themes_to_new_records(results, data_dir, corpus, centres):
    tokenize = tokenizer(data_dir)
    records = read_table_rows(data_dir, "raw_reviews")
    tokens = {row["ingest_seq"]: tokenize(row["content"]) for row in records}
    assignments = results["assign_saved_themes"]
    assert sorted(row["ingest_seq"] for row in assignments) == sorted(
        filter(tokens.get, tokens)
    )
    vectors = corpus.vectorize([tokens[row["ingest_seq"]] for row in assignments])
    for row, vector, dists in zip(assignments, vectors, distances(vectors, centres)):
        assert row["known_terms"] == np.count_nonzero(vector)
        assert (
            abs(row["distance"] - dists.min()) < 1e-6
            and dists[row["theme"]] - dists.min() < 1e-6
        )


def test_sweep_reports_cluster_metrics_for_each_theme_count(results, corpus):
    for k in range(2, 9):
        clusters = [
            row for row in results["theme_count_sweep"] if row["theme_count"] == k
        ]
        clusters.sort(key=lambda row: row["theme"])
        assert [row["theme"] for row in clusters] == list(range(k))
        dists = distances(corpus.vectors, [row["centre"] for row in clusters])
        for row in clusters:
            mask = dists.argmin(axis=1) == row["theme"]
            assert row["documents"] == mask.sum() > 0
            assert row["inertia"] == pytest.approx(
                np.sum(dists.min(axis=1)[mask] ** 2), abs=1e-6
            )
            assert (
                np.linalg.norm(corpus.vectors[mask].mean(axis=0) - row["centre"])
                <= 0.05
            )


def test_multi_block_kmeans_preserves_cluster_quality(spark, corpus):
    rows = [
        ("all", doc_id, np.flatnonzero(vector).tolist(), vector[vector > 0].tolist())
        for doc_id, vector in enumerate(corpus.vectors)
    ]
    df = materialize(spark.createDataFrame(rows, VECTOR_SCHEMA))
    dimensions = len(corpus.terms)
    block_size = len(rows) // 8
    (model,) = rows_of(
        kmeans.fit_clusters(df, ["number"], [5], dimensions, 42, block_size)
    )
    labels = distances(corpus.vectors, model["centres"]).argmin(axis=1)
    assert model["documents"] == np.bincount(labels).tolist()
    assert is_assigned_to_nearest_centroid(corpus, labels).mean() >= 0.98
    for theme, centroid in enumerate(model["centres"]):
        assert (
            np.linalg.norm(corpus.vectors[labels == theme].mean(axis=0) - centroid)
            <= 0.05
        )


def test_theme_job_clusters_each_app_independently(spark, data_dir, tmp_path):
    files = read_table(spark, data_dir, "export_files")
    lemmatizer = inputs.lemmatizer(spark, data_dir)
    columns = ("file_name", "app_name", "review_id", "cleaned_text", "theme")
    actual = collect_sorted(
        extract_themes_from_exports(files, lemmatizer, str(tmp_path)).reviews, *columns
    )

    records = run_sql(themes_sql.RECORDS_WITH_AN_APP, data_dir)
    tokenize = tokenizer(data_dir)
    expected = [
        (*row[:3], " ".join(tokenize(row[3])))
        for row in zip(*records.to_pydict().values())
    ]
    assert Counter(row[:4] for row in actual) == Counter(
        row for row in expected if row[3]
    )

    is_nearest = []
    keywords = csv_rows(tmp_path / "keywords")
    for app_name in {row[1] for row in actual}:
        app_rows = [row for row in actual if row[1] == app_name]
        texts = [row[3].split() for row in app_rows]
        is_nearest.extend(
            is_assigned_to_nearest_centroid(
                DenseCorpus(texts), np.array([row[4] for row in app_rows])
            )
        )
        app_corpus = DenseCorpus(texts, size=100)
        ranked = sorted(
            zip(-app_corpus.vectors.sum(axis=0).round(6), app_corpus.terms)
        )[:10]
        app_keywords = [row["term"] for row in keywords if row["app_name"] == app_name]
        assert app_keywords == [term for _, term in ranked]
    assert np.mean(is_nearest) >= 0.98

    written = Counter(
        (r["cleaned_text"], int(r["theme"])) for r in csv_rows(tmp_path / "themed")
    )
    assert written == Counter(row[3:] for row in actual)
    terms = csv_rows(tmp_path / "theme_terms")
    for theme in csv_rows(tmp_path / "theme_names"):
        key = (theme["app_name"], theme["theme"])
        theme_terms = [
            row["term"] for row in terms if (row["app_name"], row["theme"]) == key
        ]
        assert len(theme_terms) <= 10 and theme["name"] == ", ".join(theme_terms[:5])


def test_app_with_few_distinct_texts_gets_fewer_themes(
    spark, lemmatizer, tmp_path, caplog
):
    bodies = {
        "Tiny_reviews_1.csv": "Review Text\ngood\nGOOD good!\ngood\n",
        "bad.csv": "Rating\n5",
    }
    with caplog.at_level(logging.WARNING):
        result = extract_themes_from_exports(
            files_frame(spark, bodies), lemmatizer, str(tmp_path), themes=3
        )
    assert "Only 2 of 3 themes for Tiny" in caplog.text
    assert len(set(collect_sorted(result.reviews, "cleaned_text", "theme"))) == 2
    assert csv_rows(tmp_path / "few_themes") == [{"app_name": "Tiny", "themes": "2"}]
    assert csv_rows(tmp_path / "skipped") == [
        {"file_name": "bad.csv", "reason": "no column 'Review Text'"}
    ]


def test_theme_job_raises_when_no_text_remains_after_cleaning(
    spark, lemmatizer, tmp_path
):
    files = files_frame(spark, {"a.csv": "Review Text\nthe 123\nጥሩ\n"})
    with pytest.raises(InputError, match="any text left"):
        extract_themes_from_exports(files, lemmatizer, str(tmp_path))


def test_reloaded_per_app_model_matches_with_broadcast_or_join(
    spark, tmp_path, monkeypatch
):
    schema = "row_id int, app_name string, tokens array<string>"
    texts = [("a", "slow"), ("a", "login"), ("b", "slow"), ("b", "easy"), ("b", "easy")]
    train_df = spark.createDataFrame(
        [(i, app, [w]) for i, (app, w) in enumerate(texts)], schema
    )
    model, vectorized = fit_themes(train_df, ["row_id"], themes=2, per="app_name")
    model.save(str(tmp_path))
    loaded = ThemeModel.load(spark, str(tmp_path))
    test_df = train_df.union(
        spark.createDataFrame([(9, "unknown app", ["slow"])], schema)
    )
    expected = [*collect_sorted(model.assign(vectorized), "row_id", "theme"), (9, None)]
    assert (
        collect_sorted(loaded.assign(loaded.vectorize(test_df)), "row_id", "theme")
        == expected
    )
    monkeypatch.setattr(kmeans, "broadcast_limit", lambda centres, dimensions: 1)
    assert (
        collect_sorted(loaded.assign(loaded.vectorize(test_df)), "row_id", "theme")
        == expected
    )


def test_multi_block_centroids_are_independent_of_join_strategy(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = {
        "varied": np.repeat(np.eye(3), 200, axis=0) + rng.uniform(0, 0.6, (600, 3)),
        "one text and two rare ones": np.eye(3)[[0] * 598 + [1, 2]],
        "one text": np.eye(3)[[0] * 200],
    }
    rows = [
        (name, doc_id, [0, 1, 2], vector.tolist())
        for name in vectors
        for doc_id, vector in enumerate(vectors[name])
    ]

    def fit_models(num_partitions: int) -> dict:
        df = materialize(
            spark.createDataFrame(rows, VECTOR_SCHEMA).repartition(num_partitions)
        )
        models = kmeans.fit_clusters(
            df, ["number"], [3], dimensions=3, seed=1, block_size=50
        )
        return {row["corpus"]: row for row in rows_of(models)}

    models = fit_models(2)
    assert sorted(models["one text and two rare ones"]["documents"]) == [1, 1, 598]
    assert models["one text"]["documents"] == [200]
    nearest = distances(vectors["varied"], models["varied"]["centres"]).argmin(axis=1)
    assert (
        models["varied"]["documents"]
        == np.bincount(nearest).tolist()
        == [200, 200, 200]
    )

    monkeypatch.setattr(kmeans, "broadcast_limit", lambda centres, dimensions: 0)
    for name, model in fit_models(7).items():
        assert model["centres"] == models[name]["centres"]


def test_initial_centroids_include_rare_vectors_from_any_block(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    monkeypatch.setattr(kmeans, "_BLOCKS_PER_MERGE", 3)
    rows = [("all", doc_id, [max(doc_id - 596, 0)], [1.0]) for doc_id in range(600)]
    df = materialize(spark.createDataFrame(rows, VECTOR_SCHEMA))
    (model,) = rows_of(
        kmeans.fit_clusters(df, ["number"], [4], 4, seed=1, block_size=30)
    )
    assert sorted(model["documents"]) == [1, 1, 1, 597]


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    vectors = np.random.default_rng(2).random((600, 3)).tolist()
    rows = [("all", doc_id, [0, 1, 2], vector) for doc_id, vector in enumerate(vectors)]
    df = materialize(spark.createDataFrame(rows, VECTOR_SCHEMA))
    with pytest.raises(NotSettledError):
        kmeans.fit_clusters(df, ["number"], [5], 3, seed=1, block_size=50)
