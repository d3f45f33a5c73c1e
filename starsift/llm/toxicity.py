"""Toxicity scoring with subword embeddings trained on labelled documents."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.characters import chunk_texts
from starsift.llm.sampling import sample_labelled_documents
from starsift.llm.scores import collect_examples, text_score, with_prediction
from starsift.llm.subword_model import (
    SubwordBags,
    SubwordModel,
    Vocabulary,
    fit_subword_model,
    hash_subwords,
)
from starsift.scratch import temporarily

_COUNT_CHUNK_BYTES = 1 << 19


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_documents: int = 8000,
    max_subwords: int = 1024,
    min_g_statistic: float = 10.83,
) -> SubwordModel:
    """Train a model on a balanced sample of at most ``max_documents`` documents labelled 0 or 1.

    A few words can make a long text toxic, and embedding all the others would overfit the sample.
    The vocabulary is therefore limited to the ``max_subwords`` most discriminative subwords with a
    G-statistic of at least ``min_g_statistic`` (the default corresponds to p = 0.001). Counting and
    vectorization run in Spark, so at most ``max_documents`` times ``max_subwords`` entries are
    collected to the driver, regardless of text length.

    Scores are calibrated to the class priors of all labels, not those of the sample. Null labels
    are ignored. If there are no labels, every text scores 0.5.
    """
    valid_labels = labels.where(F.col(label_col).isin(0, 1))
    with temporarily(
        sample_labelled_documents(documents, valid_labels, label_col, max_documents)
    ) as sample:
        vocabulary = _select_informative_subwords(sample, max_subwords, min_g_statistic)
        features, classes, prior_shift = collect_examples(
            sample, _vectorize_text(vocabulary)
        )
    entries = pc.list_flatten(features)
    bags = SubwordBags(
        len(features),
        pc.list_parent_indices(features).to_numpy(),
        pc.struct_field(entries, "entry").to_numpy(),
        pc.struct_field(entries, "share").to_numpy(),
    )
    model = fit_subword_model(vocabulary, bags, classes)
    return replace(model, biases=model.biases + [0.0, prior_shift])


def score_toxicity(
    documents: DataFrame, model: SubwordModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and ``predicted``.

    A null or empty text maps to the zero vector, so its score depends only on the biases. Identical
    texts get the same score. All rows are kept and no shuffle is needed. Existing columns with
    these names are overwritten.
    """
    score = text_score(lambda texts: model.probabilities(texts)[:, 1])
    return with_prediction(documents, score, threshold)


def _select_informative_subwords(
    sample: DataFrame, max_subwords: int, min_g_statistic: float
) -> Vocabulary:
    n_texts, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    counts = (
        sample.mapInArrow(
            _count_document_frequencies, "bucket long, texts long, toxic long"
        )
        .groupBy("bucket")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    doc_freq = F.col("texts")
    toxic_doc_freq = F.col("toxic")
    g_statistic = 2 * (
        _log_likelihood(toxic_doc_freq, doc_freq)
        + _log_likelihood(n_toxic - toxic_doc_freq, n_texts - doc_freq)
        - _log_likelihood(F.lit(n_toxic), F.lit(n_texts))
    )
    ranked = counts.where(g_statistic >= min_g_statistic).orderBy(
        g_statistic.desc(), "bucket"
    )
    return Vocabulary(ranked.limit(max_subwords).toArrow()["bucket"].to_numpy())


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the maximized Bernoulli log-likelihood of ``successes`` in ``trials``."""

    def x_log_x(x: Column) -> Column:
        return x * F.log(F.greatest(x, F.lit(1)))

    return x_log_x(successes) + x_log_x(trials - successes) - x_log_x(trials)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the total and toxic document frequencies of each bucket, per chunk of texts."""
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for chunk in chunk_texts(texts, _COUNT_CHUNK_BYTES):
                keys = np.concatenate(
                    [bucket << 32 | text_id for bucket, text_id in hash_subwords(chunk)]
                )
                keys.sort()
                doc_buckets = keys[np.diff(keys, prepend=-1) != 0] >> 32
                buckets, counts = np.unique(doc_buckets, return_counts=True)
                yield pa.record_batch(
                    [buckets, counts, counts * label], ["bucket", "texts", "toxic"]
                )


def _vectorize_text(vocabulary: Vocabulary) -> Column:
    def to_list_array(bags: SubwordBags) -> pa.Array:
        entries = pa.StructArray.from_arrays(
            [bags.entry, bags.share], ["entry", "share"]
        )
        offsets = np.searchsorted(bags.text, np.arange(bags.n_texts + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)

    @F.arrow_udf("array<struct<entry: long, share: double>>")
    def vectorize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_list_array(vocabulary.bags(chunk)) for chunk in chunk_texts(texts)]
        )

    return vectorize("text")
