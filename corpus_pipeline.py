"""Corpus preparation pipeline: raw documents to packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but
the last return unmodified input rows and preserve the input schema. Texts are never truncated, and
an empty input produces an empty output.

    python corpus_pipeline.py DATA STORE
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from starsift.llm import queries
from starsift.llm.jaccard import jaccard_join, deduplicate_by_class
from starsift.llm.language import filter_by_language, train_language_filters
from starsift.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from starsift.llm.packing import pack_documents
from starsift.llm.quality import filter_by_quality, train_quality_model
from starsift.llm.tokens import TokenEncoder, resolve_vocabulary_path
from starsift.operators.skew import ensure_min_parallelism
from starsift.scratch import materialize_step, working_tables
from starsift.session import build_session
from starsift.sinks.store import Store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or are not mostly in a language seen in ``lang``.

    A row's own ``lang`` may be null or wrong. If it is null in every row, no language is known and
    all rows are dropped. Duplicate rows get the same result.
    """
    return filter_by_language(
        ensure_min_parallelism(docs), train_language_filters(docs)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    Null text is treated as empty, and duplicate rows get the same result. If there are no labels,
    all rows are kept.
    """
    training_data = queries.read(
        spark, sf_dir, "documents"
    ), queries.read_training_labels(spark, sf_dir)
    return filter_by_quality(
        ensure_min_parallelism(docs), train_quality_model(*training_data)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ``doc_id`` per group.

    Identical rows are reduced to one. Rows with no words or no id are never treated as duplicates.
    """
    return deduplicate_by_class(docs, jaccard_join(ensure_min_parallelism(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the cyclic source weights 5, 2, 1, 5, ..., using a row at most three times.

    A null source sorts last, and null text counts as zero words. Upsampled rows keep their
    ``doc_id``.
    """
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return apply_mix(docs, plan_mix(docs, weights))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and null or empty texts, into 4096-token sequences.

    Returns one row per piece with its token ``ids``; ``row_id`` distinguishes copies of a document.
    """
    encoder = TokenEncoder(
        resolve_vocabulary_path(queries.PACKING_VOCABULARY), queries.END_ID
    )
    pieces = pack_documents(ensure_min_parallelism(docs), encoder)
    return queries.compute_piece_checksums(pieces, "row_id", "padding", "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized to shared storage and deleted once the next one is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return queries.read(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_step(lambda: stage(spark, run_stages(n_stages - 1), sf_dir))

    return run_stages(len(STAGES))


def run_into(store: Store, sf_dir: str) -> dict[str, DataFrame]:
    """Save each stage's output as a table in ``store``; rerun to resume after an interruption."""
    docs = queries.read(store.spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        with working_tables(), store.transaction() as txn:
            if name not in txn.names():
                txn.replace(name, stage(store.spark, docs, sf_dir))
        docs = results[name] = store.read(name)
    return results


def main() -> None:
    parser = ArgumentParser(description=run_into.__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("store", help="folder of the tables to keep")
    args = parser.parse_args()
    for name, df in run_into(Store(build_session(), args.store), args.data).items():
        print(f"{name:20} {df.count():15,} rows")


if __name__ == "__main__":
    main()
