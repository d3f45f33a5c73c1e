"""Queries that run the corpus operators. Each takes a SparkSession and a directory of tables.

``documents`` has doc_id, text, lang, source and n_chars; ``labels`` has doc_id, quality and toxic;
``embeddings`` has vec_id and embedding.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.jaccard import jaccard_join
from starsift.llm.language import identify_languages, train_language_filters
from starsift.llm.licenses import scan_licenses, train_license_model
from starsift.llm.mixing import plan_mix, assign_cyclic_weights
from starsift.llm.packing import pack_documents
from starsift.llm.quality import score_quality, train_quality_model
from starsift.llm.token_files import TokenCorpus, write_token_files
from starsift.llm.tokens import ID_BYTES, TokenEncoder, resolve_vocabulary_path
from starsift.llm.top_k import quantize, top_inner_products
from starsift.llm.toxicity import score_toxicity, train_toxicity_model
from starsift.operators.skew import ensure_min_parallelism
from starsift.scratch import new_scratch_path
from starsift.sources.tables import table_path

END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
PACKING_VOCABULARY = "word_bpe_49k.json"
STORAGE_VOCABULARY = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` of ``n_folds`` stable folds; false for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the 20% held out for evaluation."""
    return read(spark, data_dir, "labels").where(~in_fold(0, 5))


def compute_piece_checksums(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each packed piece's document and sequence positions, with a CRC32 of its token ids."""
    piece_cols = (
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return pieces.select(*piece_cols, "sequence_id", "offset", *extra_cols)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return one row per piece."""
    encoder = TokenEncoder(resolve_vocabulary_path(PACKING_VOCABULARY), END_ID)
    return compute_piece_checksums(
        pack_documents(
            ensure_min_parallelism(read(spark, data_dir, "documents")), encoder
        )
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed license family and all candidate notice paragraphs."""
    documents = read(spark, data_dir, "documents")
    scanned = scan_licenses(documents, train_license_model(documents))
    return scanned.select("doc_id", "license", "notices")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the 75% training split."""
    documents = read(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    filters = train_language_filters(documents.where(~is_held_out))
    predictions = identify_languages(ensure_min_parallelism(documents), filters)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training labels and predict each document's probability of being toxic."""
    documents = read(spark, data_dir, "documents")
    model = train_toxicity_model(documents, read_training_labels(spark, data_dir))
    return _select_score_columns(
        score_toxicity(ensure_min_parallelism(documents), model)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training labels and predict each document's probability of being high quality."""
    documents = read(spark, data_dir, "documents")
    model = train_quality_model(documents, read_training_labels(spark, data_dir))
    return _select_score_columns(
        score_quality(ensure_min_parallelism(documents), model)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.8 on word 5-grams."""
    clusters = jaccard_join(ensure_min_parallelism(read(spark, data_dir, "documents")))
    return clusters.select("doc_id", "class_id", "n_links")


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding, ranked by quantized inner product."""
    embeddings = read(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through token files and checksum each document's token ids."""
    encoder = TokenEncoder(resolve_vocabulary_path(STORAGE_VOCABULARY), END_ID)
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(read(spark, data_dir, "documents"), encoder, output_dir)
    corpus = TokenCorpus.open(spark, output_dir)
    n_tokens = (F.length("ids") / ID_BYTES).cast("long")
    return corpus.read(corpus.index(spark)).select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mix with cyclic source weights 5, 2, 1."""
    documents = read(spark, data_dir, "documents")
    plan = plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _select_score_columns(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )
