"""Detect license notices with a trained paragraph classifier, using only DataFrame operations.

A sparse multinomial logistic regression over unigrams and bigrams predicts each paragraph's license
family or ``unknown``. The prediction is then confirmed against that family's notice templates.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.arrays import prevent_inlining, let, total
from starsift.functions.text import null_to_empty
from starsift.llm.license_templates import FUNCTION_WORDS, HARD_NEGATIVES, NOTICES
from starsift.llm.sampling import sample_texts, uniform
from starsift.scratch import temporarily

UNKNOWN = "unknown"

_WORD_DROPOUT_RATE = 0.12
_HOLDOUT_FRACTION = 0.25
_TEMPERATURES = [0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0]
_UNKNOWN_SHIFTS = [-2.0, -1.5, -1.0, -0.5, 0.0, 0.5, 1.0, 1.5, 2.0]


@dataclass(frozen=True)
class LicenseModel:
    """License classifier with ``unknown`` as class 0. Size depends on the notices, not the corpus."""

    classes: list[str]
    intercepts: list[float]
    # Per-class weights for each n-gram, bucketed into small maps by n-gram hash.
    weights: list[dict[str, list[float]]]
    # Every weighted n-gram contains at least one of these words.
    cue_words: list[str]
    # Bigrams of each notice template, indexed by class.
    templates: list[list[list[str]]]
    temperature: float = 1.0
    unknown_shift: float = 0.0

    def logits(self, ngrams: Column) -> Column:
        weight_table = _nested_literal(
            self.weights, "array<map<string, array<double>>>"
        )
        num_buckets = F.lit(len(self.weights))
        ngram_weights = F.transform(
            ngrams, lambda gram: weight_table[F.pmod(F.hash(gram), num_buckets)][gram]
        )
        return F.aggregate(
            F.array_compact(ngram_weights),
            _nested_literal(self.intercepts, "array<double>"),
            lambda acc, weights: F.zip_with(acc, weights, lambda a, b: a + b),
        )

    def probabilities(self, ngrams: Column) -> Column:
        return _softmax(
            self.logits(ngrams), F.lit(self.temperature), F.lit(self.unknown_shift)
        )


def train_license_model(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_paragraphs: int = 2000,
    num_variants: int = 24,
    reg_param: float = 0.001,
) -> LicenseModel:
    """Train on ``num_variants`` copies of each notice, augmented with random word dropout.

    The unknown class is trained on hard negatives and up to ``max_paragraphs`` paragraphs sampled
    from ``documents`` that resemble no notice. A quarter of the examples is held out for
    calibration, which picks the temperature and unknown-class logit shift that minimize log loss.
    """
    spark = documents.sparkSession
    classes = [UNKNOWN, *sorted(notices)]
    sentences = _build_labelled_sentences(
        spark, [HARD_NEGATIVES, *(notices[family] for family in classes[1:])]
    )
    positives = sentences.where("label > 0")
    words = F.col("words")
    templates = [[] for _ in classes]
    for label, bigrams in positives.select("label", _bigrams(words)).collect():
        templates[label].append(bigrams)
    ngrams = positives.select(F.explode(_unigrams_and_bigrams(words)).alias("gram"))
    hashes = dict(ngrams.select("gram", F.hash("gram")).collect())

    negatives = _sample_negative_paragraphs(
        documents, sum(templates, []), max_paragraphs
    )
    examples = _augment_sentences(sentences, num_variants).unionByName(negatives)
    examples = examples.select(
        "label", "draw", _unigrams_and_bigrams(words).alias("grams")
    )
    # The sample is small. One sorted file fixes the summation order, so training is deterministic.
    with temporarily(examples.repartition(1).sortWithinPartitions("draw")) as examples:
        is_holdout = F.col("draw") < _HOLDOUT_FRACTION
        vocabulary = sorted(filter(_extract_content_words, hashes))
        intercepts, weights = _fit_logistic_regression(
            examples.where(~is_holdout), vocabulary, reg_param
        )
        buckets = [{} for _ in range(len(weights) + 1)]
        for gram, coefficients in weights.items():
            buckets[hashes[gram] % len(buckets)][gram] = coefficients
        cue_words = sorted(
            {max(_extract_content_words(gram), key=len) for gram in weights}
        )
        model = LicenseModel(classes, intercepts, buckets, cue_words, templates)
        return _calibrate_model(model, examples.where(is_holdout))


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_overlap: float = 0.6,
    separator: str = r"\n",
) -> DataFrame:
    """Split each text into paragraphs on the ``separator`` regex and classify each paragraph.

    Adds ``notices``, with one struct per paragraph predicted as a license family: the zero-based
    ``paragraph`` index, the ``family``, its ``probability``, the ``overlap`` (the highest fraction
    of a template's bigrams found in the paragraph, across that family's templates) and
    ``confirmed`` (overlap >= ``min_overlap``). Also adds ``license``, the family of the top
    confirmed notice ranked by overlap and then position, or ``unknown`` if there is none.

    Null or empty texts have no notices. Preserves all rows, including duplicates, and does not
    shuffle. Existing ``notices`` and ``license`` columns are replaced.
    """
    class_names = _nested_literal(model.classes, "array<string>")
    templates = _nested_literal(model.templates, "array<array<array<string>>>")

    def classify_paragraph(words: Column, index: Column) -> Column:
        def build_notice(probs: Column) -> Column:
            best_class = (F.array_position(probs, F.array_max(probs)) - 1).cast("int")

            def build_struct(overlap: Column) -> Column:
                return F.struct(
                    index.alias("paragraph"),
                    class_names[best_class].alias("family"),
                    F.array_max(probs).alias("probability"),
                    overlap.alias("overlap"),
                    (overlap >= min_overlap).alias("confirmed"),
                )

            return F.when(
                best_class > 0,
                let(_max_template_overlap(words, templates[best_class]), build_struct),
            )

        # Without a cue word no weights apply, and the intercepts alone predict unknown.
        has_cue = F.exists(words, lambda word: word.isin(model.cue_words))
        return F.when(
            has_cue,
            let(model.probabilities(_unigrams_and_bigrams(words)), build_notice),
        )

    predictions = F.transform(
        F.split(null_to_empty("text"), separator),
        lambda paragraph, index: let(
            _tokenize(paragraph), lambda words: classify_paragraph(words, index)
        ),
    )
    scanned = documents.withColumn(
        "notices", prevent_inlining(F.array_compact(predictions))
    )
    sort_keys = F.transform(
        F.filter("notices", lambda notice: notice["confirmed"]),
        lambda notice: F.struct(
            -notice["overlap"], notice["paragraph"], notice["family"].alias("family")
        ),
    )
    return scanned.withColumn(
        "license", F.coalesce(F.array_min(sort_keys)["family"], F.lit(UNKNOWN))
    )


def _tokenize(paragraph: Column) -> Column:
    return F.regexp_extract_all(F.lower(paragraph), F.lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: Column) -> Column:
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return F.array_distinct(F.array_compact(bigrams))


def _unigrams_and_bigrams(words: Column) -> Column:
    return F.array_union(words, _bigrams(words))


def _extract_content_words(gram: str) -> list[str]:
    return [
        word
        for word in gram.split()
        if word not in FUNCTION_WORDS and not word.isdigit()
    ]


def _max_template_overlap(words: Column, templates: Column) -> Column:
    """Return the highest fraction of any one template's bigrams found in ``words``."""

    def compute_max_overlap(bigrams: Column) -> Column:
        def compute_overlap(template: Column) -> Column:
            return F.try_divide(
                F.size(F.array_intersect(bigrams, template)), F.size(template)
            )

        return F.array_max(F.transform(templates, compute_overlap))

    return let(_bigrams(words), compute_max_overlap)


def _softmax(logits: Column, temperature: Column, unknown_shift: Column) -> Column:
    def normalize(exps: Column) -> Column:
        return let(
            total(exps), lambda exp_sum: F.transform(exps, lambda x: x / exp_sum)
        )

    def stable_softmax(scaled: Column) -> Column:
        return let(
            F.transform(scaled, lambda x: F.exp(x - F.array_max(scaled))), normalize
        )

    scaled = F.transform(
        logits,
        lambda logit, i: logit / temperature
        + F.when(i == 0, unknown_shift).otherwise(0.0),
    )
    return let(scaled, stable_softmax)


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal that Spark constant-folds into the query plan."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _build_labelled_sentences(
    spark: SparkSession, texts_by_class: Sequence[Sequence[str]]
) -> DataFrame:
    exploded = F.posexplode(
        _nested_literal(texts_by_class, "array<array<string>>")
    ).alias("label", "texts")
    texts = (
        spark.range(1, numPartitions=1)
        .select(exploded)
        .withColumn("text", F.explode("texts"))
    )
    return texts.select("label", _tokenize(F.col("text")).alias("words"))


def _augment_sentences(sentences: DataFrame, num_variants: int) -> DataFrame:
    variants = sentences.withColumn(
        "variant", F.explode(F.sequence(F.lit(1), F.lit(num_variants)))
    )
    retained_words = F.filter(
        "words", lambda _, i: uniform("words", "variant", i) >= _WORD_DROPOUT_RATE
    )
    return variants.select(
        "label",
        uniform("words", "variant").alias("draw"),
        retained_words.alias("words"),
    )


def _sample_negative_paragraphs(
    documents: DataFrame, templates: list, max_paragraphs: int
) -> DataFrame:
    """Pick one paragraph per sampled document, dropping those with template overlap >= 0.5."""
    paragraph = let(
        F.split("text", "\n"),
        lambda lines: lines[F.pmod(F.hash("text"), F.array_size(lines))],
    )
    sample = sample_texts(documents, max_paragraphs, paragraph).select(
        F.lit(0).alias("label"),
        uniform(F.lit("held out"), "text").alias("draw"),
        prevent_inlining(_tokenize(F.col("text"))).alias("words"),
    )
    overlap = _max_template_overlap(
        F.col("words"), _nested_literal(templates, "array<array<string>>")
    )
    return sample.where(overlap < 0.5)


def _fit_logistic_regression(
    examples: DataFrame, vocabulary: list[str], reg_param: float
) -> tuple[list[float], dict[str, list[float]]]:
    """Fit the model and return its intercepts and the weights of n-grams not zeroed out by L1."""
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=reg_param,
        elasticNetParam=0.2,
        maxIter=40,
        standardization=False,
    )
    model = estimator.fit(vectorizer.transform(examples))
    ngram_weights = zip(vocabulary, model.coefficientMatrix.toArray().T.tolist())
    return list(map(float, model.interceptVector)), {
        gram: w for gram, w in ngram_weights if any(w)
    }


def _calibrate_model(model: LicenseModel, holdout: DataFrame) -> LicenseModel:
    grid = (
        holdout.select(
            "label", prevent_inlining(model.logits(F.col("grams"))).alias("logits")
        )
        .withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
        .withColumn("unknown_shift", F.explode(F.lit(_UNKNOWN_SHIFTS)))
    )
    probs = _softmax(F.col("logits"), F.col("temperature"), F.col("unknown_shift"))
    losses = grid.groupBy("temperature", "unknown_shift").agg(
        F.avg(-F.log(probs[F.col("label")])).alias("loss")
    )
    best_params = (
        losses.orderBy("loss", "temperature", "unknown_shift").drop("loss").first()
    )
    return replace(model, **best_params.asDict())
