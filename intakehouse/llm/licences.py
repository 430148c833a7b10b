"""Licence detection: classify each paragraph, then confirm the prediction against a template.

The classifier is a multinomial logistic regression on a paragraph's unigrams and bigrams. It is
trained on a bounded sample of labelled paragraphs and compiled into one Spark SQL expression, so
the scan is a single pass over the texts with no shuffle or Python UDF.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from zlib import crc32

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakehouse.llm import licence_wordings as wordings
from intakehouse.llm.documents import let, evaluate_once, pack, unpack
from intakehouse.llm.licence_wordings import PROPRIETARY, UNKNOWN
from intakehouse.sources.scratch import materialize

MAX_EXAMPLES = 100_000
MAX_FEATURES = 20_000
MIN_OVERLAP = 0.75

TEMPLATES = {
    family: (
        *wordings.LICENCE_NAMES.get(family, ()),
        *wordings.PASSAGES.get(family, ()),
    )
    for family in wordings.LICENCE_NAMES | wordings.PASSAGES
}

# Match a blank line or a line break after a sentence. Other line breaks are just line wrapping.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)"
_STOP_WORDS = "a an and any are as at be by for in is it of on or that the this to with you".split()
_NOISY_VARIANTS = 3
_NOISE_PERCENT = 15
_HELD_OUT_PERCENT = 20
_TEMPERATURES = [2 ** (step / 4) for step in range(-6, 9)]


@dataclass(frozen=True)
class Classifier:
    """A trained and calibrated licence classifier.

    Attributes:
        families: Class labels, with ``UNKNOWN`` first.
        intercepts, weights: Per-class intercepts and each n-gram's per-class coefficients.
        temperature: Divisor for the logits, chosen to maximise the held-out likelihood.
        threshold: Probability that a family must exceed to be reported.
    """

    families: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    temperature: float = 1.0
    threshold: float = 0.5


def build_default_examples(spark: SparkSession) -> DataFrame:
    """Build ``text``/``family`` examples from ``licence_wordings``, with word-dropout variants."""
    names = {**wordings.LICENCE_NAMES, UNKNOWN: wordings.OTHER_LICENCE_NAMES}
    passages = {**wordings.PASSAGES, UNKNOWN: (*wordings.NEGATIVE_EXAMPLES, "")}
    rows = [
        {"family": family, "frame": template, "core": phrase}
        for phrases, templates in (
            (names, wordings.GRANT_TEMPLATES),
            (passages, wordings.CONTEXT_TEMPLATES),
        )
        for family in phrases
        for phrase in phrases[family]
        for template in templates
    ]

    def should_keep_word(word: Column, position: Column) -> Column:
        bucket = F.pmod(F.xxhash64("frame", "core", "variant", position), 100)
        return (
            (F.col("variant") == 0) | word.contains("{}") | (bucket >= _NOISE_PERCENT)
        )

    noisy_template = F.array_join(
        F.filter(F.split("frame", " "), should_keep_word), " "
    )
    return (
        spark.range(0, 1, numPartitions=1)
        .select(
            F.inline(
                _nested_literal(
                    rows, "array<struct<family:string,frame:string,core:string>>"
                )
            )
        )
        .withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(_NOISY_VARIANTS))))
        .select(F.replace(noisy_template, F.lit("{}"), "core").alias("text"), "family")
    )


def train_classifier(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    false_positive_rate: float = 0.01,
) -> Classifier:
    """Train a classifier on paragraphs (``text``) labelled with a ``family`` or ``UNKNOWN``.

    20% of the distinct texts are held out for calibration. Rows with nulls are ignored.

    Args:
        examples: Labelled paragraphs.
        max_examples: Maximum number of examples to use, sampled by hash.
        max_features: Maximum vocabulary size. The most frequent n-grams are kept.
        false_positive_rate: Fraction of held-out unknown paragraphs allowed above the threshold.

    Raises:
        ValueError: If the examples do not cover both ``UNKNOWN`` and at least one family.
    """
    sample = materialize(
        examples.select("text", "family")
        .dropna()
        .withColumn("lot", F.xxhash64("text"))
        .orderBy("lot", "family")
        .limit(max_examples)
        .select(
            "family",
            let(_extract_content_words(F.col("text")), _extract_ngrams).alias("ngrams"),
            (F.pmod("lot", 100) < _HELD_OUT_PERCENT).alias("held_out"),
        )
    )
    classifier = _fit(sample.filter(~F.col("held_out")), max_features)
    return _calibrate(classifier, sample.filter("held_out"), false_positive_rate)


def scan_licences(
    docs: DataFrame,
    classifier: Classifier,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_overlap: float = MIN_OVERLAP,
) -> DataFrame:
    """Annotate each row with the licence notices detected in its text.

    Each paragraph is assigned at most one family. Null or empty texts have no notices. Rows are
    classified independently, regardless of their ids. Empty input produces empty output.

    Adds these columns, replacing any of the same name:
        notices: One entry per ``paragraph`` (zero-based) with a predicted ``family``. Includes the
            ``probability``, the highest fraction of a template's n-grams found in the paragraph
            (``overlap``), and whether that reaches ``min_overlap`` (``confirmed``).
        licence: The family of the most probable confirmed notice, or ``UNKNOWN``. Ties go to the
            earliest paragraph. A proprietary notice applies only if no licence is granted.
    """
    known_words = [ngram for ngram in classifier.weights if " " not in ngram]
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates)

    def detect_notice(paragraph: Column, index: Column) -> Column:
        def build_notice(ngrams: Column, prediction: Column) -> Column:
            overlaps = F.transform(
                template_ngrams[prediction["family"]],
                lambda template: F.try_divide(
                    F.size(F.array_intersect(template, ngrams)), F.size(template)
                ),
            )
            fields = F.struct(
                index.alias("paragraph"),
                prediction["family"].alias("family"),
                prediction["probability"].alias("probability"),
                F.coalesce(F.array_max(overlaps), F.lit(0.0)).alias("overlap"),
            )
            return F.when(prediction["probability"] > classifier.threshold, fields)

        def classify(ngrams: Column) -> Column:
            prediction = _predict_family(
                classifier, _compute_logits(classifier, ngrams)
            )
            return let(prediction, lambda result: build_notice(ngrams, result))

        def classify_if_candidate(words: Column) -> Column:
            # Without an in-vocabulary word, the model has no evidence for any family.
            has_known_word = F.exists(words, lambda word: word.isin(known_words))
            return F.when(
                has_known_word,
                let(let(_remove_stop_words(words), _extract_ngrams), classify),
            )

        return let(_tokenize(paragraph), classify_if_candidate)

    def add_confirmed_flag(notice: Column) -> Column:
        return notice.withField("confirmed", notice["overlap"] >= min_overlap)

    def build_sort_key(notice: Column) -> Column:
        sort_fields = (
            notice["family"] == PROPRIETARY,
            -notice["probability"],
            notice["paragraph"],
        )
        return F.when(
            notice["confirmed"],
            F.struct(*sort_fields, notice["family"].alias("family")),
        )

    notices = F.filter(
        F.transform(F.split("text", _PARAGRAPH_BREAK_PATTERN), detect_notice),
        F.isnotnull,
    )
    licence = F.coalesce(
        F.array_min(F.transform("notices", build_sort_key))["family"], F.lit(UNKNOWN)
    )
    packed_docs = pack(docs).withColumn(
        "notices", evaluate_once(F.transform(notices, add_confirmed_flag))
    )
    return unpack(
        packed_docs.withColumn("licence", licence), docs, "licence", "notices"
    )


def _fit(examples: DataFrame, max_features: int) -> Classifier:
    labels = set(examples.agg(F.collect_set("family")).first()[0])
    if UNKNOWN not in labels or len(labels) < 2:
        raise ValueError(
            f"examples of {UNKNOWN!r} and of at least one family are needed"
        )
    families = [UNKNOWN, *sorted(labels - {UNKNOWN})]
    vectorizer = CountVectorizer(
        inputCol="ngrams", outputCol="features", vocabSize=max_features, binary=True
    ).fit(examples)
    label = F.array_position(F.lit(families), F.col("family")) - 1
    model = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    ).fit(vectorizer.transform(examples).withColumn("label", label))
    coefficients = model.coefficientMatrix.toArray().T.round(4).tolist()
    weights = dict(zip(vectorizer.vocabulary, coefficients))
    return Classifier(
        families, model.interceptVector.toArray().round(4).tolist(), weights
    )


def _calibrate(
    classifier: Classifier, held_out: DataFrame, false_positive_rate: float
) -> Classifier:
    label = F.array_position(F.lit(list(classifier.families)), F.col("family")).cast(
        "int"
    )
    probabilities = _softmax(F.col("logits"), F.col("temperature"))
    max_family_prob = F.array_max(F.slice("chances", 2, len(classifier.families)))
    threshold = F.percentile(
        F.when(F.col("label") == 1, max_family_prob), 1 - false_positive_rate
    )
    best = (
        held_out.withColumns(
            {
                "label": label,
                "logits": evaluate_once(_compute_logits(classifier, F.col("ngrams"))),
            }
        )
        .filter(F.col("label") > 0)
        .withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
        .withColumn("chances", probabilities)
        .groupBy("temperature")
        .agg(
            F.sum(F.log(F.element_at("chances", F.col("label")) + 1e-12)).alias(
                "likelihood"
            ),
            F.greatest(threshold, F.lit(classifier.threshold)).alias("threshold"),
        )
        .orderBy(F.desc("likelihood"), "temperature")
        .first()
    )
    if best is None:
        return classifier
    return replace(classifier, temperature=best.temperature, threshold=best.threshold)


def _nested_literal(value: object, sql_type: str) -> Column:
    """Build a nested literal from JSON, which Spark parses once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _remove_stop_words(words: Column) -> Column:
    normalized_words = F.transform(
        words, lambda word: F.regexp_replace(word, "^licenc", "licens")
    )
    return F.filter(normalized_words, lambda word: ~word.isin(_STOP_WORDS))


def _extract_content_words(text: Column) -> Column:
    return _remove_stop_words(_tokenize(text))


def _extract_ngrams(words: Column) -> Column:
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return F.array_union(words, F.filter(bigrams, F.isnotnull))


def _build_template_ngrams(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> Column:
    def extract_family_ngrams(_: Column, texts: Column) -> Column:
        return F.transform(
            texts, lambda text: let(_extract_content_words(text), _extract_ngrams)
        )

    by_family = F.transform_values(
        _nested_literal(templates, "map<string,array<string>>"), extract_family_ngrams
    )
    ngrams = spark.range(0, 1, numPartitions=1).select(by_family).first()[0]
    return _nested_literal(ngrams, "map<string,array<array<string>>>")


def _compute_logits(classifier: Classifier, ngrams: Column) -> Column:
    # Spark map lookups are linear scans, so hash the weights into many small buckets.
    buckets: list[dict] = [{} for _ in range(len(classifier.weights) // 4 + 1)]
    for ngram, weights in classifier.weights.items():
        buckets[crc32(ngram.encode()) % len(buckets)][ngram] = weights
    weight_table = _nested_literal(buckets, "array<map<string,array<double>>>")

    def lookup_weights(ngram: Column) -> Column:
        return weight_table[(F.crc32(ngram) % len(buckets)).cast("int")][ngram]

    return F.aggregate(
        F.filter(F.transform(ngrams, lookup_weights), F.isnotnull),
        _nested_literal(classifier.intercepts, "array<double>"),
        lambda acc, weights: F.zip_with(acc, weights, lambda a, b: a + b),
    )


def _softmax(logits: Column, temperature: Column) -> Column:
    def normalize(exp_logits: Column) -> Column:
        total = F.aggregate(exp_logits, F.lit(0.0), lambda acc, x: acc + x)
        return let(total, lambda norm: F.transform(exp_logits, lambda x: x / norm))

    def compute_probabilities(values: Column) -> Column:
        exp_logits = F.transform(
            values, lambda x: F.exp((x - F.array_max(values)) / temperature)
        )
        return let(exp_logits, normalize)

    return let(logits, compute_probabilities)


def _predict_family(classifier: Classifier, logits: Column) -> Column:
    scored_families = F.zip_with(
        _softmax(logits, F.lit(classifier.temperature)),
        F.lit(list(classifier.families)),
        lambda prob, family: F.struct(
            prob.alias("probability"), family.alias("family")
        ),
    )
    return F.array_max(F.slice(scored_families, 2, len(classifier.families)))
