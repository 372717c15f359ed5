"""Licence notice detection using a paragraph classifier confirmed by template matching. Runs entirely in the JVM.

A multinomial logistic regression over word unigrams and bigrams predicts each paragraph's licence family or
``unknown``. Its temperature and the logit offset of ``unknown`` are calibrated on held-out phrasings.
The weights are embedded in the query plan as a hash table, so paragraphs are scored map-side without shuffling text.
"""

import zlib
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_position,
    array_prepend,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    crc32,
    desc,
    exp,
    explode,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    min_by,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from racelake.llm import license_templates
from racelake.llm.license_templates import PROPRIETARY, UNKNOWN
from racelake.llm.tables import collection_literal, create_literal_df, row_key, store

# Notices are hard-wrapped, so split only after a sentence, or before a line that has no words or starts with "Field:".
PARAGRAPH_END_PATTERN = r"\n(?:[^\p{L}\p{N}]*\n|(?<=[.!?。][\"')\]]{0,2}[ \t\r]{0,3}\n)|(?=[^\p{L}\p{N}\n]*+\p{Lu}[\p{L}-]*+:))"
# Minimum length, in bigrams, of the template fragment that a paragraph can be matched against.
MIN_FRAGMENT_BIGRAMS = 6

# English stop words, used as features only in a bigram with a non-stop word.
STOP_WORDS = "a an and any are as at be by for from in is it no not of on or so that the this to was with".split()

# The scope of a negation extends to the end of its clause.
_NEGATION_PATTERN = (
    r"(?i)(?:\b(?:not|never|no\s+longer)|n['’]t)\s+(?:(?:be|been)\s+)?(?:\w+ly\s+)?"
    r"(?:(?:released|licen[cs]ed|distributed|published|available|offered|covered|governed|subject|placed|dedicated)"
    r"\s+)?(?:under|by|to|in|into|the)\b(?:(?!\b(?:but|rather|instead)\b)[^,;:.!?]|\.(?=\d))*+"
)
_CLAUSE_END_PATTERN = r"(?i)\b(?:or|and)\b|[;/]|\.\s"

_TEMPERATURES = (0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0)
_UNKNOWN_OFFSETS = (-3.0, -2.0, -1.5, -1.0, -0.5, 0.0, 0.5, 1.0, 1.5, 2.0, 3.0)


@dataclass(frozen=True)
class LicenseModel:
    """Classifier ``intercepts`` and per-n-gram ``weights``, in the order of ``families`` (``unknown`` first)."""

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    temperature: float = 1.0
    unknown_offset: float = 0.0


def train(
    spark: SparkSession,
    labelled_df: DataFrame | None = None,
    max_labelled: int = 20_000,
    max_features: int | None = None,
) -> LicenseModel:
    """Fit the classifier on the built-in examples and calibrate it on their held-out split.

    ``labelled_df`` can supply extra ``family`` and ``text`` rows. At most ``max_labelled`` are sampled by hash, and a
    fifth of those are held out for calibration. All n-grams are features, or the ``max_features`` most frequent if set.
    """
    examples = list(license_templates.iter_training_examples())
    train_df = _create_labelled_df(
        spark,
        [
            *license_templates.iter_templates(),
            *(example[:2] for example in examples if not example[2]),
        ],
    )
    calibration_df = _create_labelled_df(
        spark, (example[:2] for example in examples if example[2])
    )
    if labelled_df is not None:
        sampled_df = (
            labelled_df.select("family", "text")
            .dropna()
            .orderBy(xxhash64("text"), "family")
            .limit(max_labelled)
        )
        sampled_df = store(sampled_df)
        is_held_out = pmod(xxhash64("text"), 5) == 0
        train_df = train_df.unionByName(sampled_df.where(~is_held_out))
        calibration_df = calibration_df.unionByName(sampled_df.where(is_held_out))
    return _calibrate(
        _fit_classifier(train_df.coalesce(1), max_features), calibration_df.coalesce(1)
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    separator: str = PARAGRAPH_END_PATTERN,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Detect licence families in each paragraph, splitting documents on the ``separator`` regex.

    Returns the row's ``key``, ``doc_id``, ``paragraph_no`` (0-based), ``family``, its calibrated ``probability``, the
    ``text``, the family's closest ``template``, their ``similarity``, and whether that match ``confirmed`` the finding.
    Similarity is the fraction of bigrams in the template, or in a long enough fragment, that also occur in the text.

    Each paragraph is classified as a whole after removing negated clauses such as "not released under". If it contains
    a notice, each clause is also classified to detect additional licences. Null and empty texts have no findings, and
    long texts are not truncated. Ties go to ``unknown``, then to the family that sorts first. Findings from duplicate
    rows are deduplicated.
    """
    spark = docs.sparkSession
    paragraph_keys = ("key", "paragraph_no")
    paragraphs = docs.select(row_key("text").alias("key"), "text").select(
        "key", posexplode(split("text", separator)).alias("paragraph_no", "text")
    )
    # Few paragraphs look like a notice, and only those candidates get a second pass.
    candidates_df = _predict_families(paragraphs, model).select(
        *paragraph_keys, regexp_replace("text", _NEGATION_PATTERN, " ").alias("text")
    )
    segments = posexplode(
        array_distinct(array_prepend(split("text", _CLAUSE_END_PATTERN), col("text")))
    )
    predictions_df = _predict_families(
        candidates_df.select(*paragraph_keys, segments.alias("clause_no", "text")),
        model,
    )
    comparison_df = _with_column_evaluated_once(
        predictions_df, "pairs", _bigrams("words")
    )
    comparison_df = comparison_df.join(
        broadcast(_templates_by_family(spark)), "family", "left"
    )
    # Long notices share clauses across families, so match individual clauses against licence names only.
    eligible_templates = F.filter(
        "templates", lambda template: template["is_name"] | (col("clause_no") == 0)
    )
    best_match = array_max(transform(eligible_templates, _score_template_match))
    findings = _with_column_evaluated_once(comparison_df, "closest", best_match).select(
        "*", "closest.template", "closest.similarity"
    )
    findings = findings.withColumn(
        "confirmed", coalesce(col("similarity") >= min_similarity, lit(False))
    )
    best_finding = F.max(
        struct("confirmed", "probability", "similarity", "template", "text")
    ).alias("best")
    per_family_df = (
        findings.where("confirmed OR clause_no = 0")
        .groupBy(*paragraph_keys, "family")
        .agg(best_finding)
    )
    return store(
        per_family_df.select(
            "key", col("key.id").alias("doc_id"), "paragraph_no", "family", "best.*"
        )
    )


def document_licenses(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Summarise the confirmed findings for each row of ``docs``, including rows with null or duplicate ids.

    Returns ``doc_id``, the most probable ``license`` with its ``probability``, ``similarity`` and ``paragraph_no``,
    the sorted ``licenses``, and ``n_notices``. Many open licence notices start with "All rights reserved", so it counts
    only when the text has no other notice. Without a confirmed finding, the licence is ``unknown`` and its details are
    null. Ties in probability go to the earliest finding. Empty input returns no rows.
    """
    details = struct(
        (-col("probability")).alias("doubt"),
        "paragraph_no",
        "family",
        "probability",
        "similarity",
    )
    is_boilerplate = (
        col("template") == license_templates.LICENSE_NOTICES[PROPRIETARY][0]
    ).alias("is_formula")
    summary_df = (
        findings.where("confirmed")
        .groupBy("key", is_boilerplate)
        .agg(
            F.min(details).alias("best"),
            collect_set("family").alias("families"),
            count("*").alias("notices"),
        )
        .groupBy("key")
        .agg(min_by(struct("best", "families", "notices"), "is_formula").alias("found"))
    )
    # Materialise the summary so Spark can broadcast it if it is small, or split skewed keys otherwise.
    joined_df = docs.select("doc_id", row_key("text").alias("key")).join(
        store(summary_df), "key", "left"
    )
    return joined_df.select(
        "doc_id",
        coalesce("found.best.family", lit(UNKNOWN)).alias("license"),
        *(
            f"found.best.{field}"
            for field in ("probability", "similarity", "paragraph_no")
        ),
        coalesce(sort_array("found.families"), array()).alias("licenses"),
        coalesce("found.notices", lit(0)).alias("n_notices"),
    )


def _create_labelled_df(
    spark: SparkSession, rows: Iterable[tuple[str, str]]
) -> DataFrame:
    distinct_rows = [
        {"family": family, "text": text} for family, text in sorted(set(rows))
    ]
    return create_literal_df(spark, distinct_rows, "family string, text string")


def _words(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words_col: str) -> Column:
    n_bigrams = greatest(size(words_col) - 1, lit(0))
    bigrams = zip_with(
        F.slice(words_col, 1, n_bigrams),
        F.slice(words_col, 2, n_bigrams),
        lambda left, right: concat_ws(" ", left, right),
    )
    return array_distinct(bigrams)


def _ngrams(words_col: str) -> Column:
    return array_union(words_col, _bigrams(words_col))


def _fit_classifier(examples: DataFrame, max_features: int | None) -> LicenseModel:
    spark = examples.sparkSession
    examples = examples.withColumn("words", _words("text")).select(
        "family", _ngrams("words").alias("grams")
    )
    ngram_counts_df = (
        examples.select(explode("grams").alias("gram")).groupBy("gram").count()
    )
    has_content_word = (
        size(
            array_except(
                split("gram", " "), collection_literal(STOP_WORDS, "array<string>")
            )
        )
        > 0
    )
    vocabulary = [
        row.gram
        for row in ngram_counts_df.where(has_content_word)
        .orderBy(desc("count"), "gram")
        .collect()
    ][:max_features]
    families = [
        UNKNOWN,
        *sorted(set(examples.agg(collect_set("family")).first()[0]) - {UNKNOWN}),
    ]

    # A single word is never a notice, so add each as a negative: "mit" is also German, and "Apache" is also a people.
    unigram_negatives = [
        {"family": UNKNOWN, "grams": [word]}
        for word in _get_prefilter_words(vocabulary)
    ]
    examples = examples.unionByName(
        create_literal_df(
            spark, unigram_negatives, "family string, grams array<string>"
        )
    )
    label = (
        array_position(collection_literal(families, "array<string>"), col("family")) - 1
    )
    features_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features"
    ).transform(examples)
    lr = LogisticRegression(
        family="multinomial", regParam=2e-4, standardization=False, maxIter=50
    )
    lr_model = lr.fit(features_df.select(label.alias("label"), "features").coalesce(1))

    weights = dict(
        zip(vocabulary, lr_model.coefficientMatrix.toArray().T.round(4).tolist())
    )
    return LicenseModel(
        families, lr_model.interceptVector.toArray().round(4).tolist(), weights
    )


def _get_prefilter_words(ngrams: Iterable[str]) -> list[str]:
    """Return the sorted, distinct non-stop words in ``ngrams``. Every feature contains at least one of them."""
    return sorted(
        {word for ngram in ngrams for word in ngram.split()} - set(STOP_WORDS)
    )


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column through a generator. With a plain projection, every pushed-down filter would re-evaluate it."""
    return df.withColumn(name, explode_outer(array(expr)))


def _with_logits(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Add ``words`` and ``logits``. Texts without any feature are ``unknown`` and are filtered out early."""
    buckets = [{} for _ in model.weights]
    for ngram, weights in model.weights.items():
        buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = weights
    weight_table = collection_literal(buckets, "array<map<string,array<double>>>")
    matched_weights = array_compact(
        transform(
            _ngrams("words"),
            lambda ngram: weight_table[crc32(ngram) % len(buckets)][ngram],
        )
    )
    intercepts = collection_literal(model.intercepts, "array<double>")
    logits = aggregate(
        matched_weights,
        intercepts,
        lambda acc, weights: zip_with(acc, weights, lambda a, b: a + b),
    )
    prefilter_words_sql = ", ".join(
        f"'{word}'" for word in _get_prefilter_words(model.weights)
    )
    prefiltered_df = _with_column_evaluated_once(
        paragraphs, "words", _words("text")
    ).where(f"exists(words, word -> word IN ({prefilter_words_sql}))")
    return _with_column_evaluated_once(prefiltered_df, "logits", logits)


def _predict_families(df: DataFrame, model: LicenseModel) -> DataFrame:
    """Classify ``text``, adding ``words``, ``family`` and ``probability``, and drop rows predicted as ``unknown``."""
    scored_df = _with_column_evaluated_once(
        _with_logits(df, model),
        "odds",
        _calibrated_odds(lit(model.temperature), lit(model.unknown_offset)),
    )
    family = collection_literal(model.families, "array<string>")[
        array_position("odds", 1.0) - 1
    ]
    probability = F.round(1 / _array_sum(col("odds")), 6)
    return scored_df.withColumns({"family": family, "probability": probability}).where(
        col("odds")[0] < 1
    )


def _calibrated_odds(temperature: Column, unknown_offset: Column) -> Column:
    """Return each family's calibrated probability divided by that of the most probable family."""
    scaled_logits = transform(
        "logits",
        lambda logit, i: logit / temperature
        + when(i == 0, unknown_offset).otherwise(0),
    )
    return transform(scaled_logits, lambda logit: exp(logit - array_max(scaled_logits)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _calibrate(model: LicenseModel, calibration_df: DataFrame) -> LicenseModel:
    """Grid-search the temperature and ``unknown`` offset to minimise log loss on held-out examples."""
    grid = [
        {"temperature": temperature, "offset": offset}
        for temperature, offset in product(_TEMPERATURES, _UNKNOWN_OFFSETS)
    ]
    grid_params = inline(
        collection_literal(grid, "array<struct<temperature double, offset double>>")
    )
    trials_df = _with_logits(
        calibration_df.where(col("family").isin(model.families)), model
    ).select("*", grid_params)
    trials_df = _with_column_evaluated_once(
        trials_df, "odds", _calibrated_odds(col("temperature"), col("offset"))
    )
    true_class_odds = col("odds")[
        array_position(
            collection_literal(model.families, "array<string>"), col("family")
        )
        - 1
    ]
    loss = avg(
        -log(greatest(true_class_odds / _array_sum(col("odds")), lit(1e-12)))
    ).alias("loss")
    best_trial = min(
        trials_df.groupBy("temperature", "offset").agg(loss).collect(),
        key=lambda trial: (trial.loss, trial),
    )
    return replace(
        model, temperature=best_trial.temperature, unknown_offset=best_trial.offset
    )


def _templates_by_family(spark: SparkSession) -> DataFrame:
    templates = _create_labelled_df(
        spark, license_templates.iter_templates()
    ).withColumn("words", _words("text"))
    is_name = (
        col("text")
        .isin(*sum(license_templates.LICENSE_NAMES.values(), ()))
        .alias("is_name")
    )
    template_struct = struct("text", _bigrams("words").alias("pairs"), is_name)
    return templates.groupBy("family").agg(
        collect_list(template_struct).alias("templates")
    )


def _score_template_match(template: Column) -> Column:
    """Score a template by its bigram overlap with the row's ``pairs``. Ties go to the longer match."""
    shared_bigrams = array_intersect("pairs", template["pairs"])
    first_pos, last_pos = (
        array_position("pairs", try_element_at(shared_bigrams, lit(i))) for i in (1, -1)
    )
    n_shared = size(shared_bigrams)
    fragment_length = greatest(last_pos - first_pos + 1, lit(MIN_FRAGMENT_BIGRAMS))
    similarity = n_shared / least(size(template["pairs"]), fragment_length)
    return struct(
        similarity.alias("similarity"),
        n_shared.alias("shared"),
        template["text"].alias("template"),
    )
