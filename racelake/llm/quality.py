"""Quality rules whose thresholds adapt to each language and source. Everything here runs in the JVM.

Each signal is summarised in a quantile sketch per group. A document fails a rule if its signal lies far outside its
group's interquartile range (IQR). All thresholds are derived from the sketches rather than hard-coded per rule. Unlike
a percentile cutoff, IQR thresholds drop nothing from a clean group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from racelake.llm import sketches
from racelake.llm.tables import store

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on the ratio of two quality metrics. Flags high values, and also low ones if ``two_sided``."""

    name: str
    count: str
    per: str
    two_sided: bool = False


@dataclass(frozen=True)
class QualityPolicy:
    """Quality rules and threshold settings. Thresholds lie ``spreads`` times the IQR beyond a group's quartiles.

    A count must cross a threshold by ``deviations`` times its square root, so short texts do not fail on sampling
    noise. Each group is smoothed with a prior of ``prior_documents`` values from its language, and each language with
    as many from the corpus. Small groups therefore shrink toward their language, while large ones are barely affected.
    """

    rules: Sequence[QualityRule] = (
        QualityRule("mean_word_length", "word_chars", "n_words", two_sided=True),
        QualityRule("symbol_share", "n_symbols", "word_chars"),
        QualityRule("non_letter_share", "n_non_letters", "word_chars"),
        QualityRule("capital_share", "n_capitals", "word_chars"),
        QualityRule("duplicate_line_rate", "n_dup_lines", "n_words"),
    )
    spreads: float = 5.0
    deviations: float = 3.0
    prior_documents: int = 50


PROSE_POLICY = QualityPolicy()


def evaluate_quality(
    docs: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Evaluate the quality rules for every row of ``doc_id``, ``text``, ``lang`` and ``source``.

    Returns ``doc_id``, the five base counts from ``compute_quality_metrics``, ``base_failed`` (under 20 words, or over
    30 percent of them repeated), ``kept`` and the names of the ``failed_rules``.
    A null or empty text has no words and fails the base rule. A null language or source forms its own group.
    Texts are never truncated, and a signal exactly on a threshold passes. Duplicate rows and rows with a null id are
    each counted and evaluated. Empty input returns an empty result.
    """
    return _apply_quality_rules(compute_quality_metrics(docs), policy).select(
        "doc_id", *_BASE_COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged.

    Each row is materialized with its metrics, so only the thresholds need to be joined.
    """
    return (
        _apply_quality_rules(
            compute_quality_metrics(docs, struct("*").alias("row")), policy
        )
        .where("kept")
        .select("row.*")
    )


def compute_quality_metrics(
    docs: DataFrame, passthrough_col: Column | str = "doc_id"
) -> DataFrame:
    """Return a materialized table of each row's ``passthrough_col``, ``lang``, ``source`` and text metrics.

    Words are split on ASCII whitespace. ``word_chars`` counts code points in words, ``n_symbols`` occurrences of
    ``#*$%&|<>``, and ``n_dup_lines`` non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by an 8-gram that occurs more than once in the text.
    """
    text = coalesce("text", lit(""))
    tokenized_df = docs.select(
        passthrough_col,
        "lang",
        "source",
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        _count_characters(text, "[#*$%&|<>]").alias("n_symbols"),
        _count_characters(text, r"[^\p{L}\p{M}\s]").alias("n_non_letters"),
        _count_characters(text, r"\p{Lu}").alias("n_capitals"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    metrics_df = _with_repeat_word_count(tokenized_df).withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    return store(metrics_df.drop("words", "lines"))


def sketch_signals(
    metrics_df: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Build a sketch per ``lang``, ``source`` and ``rule``. Use ``sketches.merge`` to combine separate batches.

    Counts use add-one smoothing, so even prose with no symbols has a spread, equivalent to one symbol per document.
    """
    signals = (
        (lit(rule.name), try_divide(col(rule.count) + 1, rule.per))
        for rule in policy.rules
    )
    signals_df = metrics_df.select(
        "lang", "source", explode(create_map(*sum(signals, ()))).alias("rule", "value")
    )
    return sketches.build_sketch(signals_df, ["lang", "source", "rule"], "value")


def compute_thresholds(
    sketches_df: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Compute the ``low`` and ``high`` thresholds per ``lang``, ``source`` and ``rule``."""
    keys = ["rule"]
    smoothed_df = sketches.merge(sketches_df, keys)
    for dimension in ("lang", "source"):
        prior_df = sketches.downsample_sketches(
            smoothed_df, keys, policy.prior_documents
        )
        group_priors_df = _null_safe_left_join(
            sketches_df.select(*keys, dimension).distinct(), prior_df, keys
        )
        keys = [*keys, dimension]
        smoothed_df = sketches.merge(
            sketches_df.select(group_priors_df.columns).union(group_priors_df), keys
        )
    margin = policy.spreads * (col("upper") - col("lower"))
    return sketches.estimate_quantiles(
        smoothed_df, keys, {"lower": 0.25, "upper": 0.75}
    ).select(
        "lang",
        "source",
        "rule",
        (col("lower") - margin).alias("low"),
        (col("upper") + margin).alias("high"),
    )


def _count_characters(text: Column, character_class: str) -> Column:
    return regexp_count(text, lit(character_class)).cast("long")


def _with_repeat_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` by sorting the n-grams within each row.

    N-grams are first sorted as integers, with a hash of some of their words in the high bits and the start index in
    the low bits. Only those with matching hashes are then compared as full strings, so the count is exact.
    """
    hash_words_sql = ", ".join(
        f"words[start + {offset}]" for offset in (0, 2, 5, REPEAT_WINDOW - 1)
    )
    ngram_words_sql = ", ".join(
        f"words[start + {offset}]" for offset in range(REPEAT_WINDOW)
    )
    intermediate_exprs = {
        "keys": f"""sort_array(transform(
            slice(words, 1, greatest(size(words) - {REPEAT_WINDOW - 1}, 0)),
            (word, start) -> shiftleft(bigint(hash({hash_words_sql})), 32) | start))""",
        "candidates": """transform(
            filter(keys, (it, i) -> (it ^ get(keys, i - 1)) >> 32 = 0 OR (it ^ get(keys, i + 1)) >> 32 = 0),
            it -> int(it & 4294967295))""",
        "windows": f"sort_array(transform(candidates, start -> struct(concat_ws(' ', {ngram_words_sql}) AS text, start)))",
        "starts": """sort_array(filter(
            windows, (it, i) -> it.text = get(windows, i - 1).text OR it.text = get(windows, i + 1).text).start)""",
        "covered": f"transform(starts, (start, i) -> least(get(starts, i + 1) - start, {REPEAT_WINDOW}))",
    }
    for name, expr in intermediate_exprs.items():
        df = df.withColumn(name, F.expr(expr))
    return df.withColumn(
        "n_repeat_words", F.expr("aggregate(covered, 0L, (total, n) -> total + n)")
    ).drop(*intermediate_exprs)


def _null_safe_left_join(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join with null-safe keys. Spark broadcasts ``groups`` if small, and otherwise splits skewed partitions."""
    rows, groups = (df.withColumn("group", struct(*keys)) for df in (rows, groups))
    return rows.join(groups.drop(*keys), "group", "left").drop("group")


def _apply_quality_rules(metrics_df: DataFrame, policy: QualityPolicy) -> DataFrame:
    def flag_violation(rule: QualityRule) -> Column:
        count = col(rule.count)
        denominator = col(rule.per)
        bounds = col("fences")[rule.name]
        noise_margin = policy.deviations * sqrt(count)
        too_high = count - noise_margin > bounds["high"] * denominator
        too_low = count + noise_margin < bounds["low"] * denominator
        return when(too_high | too_low & rule.two_sided, rule.name)

    rule_thresholds_df = compute_thresholds(
        store(sketch_signals(metrics_df, policy)), policy
    )
    thresholds_by_rule = map_from_entries(
        collect_list(struct("rule", struct("low", "high")))
    )
    group_thresholds_df = store(
        rule_thresholds_df.groupBy("lang", "source").agg(
            thresholds_by_rule.alias("fences")
        )
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    failed_rules = array_compact(array(*map(flag_violation, policy.rules)))
    return _null_safe_left_join(
        metrics_df, group_thresholds_df, ["lang", "source"]
    ).withColumns(
        {
            "base_failed": base_failed,
            "failed_rules": failed_rules,
            "kept": ~base_failed & (size(failed_rules) == 0),
        }
    )
