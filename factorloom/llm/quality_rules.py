"""Quality filtering by length, repetition and likelihood ratio against trusted text.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted on trusted
documents and another on the raw corpus (Xie et al., 2023). A document's score is its mean log ratio
per n-gram. All logic uses native Spark expressions, and no text is shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from factorloom.functions.numbers import constant_array
from factorloom.llm.tables import row_as_struct
from factorloom.llm.words import WORD_PATTERN, evaluate_once, text_or_empty, split_words

# Tokenize punctuation separately. Attached to words, symbol noise would hash evenly across buckets.
_TOKEN = r"[^\s\p{Punct}]+|\p{Punct}+"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Text that is equally likely in both corpora scores 0. `min_log_ratio` is slightly below 0 so
    that a corpus as clean as the trusted text does not lose half of its documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.15


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, n_buckets: int = 16_384, smoothing: float = 20.0
) -> list[float]:
    """Estimate log P(bucket | trusted) - log P(bucket | raw) from all n-grams in both inputs.

    Raw counts are scaled to the trusted total before `smoothing` is added to both, so low-count
    buckets get a log ratio near 0. If either input has no words, all log ratios are 0.
    """
    trusted_counts = _count_buckets(trusted, n_buckets)
    raw_counts = _count_buckets(raw, n_buckets)
    if not trusted_counts or not raw_counts:
        return [0.0] * n_buckets
    scale = sum(trusted_counts.values()) / sum(raw_counts.values())
    return [
        math.log(trusted_counts.get(bucket, 0) + smoothing)
        - math.log(raw_counts.get(bucket, 0) * scale + smoothing)
        for bucket in range(n_buckets)
    ]


def evaluate_quality_rules(
    docs: DataFrame, log_ratios: Sequence[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return doc_id, quality metrics and pass/fail flags for each row.

    `word_chars` counts code points in words, `n_symbols` the characters #*$%&|<>, `n_dup_lines`
    the lines that contain a word and duplicate an earlier line, and `n_repeat_words` the words
    covered by a repeated trigram. `base_failed` flags texts that are too short or too repetitive;
    `kept` also requires `log_ratio` to meet the threshold. A null or empty text has all metrics at
    0 and is too short. Duplicate rows get identical results, and empty input returns no rows.
    Other columns are ignored, regardless of name. Each task holds one text in memory at a time,
    plus a few arrays proportional to its word count.
    """
    return _apply_rules(docs, col("doc_id"), log_ratios, rules)


def filter_by_quality(
    docs: DataFrame, log_ratios: Sequence[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality_rules`, with all their original columns."""
    return (
        _apply_rules(docs, row_as_struct(), log_ratios, rules)
        .where("kept")
        .select("row.*")
    )


def _apply_rules(
    docs: DataFrame,
    passthrough_col: Column,
    log_ratios: Sequence[float],
    rules: QualityRules,
) -> DataFrame:
    text = col("text")
    words = col("words")
    keys = col("keys")
    df = docs.select(passthrough_col, text_or_empty().alias("text"))
    df = df.withColumn("words", evaluate_once(split_words(text)))
    df = df.withColumn("keys", evaluate_once(_trigram_keys(words)))
    # Kept separate from any lambda expression, the sort uses codegen and operates on primitives.
    df = df.withColumn("keys", evaluate_once(sort_array(keys)))
    df = df.withColumn(
        "triples", evaluate_once(_candidate_duplicate_trigrams(words, keys))
    )
    df = df.withColumn("tokens", evaluate_once(_tokenize(text)))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _repeated_word_count(col("triples")),
    }
    metrics = struct(
        *[count.cast("long").alias(name) for name, count in counts.items()],
        _mean_log_ratio(col("tokens"), log_ratios).alias("log_ratio"),
    )
    key = df.columns[0]
    metrics_df = df.select(key, evaluate_once(metrics).alias("all")).select(
        key, "all.*"
    )

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passed = ~base_failed & (col("log_ratio") >= rules.min_log_ratio)
    return metrics_df.select(
        key,
        *counts,
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        "log_ratio",
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN), 0)


def _ngram_buckets(token: Column, next_token: Column, n_buckets: int) -> list[Column]:
    """Return a token's unigram and bigram buckets. The last token's unigram is counted twice."""
    return [
        pmod(F.hash(*ngram), lit(n_buckets)) for ngram in ([token], [token, next_token])
    ]


def _count_buckets(docs: DataFrame, n_buckets: int) -> dict[int, int]:
    """Count n-grams per bucket. At most `n_buckets` rows are shuffled per task or collected."""
    tokenized = docs.select(evaluate_once(_tokenize(text_or_empty())).alias("tokens"))
    exploded = tokenized.select("tokens", posexplode("tokens").alias("place", "token"))
    next_token = get("tokens", col("place") + 1)
    bucket = explode(array(*_ngram_buckets(col("token"), next_token, n_buckets)))
    return dict(
        exploded.select(bucket.alias("bucket")).groupBy("bucket").count().collect()
    )


def _mean_log_ratio(tokens: Column, log_ratios: Sequence[float]) -> Column:
    lookup = constant_array([round(ratio, 4) for ratio in log_ratios], "double")

    def score_token(token: Column, next_token: Column) -> Column:
        unigram_bucket, bigram_bucket = _ngram_buckets(
            token, next_token, len(log_ratios)
        )
        return get(lookup, unigram_bucket) + get(lookup, bigram_bucket)

    ratios = zip_with(tokens, F.slice(tokens, 2, size(tokens)), score_token)
    total = aggregate(ratios, lit(0.0), lambda acc, ratio: acc + ratio)
    return total / greatest(2 * size(tokens), lit(1))


def _trigram_keys(words: Column) -> Column:
    """Return a sort key per word: its trigram hash in the high 32 bits, its position in the low 32.

    Integers sort much faster than strings, and hash collisions between distinct trigrams are rare.
    """

    def pack_key(word: Column, pos: Column) -> Column:
        trigram_hash = xxhash64(word, get(words, pos + 1), get(words, pos + 2))
        return shiftleft(trigram_hash, 32).bitwiseOR(pos)

    return transform(words, pack_key)


def _candidate_duplicate_trigrams(words: Column, sorted_keys: Column) -> Column:
    """Return the trigrams that share a hash, with positions, sorted so duplicates are adjacent.

    The last two trigrams of a text are padded with nulls, so they never compare equal.
    """

    def has_duplicate_hash(key: Column, index: Column) -> Column:
        before, after = (
            shiftright(get(sorted_keys, index + offset), 32) for offset in (-1, 1)
        )
        return (shiftright(key, 32) == before) | (shiftright(key, 32) == after)

    def to_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(2**31 - 1).cast("int")
        word_cols = [get(words, pos + i).alias(name) for i, name in enumerate("abc")]
        return struct(*word_cols, pos.alias("place"))

    return sort_array(transform(F.filter(sorted_keys, has_duplicate_hash), to_trigram))


def _repeated_word_count(trigrams: Column) -> Column:
    def equals_previous(index: Column) -> Column:
        current = get(trigrams, index)
        previous = get(trigrams, index - 1)
        return (
            (current.a == previous.a)
            & (current.b == previous.b)
            & (current.c == previous.c)
        )

    def covered_positions(index: Column) -> Column:
        starts = [get(trigrams, i).place for i in (index - 1, index)]
        return array(*[start + offset for start in starts for offset in range(3)])

    repeat_indices = F.filter(sequence(lit(1), size(trigrams)), equals_previous)
    return size(array_distinct(flatten(transform(repeat_indices, covered_positions))))
