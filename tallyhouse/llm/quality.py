"""Document quality filtering using heuristics and a trusted-to-raw likelihood ratio.

Two multinomials over hashed unigrams and bigrams are fitted, one on trusted documents and one on
the whole corpus, as in Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023). Instead of resampling, each document's mean log ratio is compared with a threshold.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import slices, to_utf8, with_row_results
from tallyhouse.llm.hashing import rolling_hashes, word_hashes
from tallyhouse.llm.ranges import coverage_mask

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

# In nats per n-gram: a document fails when its n-grams are, by geometric mean, a third less
# likely in trusted text than in the whole corpus.
MIN_SCORE = -0.4

# Additive smoothing per bucket, in units of trusted n-grams.
_PSEUDO_COUNT = 4

# Match alphanumeric runs and punctuation runs, since punctuation often signals low-quality text.
_TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")

_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality_score double"
)


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    num_buckets: int = 1 << 17,
    max_trusted: int = 1_000_000,
) -> np.ndarray:
    """Estimate the log ratio of trusted to raw probability for each n-gram hash bucket.

    Raw counts come from all `docs`, and trusted counts from those whose `doc_id` is in `trusted`.
    Above `max_trusted` ids, a hash-based sample is used to limit the broadcast size. Both
    distributions are smoothed equally, so a bucket with few observations has a log ratio near zero.
    Null and duplicate trusted ids are ignored. Without trusted text, all log ratios are zero.
    """
    trusted_ids = trusted.select("doc_id").dropna().distinct()
    sampled_ids = trusted_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
    flagged_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids.withColumn("is_trusted", F.lit(True))), "doc_id", "left"
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, num_buckets), np.int64)
        for batch in slices(batches):
            for text, is_trusted in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                np.add.at(counts[int(is_trusted)], _hash_features(text, num_buckets), 1)
        raw_counts = counts.sum(axis=0)
        bucket_ids = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "raw": raw_counts[bucket_ids],
                "target": counts[1, bucket_ids],
            }
        )

    totals = (
        flagged_docs.select(
            to_utf8().alias("text"), F.isnotnull("is_trusted").alias("is_trusted")
        )
        .mapInArrow(count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()  # At most one row per bucket
    )
    bucket_ids, raw_counts, trusted_counts = (
        column.to_numpy() for column in totals.columns
    )
    log_ratios = np.zeros(num_buckets, np.float32)
    if trusted_counts.any():
        expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
        log_ratios[bucket_ids] = np.log(
            (trusted_counts + _PSEUDO_COUNT) / (expected_counts + _PSEUDO_COUNT)
        )
    return log_ratios


def score_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add each document's metrics, its `quality_score`, and the `base_failed` and `kept` flags.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines`
    (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in repeated
    trigrams). `base_failed` flags texts that are too short or too repetitive. This includes null
    and empty texts, which score zero. Other texts are kept if they score at least `min_score`.
    The result depends only on the text, so duplicate rows get the same result.
    """
    return with_row_results(
        docs,
        lambda text: _score_document(text, log_ratios, min_score),
        [to_utf8()],
        _QUALITY_SCHEMA,
    )


def drop_low_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` flags as `kept`, unchanged."""
    scored_docs = with_row_results(
        docs.select(F.struct("*").alias("document")),
        lambda text: _score_document(text, log_ratios, min_score),
        [to_utf8("document.text")],
        _QUALITY_SCHEMA,
    )
    return scored_docs.filter("kept").select("document.*")


def _score_document(text: bytes, log_ratios: np.ndarray, min_score: float) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_repeat_words = _count_repeated_words(words)
    base_failed = len(
        words
    ) < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * len(words)
    ngram_scores = log_ratios[_hash_features(text, len(log_ratios))]
    score = float(ngram_scores.mean(dtype=np.float64)) if len(ngram_scores) else 0.0
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
        not base_failed and score >= min_score,
        score,
    )


def _hash_features(text: bytes, num_buckets: int) -> np.ndarray:
    """Hash unigrams and bigrams into buckets. Case is preserved, since all caps signals low quality."""
    tokens = word_hashes(_TOKEN_PATTERN.findall(text))
    return (np.concatenate([tokens, rolling_hashes(tokens, 2)]) % num_buckets).astype(
        np.intp
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngram_hashes = rolling_hashes(word_hashes(words), REPEAT_WINDOW)
    _, inverse, counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    starts = np.flatnonzero(counts[inverse] > 1)
    return int(coverage_mask(len(words), starts, starts + REPEAT_WINDOW).sum())
