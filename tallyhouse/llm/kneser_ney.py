"""An unpruned, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Spark counts one order at a time, from highest to lowest. Each task aggregates a shard of n-grams,
writes it as a sorted hash array and emits the input for the next lower order: each n-gram adds
one to the continuation count of its suffix, and its own count to the statistics of its context.
Scoring memory-maps those arrays and requires no shuffle.

Texts are tokenized by lowercasing A-Z, splitting on whitespace and appending one end token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import slices, to_utf8, with_slice_results
from tallyhouse.llm.gram_counts import BLOCK_TYPE, GramCounts, hash_ngrams
from tallyhouse.llm.hash_arrays import ShardedHashTable
from tallyhouse.llm.hashing import word_hashes
from tallyhouse.llm.staging import stage_in_waves, staged
from tallyhouse.operators.numbering import number_rows
from tallyhouse.sources.scratch import new_scratch_folder

# Words never contain whitespace, so this token cannot collide with one.
_END_TOKEN = b"\n"
# Pads the context at the start of a text. ID 0 is reserved for out-of-vocabulary words.
_START_ID = 1

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Additive smoothing constant for the unigram baseline.
_BASE_SMOOTHING = 0.1

_COUNT_SLICE_BYTES = 4 << 20
_SCORE_SLICE_BYTES = 2 << 20

# Each order's shards are written in waves to limit how many blocks are shuffled at once.
_NUM_WAVES = 4
_MIN_WAVE_SHARDS = 16

_BLOCKS_SCHEMA = "shard int, block array<array<binary>>, tally array<long>"
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model. It holds only references to the arrays stored in the shared folder.

    `vocabulary` maps a word to its ID and count. `tables[n - 1]` maps an n-gram to its count and,
    below the highest order, four context statistics: the total count of its successors, and the
    number of successors with a count of 1, 2 and 3+. `root` holds these for the empty context.
    """

    vocabulary: ShardedHashTable
    tables: list[ShardedHashTable]
    discounts: list[np.ndarray]
    root: np.ndarray
    train_tokens: int
    distinct_tokens: int

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` to each document.

        `score` is the log10 probability of the whole text, and `base_score` is the same under an
        add-0.1 unigram model. A null or empty text is scored as a single end token. Scores depend
        only on the text, so duplicate rows and null IDs need no special handling.
        """
        return with_slice_results(
            docs_df, self._score_texts, [to_utf8()], _SCORES_SCHEMA, _SCORE_SLICE_BYTES
        )

    def _score_texts(self, texts: list[bytes]) -> list[np.ndarray]:
        hashes, lengths = _hash_tokens(texts)
        ids, counts = self.vocabulary.lookup(hashes).T
        offsets = np.cumsum(lengths) - lengths
        smoothed_total = self.train_tokens + _BASE_SMOOTHING * (
            self.distinct_tokens + 1
        )
        base_score = np.add.reduceat(
            np.log10((counts + _BASE_SMOOTHING) / smoothed_total), offsets
        )
        score = np.add.reduceat(np.log10(self._probabilities(ids, lengths)), offsets)
        num_known = np.add.reduceat(counts > 0, offsets, dtype=np.int64)
        return [lengths, num_known, base_score, score, 10 ** (-score / lengths)]

    def _probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute token probabilities, interpolating from the uniform distribution upwards.

        An unseen context leaves the lower-order probability unchanged.
        """
        padded, positions = _pad(ids, lengths, len(self.tables))
        probs = np.full(len(ids), 1 / (self.distinct_tokens + 1))
        context_stats, context_idx = self.root[np.newaxis], np.zeros(1, np.intp)
        for order, (table, discounts) in enumerate(zip(self.tables, self.discounts), 1):
            ngram_columns = [np.roll(padded, lag) for lag in reversed(range(order))]
            entries, entry_idx = table.lookup_distinct(hash_ngrams(ngram_columns))
            discounted = entries[:, 0] - discounts.take(entries[:, 0], mode="clip")
            backoff_mass = sum(
                discounts[count] * context_stats[:, count] for count in (1, 2, 3)
            )
            total = context_stats[:, 0].astype(float).take(context_idx)
            mass = (
                discounted.take(entry_idx.take(positions))
                + backoff_mass.take(context_idx) * probs
            )
            np.divide(mass, total, out=probs, where=total > 0)
            context_stats, context_idx = entries[:, 1:], entry_idx.take(positions - 1)
        return probs


def fit_kneser_ney(
    docs_df: DataFrame, order: int = 3, shard_tokens: int = 2_000_000
) -> KneserNeyModel:
    """Fit a model with n-grams up to `order` on the `text` column of `docs_df`.

    Every row is counted, including duplicates. There is a shard for every `shard_tokens` tokens,
    which bounds task memory at any corpus size. N-grams are partitioned by their full hash, so a
    frequent word or context causes no skew. With empty input, every token is out of vocabulary.
    """
    if order < 1:
        raise ValueError("The order must be at least one")
    spark = docs_df.sparkSession
    texts_df = docs_df.select(to_utf8().alias("text"))

    def create_table(num_entries: int, width: int) -> ShardedHashTable:
        shard_bits = max((num_entries // shard_tokens).bit_length(), 2)
        return ShardedHashTable(new_scratch_folder(spark, "ngrams"), shard_bits, width)

    by_word = texts_df.mapInArrow(_count_words, "word long, count long").groupBy("word")
    with staged(by_word.agg(F.sum("count").alias("count"))) as word_counts_df:
        vocab_size, num_tokens = word_counts_df.agg(
            F.count("*"), F.zeroifnull(F.sum("count"))
        ).first()
        vocabulary = create_table(4 * vocab_size, 2)
        _store_vocabulary(word_counts_df, vocabulary)

    tables = [
        create_table(num_tokens, 1 if n == order else 5) for n in range(1, order + 1)
    ]
    order_stats = _store_orders(
        _count_highest_order_ngrams(texts_df, vocabulary, tables[-1], order), tables
    )
    total, n1, n2, *n3_plus = order_stats[0]
    root = np.array([total, n1, n2, sum(n3_plus)])
    discounts = [estimate_discounts(*stats[1:5]) for stats in order_stats]
    return KneserNeyModel(vocabulary, tables, discounts, root, num_tokens, vocab_size)


def estimate_discounts(*count_of_counts: int) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from how many n-grams occur 1 to 4 times."""
    if all(count_of_counts):
        scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        discounts = [
            k - (k + 1) * scale * count_of_counts[k] / count_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return np.array([0, *discounts])
    return np.array([0, *_FALLBACK_DISCOUNTS])


def _hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts, and the token count of each text."""
    hashes = [word_hashes([*text.lower().split(), _END_TOKEN]) for text in texts]
    return np.concatenate(hashes), np.array([len(tokens) for tokens in hashes])


def _pad(
    ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend `order - 1` start tokens to each text. Return the padded IDs and token positions."""
    positions = np.arange(len(ids)) + np.repeat(
        np.arange(1, len(lengths) + 1) * (order - 1), lengths
    )
    dtype = np.min_scalar_type(ids.max())
    padded = np.full(len(ids) + len(lengths) * (order - 1), _START_ID, dtype)
    padded[positions] = ids
    return padded, positions


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_slice in slices(batches, _COUNT_SLICE_BYTES):
        words, counts = np.unique(
            _hash_tokens(batch_slice[0].to_pylist())[0], return_counts=True
        )
        yield pa.record_batch({"word": words.view(np.int64), "count": counts})


def _store_vocabulary(word_counts_df: DataFrame, vocabulary: ShardedHashTable) -> None:
    """Assign word IDs by descending frequency, and write the IDs and counts to `vocabulary`."""
    sortable_df = word_counts_df.withColumn("rarity", -F.col("count"))
    numbered_df = number_rows(
        sortable_df, ["rarity", "word"], "id", first=_START_ID + 1
    ).rows

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            hashes, *values = (
                column.to_numpy() for column in pa.Table.from_batches(shard_batches)
            )
            sort_indices = np.argsort(hashes.view(np.uint64))
            keys = hashes.view(np.uint64)[sort_indices]
            [(shard, _)] = vocabulary.shards(keys)
            vocabulary.write(shard, keys, [column[sort_indices] for column in values])
            yield pa.record_batch({"shard": [shard]})

    shard_col = F.shiftrightunsigned("word", 64 - vocabulary.shard_bits).cast("int")
    partitioned_df = numbered_df.select("word", "id", "count").repartitionById(
        2**vocabulary.shard_bits, shard_col
    )
    written = partitioned_df.mapInArrow(
        write_shard, "shard long"
    ).collect()  # One row per shard
    vocabulary.publish(
        word_counts_df.sparkSession, frozenset(row.shard for row in written)
    )


def _count_highest_order_ngrams(
    texts_df: DataFrame,
    vocabulary: ShardedHashTable,
    table: ShardedHashTable,
    order: int,
) -> DataFrame:
    """Return blocks of highest-order n-gram counts, pre-aggregated within each slice of text."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in slices(batches, _COUNT_SLICE_BYTES):
            hashes, lengths = _hash_tokens(batch_slice[0].to_pylist())
            padded, positions = _pad(vocabulary.lookup(hashes)[:, 0], lengths, order)
            words = [padded[positions - lag] for lag in reversed(range(order))]
            yield _to_shard_blocks(
                GramCounts.sum(words, [np.ones(len(positions), np.uint8)]), table
            )

    return texts_df.mapInArrow(count_ngrams, _BLOCKS_SCHEMA)


def _store_orders(blocks_df: DataFrame, tables: list[ShardedHashTable]) -> np.ndarray:
    """Write the tables for all orders. Return each order's total count and count-of-counts."""
    num_shards = 2 ** tables[0].shard_bits
    shards_per_wave = min(num_shards, max(num_shards // _NUM_WAVES, _MIN_WAVE_SHARDS))
    output_dfs = [blocks_df]
    for order in range(len(tables), 0, -1):
        waves = stage_in_waves(
            output_dfs, F.floor(F.col("shard") / shards_per_wave), _NUM_WAVES
        )
        output_dfs = map(partial(_store_wave, tables[:order], shards_per_wave), waves)

    order_stats = np.zeros((len(tables), 6), np.int64)
    written_shards = [set() for _ in tables]
    for output_df in output_dfs:
        for (
            shard,
            _,
            (order, *shard_stats),
        ) in output_df.collect():  # One row per order and shard
            order_stats[order - 1] += shard_stats
            written_shards[order - 1].add(shard)
    for table, shard_ids in zip(tables, written_shards):
        table.publish(blocks_df.sparkSession, frozenset(shard_ids))
    return order_stats


def _store_wave(
    tables: list[ShardedHashTable], shards: int, rows: DataFrame
) -> DataFrame:
    """Aggregate and write `shards` consecutive shards of the last table, one per task.

    Returns the blocks for the next lower order, plus the statistics for these and earlier shards.
    """
    order, table = len(tables), tables[-1]

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = chain.from_iterable(batch["block"].to_pylist() for batch in batches)
        if (ngrams := GramCounts.merge(blocks, order)) is None:
            return
        [(shard, _)] = table.shards(ngrams.keys)
        table.write(shard, ngrams.keys, ngrams.counts)
        counts = ngrams.counts[0]
        count_of_counts = np.bincount(
            np.minimum(counts, 5).astype(np.intp), minlength=6
        )
        yield _build_record_batch(
            [shard], [None], [[order, int(counts.sum()), *count_of_counts[1:].tolist()]]
        )
        if order > 1 and counts.any():
            yield _to_shard_blocks(_derive_lower_order_counts(ngrams), tables[-2])

    blocks_df = rows.filter(F.isnull("tally")).repartitionById(
        shards, F.col("shard") % shards
    )
    previous_stats_df = rows.filter(F.isnotnull("tally")).withColumn(
        "block", F.lit(None)
    )
    return blocks_df.mapInArrow(write_shard, _BLOCKS_SCHEMA).union(previous_stats_df)


def _derive_lower_order_counts(ngrams: GramCounts) -> GramCounts:
    """Compute the n-grams' contributions to suffix continuation counts and context statistics."""
    observed = ngrams.counts[0] > 0  # Padding only occurs as a context
    words = [ids[observed] for ids in ngrams.words]
    counts = ngrams.counts[0][observed]
    zeros = np.zeros(len(counts), np.uint8)
    suffix_columns = [*words[1:], zeros + 1, zeros, zeros, zeros, zeros]
    context_columns = [*words[:-1], zeros, counts, counts == 1, counts == 2, counts > 2]
    columns = [np.concatenate(pair) for pair in zip(suffix_columns, context_columns)]
    return GramCounts.sum(columns[:-5], columns[-5:])


def _to_shard_blocks(ngrams: GramCounts, table: ShardedHashTable) -> pa.RecordBatch:
    shards, spans = zip(*table.shards(ngrams.keys))
    return _build_record_batch(
        shards, [ngrams.block(span) for span in spans], [None] * len(shards)
    )


def _build_record_batch(shards, blocks, shard_stats) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.array(shards, pa.int32()),
            "block": pa.array(blocks, BLOCK_TYPE),
            "tally": pa.array(shard_stats, pa.list_(pa.int64())),
        }
    )
