"""Score documents with a hierarchical Pitman-Yor bigram model of the corpus.

This is the model of Teh, "A hierarchical Bayesian language model based on Pitman-Yor processes"
(2006). In Chinese restaurant process terms, every word has a restaurant whose customers are the
tokens that follow it. Each table there sends one customer to the shared parent restaurant, whose
base distribution is uniform over the vocabulary and one unknown word. Gibbs sampling draws the
seating arrangements, and a token's probability is the mean of its predictive probabilities over
the sweeps after burn-in.

No counts are pruned, and neither the vocabulary nor the bigrams are collected or broadcast. The
data is partitioned in three ways, with packed arrays shuffled between them:

* a *block* holds the tokens of a few megabytes of documents;
* a *vocabulary shard* (``shelves``) holds one hash bucket of words, with their restaurant totals;
* a *bigram partition* (``cells``) holds one hash bucket of bigrams, and resamples their tables.

Each block pre-aggregates its words and bigrams, so it emits each only once, and the restaurant of a
frequent word is spread over all bigram partitions. The driver collects only a few totals per shard
and sweep.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from tillwatch.functions.columns import ColumnOrName, as_column, alias_columns
from tillwatch.llm.arrays import lengths_to_offsets, iter_chunks, mix64, split_words
from tillwatch.llm.parcels import (
    MESSAGE_SCHEMA,
    ReceivedMessages,
    pack_arrays,
    gather_replies,
    scatter_messages,
    unpack_arrays,
)
from tillwatch.llm.seating import sample_new_table_weights, sample_table_counts
from tillwatch.llm.steps import Materializer, materialize, temporary_tables
from tillwatch.operators.frames import union_by_name

# The end-of-sequence (EOS) token. It ends a document and is also the context of its first token.
_EOS_ID = 0
# Sentinel receiver for messages that hold the sender's own state, such as its table counts.
_LOCAL_STATE_RECEIVER = -1


@dataclass(frozen=True)
class PitmanYor:
    """The prior shared by all restaurants, and the numbers of burn-in and sampling sweeps."""

    discount: float = 0.8
    strength: float = 10.0
    burn_in: int = 4
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.discount < 1:
            raise ValueError("discount must lie between 0 and 1")
        if self.strength <= 0 or self.samples < 1 or self.burn_in < 0:
            raise ValueError(
                "strength and samples must be positive, and burn_in not negative"
            )

    def predict(self, customers, tables, total_customers, total_tables, parent_prob):
        """Return a word's probability from its counts, restaurant totals and parent probability."""
        backoff_weight = self.strength + self.discount * total_tables
        discounted_count = customers - self.discount * tables
        return (discounted_count + backoff_weight * parent_prob) / (
            self.strength + total_customers
        )


class _SamplerState(NamedTuple):
    """The state after a sweep: bigram partition messages, shard rows and totals per shard."""

    sweep: int
    reports: DataFrame
    shelves: DataFrame
    totals: dict[int, tuple[int, int, int]]

    def overall(self) -> tuple[int, int, int]:
        """Return the word, customer and table totals of the parent restaurant."""
        return tuple(map(sum, zip((0, 0, 0), *self.totals.values())))


def score_documents(
    docs: DataFrame,
    train_filter: ColumnOrName,
    model: PitmanYor = PitmanYor(),
    text_col: str = "text",
    id_col: str = "doc_id",
    task_tokens: int = 1 << 20,
) -> DataFrame:
    """Train on the rows where ``train_filter`` is true, and score the full text of every row.

    Tokens are the words, ASCII-lowercased and identified by 64-bit hashes, plus one EOS token.
    Returns one row per input row:

    * ``doc_id``, and whether the model was ``trained`` on it;
    * ``n_tokens``, of which ``n_known`` occur among the ``train_tokens`` training tokens;
    * ``score``, the text's log10 probability, and its ``perplexity`` per token;
    * ``base_score``, the log10 probability under a unigram model with add-one smoothing.

    A null or empty text is just the EOS token, and a null ``train_filter`` counts as false. Ids are
    passed through, so they may be null or duplicated, and duplicate rows count each time. Without
    training rows every token is the unknown word and scores 0. Other columns are ignored, and an
    empty input gives an empty result.

    ``task_tokens`` bounds the memory of a task, at about 200 times its value. Keep it above ten
    times the square root of the corpus token count, and Spark's Arrow batches large enough to fill
    it, or the messages become too small to be efficient. Like the seed, it and the number of cores
    affect the random draws.
    """
    spark = docs.sparkSession
    is_train = coalesce(as_column(train_filter), lit(False))
    texts = docs.select(alias_columns(doc_id=id_col, trained=is_train, text=text_col))
    with temporary_tables(spark) as persist:
        blocks = persist(_tokenize(texts, task_tokens))
        sums = blocks.agg(
            F.sum("n_words"), F.sum("n_tokens"), F.sum("n_trained")
        ).first()
        n_block_words, n_tokens, train_tokens = (value or 0 for value in sums)
        n_shards, n_partitions = (
            max(spark.sparkContext.defaultParallelism, math.ceil(size / task_tokens))
            for size in (n_block_words, n_tokens)
        )
        with temporary_tables(spark) as persist_model:
            vocab_messages = persist_model(_assign_word_ids(blocks, n_shards))
            vocabulary = _select_local_state(vocab_messages)
            word_ids = _select_outgoing_messages(vocab_messages)
            cells = persist_model(_count_bigrams(blocks, word_ids, n_partitions))
            samples = _run_gibbs_sampler(
                vocabulary, cells, model, n_shards, persist_model
            )
            replies_by_kind = {
                "words": _lookup_word_stats(word_ids, samples, n_shards),
                "pairs": _lookup_bigram_stats(cells, samples),
                "ids": word_ids,
            }
            tagged = [
                df.withColumn("kind", lit(kind)) for kind, df in replies_by_kind.items()
            ]
            replies = persist(union_by_name(tagged))
        parent_totals = [sample.overall() for sample in samples]
        scores = _score_blocks(
            blocks, replies, model, parent_totals, train_tokens, n_shards, n_partitions
        )
        perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
        return materialize(scores.withColumn("perplexity", perplexity))


def _tokenize(docs: DataFrame, task_tokens: int) -> DataFrame:
    """Tokenize documents into one row per block, whose ``tokens`` index its local ``words``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, 8 * task_tokens):
            words = split_words(batch["text"])
            tokens = np.insert(words.indexes + 1, np.cumsum(words.per_text), _EOS_ID)
            lengths = words.per_text + 1
            is_train = batch["trained"].to_numpy(zero_copy_only=False)
            hashes = np.insert(words.hashes, _EOS_ID, 0)
            counts = np.bincount(
                tokens[np.repeat(is_train, lengths)], minlength=len(hashes)
            )
            sizes = dict(
                n_words=len(hashes), n_tokens=len(tokens), n_trained=int(counts.sum())
            )
            row = _single_row_table(
                tokens=pack_arrays(tokens, lengths, is_train),
                words=pack_arrays(hashes, counts),
                **sizes,
            )
            ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
            yield from row.append_column("doc_ids", ids).to_batches()

    schema = f"""
        tokens binary, words binary, n_words long, n_tokens long, n_trained long,
        doc_ids array<{dict(docs.dtypes)["doc_id"]}>
    """
    return docs.mapInArrow(tokenize, schema).withColumn(
        "key", monotonically_increasing_id()
    )


def _assign_word_ids(blocks: DataFrame, n_shards: int) -> DataFrame:
    """Return messages with each block's global word ids, and each shard's counts as local state.

    A word's id is its index within its shard times the number of shards, plus the shard id.
    """

    def emit_words(block_id: int, words: pa.Scalar) -> pa.Table:
        hashes, counts = unpack_arrays(words)
        return scatter_messages(
            block_id, hashes % n_shards, hashes, counts, np.arange(len(hashes))
        )

    def assign_ids(key: tuple, messages: pa.Table) -> pa.Table:
        shard_id = key[0].as_py()
        received = ReceivedMessages(messages, 3)
        hashes, counts, local_ids = received.columns
        indices = np.unique(hashes, return_inverse=True)[1]
        totals = _sum_by(indices, counts)
        local_state = scatter_messages(
            shard_id, np.full(len(totals), _LOCAL_STATE_RECEIVER), totals
        )
        return pa.concat_tables(
            [
                received.reply(shard_id, local_ids, indices * n_shards + shard_id),
                local_state,
            ]
        )

    word_messages = _flat_map_rows(blocks.select("key", "words"), emit_words)
    return word_messages.groupBy("receiver").applyInArrow(assign_ids, MESSAGE_SCHEMA)


def _count_bigrams(
    blocks: DataFrame, word_ids: DataFrame, n_partitions: int
) -> DataFrame:
    """Return each partition's repeated bigrams (``dishes``) and the blocks' requests (``asked``).

    A bigram seen once always has exactly one table, so it needs no state. Each requested bigram is
    encoded as a slot: its training count if that is 0 or 1, or else 2 plus its index in ``dishes``.
    """

    def emit_bigrams(block_id: int, row: pa.Table, messages: pa.Table) -> pa.Table:
        tokens, lengths, is_train = unpack_arrays(row["tokens"][0])
        ids = _get_block_word_ids(messages)
        contexts, words, indices = _distinct_bigrams(tokens, ids)
        counts = _sum_by(indices, np.repeat(is_train, lengths))
        contexts, words = ids[contexts], ids[words]
        return scatter_messages(
            block_id,
            _bigram_partition_id(contexts, words, n_partitions),
            contexts,
            words,
            counts,
        )

    def aggregate_counts(key: tuple, messages: pa.Table) -> pa.Table:
        received = ReceivedMessages(messages, 3)
        contexts, words, counts = received.columns
        base = int(words.max()) + 1
        context_ids, context_indices = np.unique(contexts, return_inverse=True)
        bigrams, indices = np.unique(
            context_indices * base + words, return_inverse=True
        )
        totals = _sum_by(indices, counts)
        is_repeated = totals > 1
        slots = np.where(is_repeated, 1 + np.cumsum(is_repeated), totals)[indices]
        all_ids = np.concatenate(
            [context_ids[bigrams[is_repeated] // base], bigrams[is_repeated] % base]
        )
        ids, local_ids = np.unique(all_ids, return_inverse=True)
        payload = pack_arrays(ids, *np.split(local_ids, 2), totals[is_repeated])
        return _single_row_table(
            key=key[0].as_py(),
            dishes=payload,
            asked=pack_arrays(*received.layout(), slots),
        )

    bigram_messages = _cogroup_with_messages(
        blocks.select("key", "tokens"), word_ids, emit_bigrams
    )
    schema = "key long, dishes binary, asked binary"
    return bigram_messages.groupBy("receiver").applyInArrow(aggregate_counts, schema)


def _run_gibbs_sampler(
    vocabulary: DataFrame,
    cells: DataFrame,
    model: PitmanYor,
    n_shards: int,
    persist: Materializer,
) -> list[_SamplerState]:
    """Run the Markov chain, and ``persist`` and return the states sampled after burn-in."""

    def run_sweep(
        previous: _SamplerState | None, materializer: Materializer
    ) -> _SamplerState:
        reports = materializer(_sample_bigram_tables(cells, previous, model, n_shards))
        shards = materializer(
            _sample_parent_tables(vocabulary, reports, previous, model)
        )
        totals = dict(sorted(shards.select("key", "totals").collect()))
        return _SamplerState(
            previous.sweep + 1 if previous else 0, reports, shards, totals
        )

    with temporary_tables(cells.sparkSession) as persist_burn_in:
        state = run_sweep(None, persist_burn_in)
        for _ in range(model.burn_in):
            state = run_sweep(state, persist_burn_in)
        samples = [run_sweep(state, persist)]
    while len(samples) < model.samples:
        samples.append(run_sweep(samples[-1], persist))
    return samples


def _sample_bigram_tables(
    cells: DataFrame, previous: _SamplerState | None, model: PitmanYor, n_shards: int
) -> DataFrame:
    """Sample the table count of every bigram; the chain starts with one table each.

    Each partition reports how many customers joined an occupied table, by context and by word.
    """
    sweep = previous.sweep + 1 if previous else 0

    def sample_partition(
        partition_id: int, payload: pa.Scalar, messages: pa.Table | None = None
    ) -> pa.Table:
        ids, contexts, words, customers = unpack_arrays(payload)
        tables = np.ones_like(customers)
        if messages is not None:
            replies = gather_replies(messages, ids % n_shards, 2).astype(np.uint32)
            new_table_weights, parent_probs = replies.view(np.float32).astype(
                np.float64
            )
            rng = np.random.default_rng([model.seed, sweep, 0, partition_id])
            weights = np.maximum(
                new_table_weights[contexts] * parent_probs[words], 1e-100
            )
            tables = sample_table_counts(customers, weights, model.discount, rng)
        joined_counts = [
            _sum_by(groups, customers - tables, len(ids))
            for groups in (contexts, words)
        ]
        local_state = scatter_messages(
            partition_id, np.full(len(tables), _LOCAL_STATE_RECEIVER), tables
        )
        return pa.concat_tables(
            [
                scatter_messages(
                    partition_id, ids % n_shards, ids // n_shards, *joined_counts
                ),
                local_state,
            ]
        )

    def resample_partition(
        partition_id: int, row: pa.Table, messages: pa.Table
    ) -> pa.Table:
        return sample_partition(partition_id, row["dishes"][0], messages)

    bigrams = cells.select("key", "dishes")
    if previous is None:
        return _flat_map_rows(bigrams, sample_partition)
    return _cogroup_with_messages(
        bigrams, _sample_weights(previous, model), resample_partition
    )


def _sample_weights(state: _SamplerState, model: PitmanYor) -> DataFrame:
    """Sample new-table weights and parent probabilities, and send them to the bigram partitions.

    The probabilities are Dirichlet-distributed, sampled first across shards and then within each.
    """
    sweep, (n_words, _, n_tables) = state.sweep, state.overall()
    base_mass = (model.strength + model.discount * n_tables) / (n_words + 1)
    shapes = [
        n * base_mass + c - model.discount * t for n, c, t in state.totals.values()
    ]
    gamma_draws = np.random.default_rng([model.seed, sweep, 1]).standard_gamma(
        [*shapes, base_mass]
    )
    shard_probs = dict(zip(state.totals, gamma_draws / gamma_draws.sum()))

    def sample_shard(shard_id: int, row: pa.Table, messages: pa.Table) -> pa.Table:
        counts, context_tables, customers, tables = unpack_arrays(row["data"][0])
        rng = np.random.default_rng([model.seed, sweep, 2, shard_id])
        new_table_weights = sample_new_table_weights(
            context_tables, model.discount, model.strength, rng
        )
        mass = rng.standard_gamma(
            (counts > 0) * base_mass + customers - model.discount * tables
        )
        parent_probs = shard_probs[shard_id] * mass / (mass.sum() or 1)
        received = ReceivedMessages(messages, 1)
        requested = [
            values[received.columns[0]].astype(np.float32)
            for values in (new_table_weights, parent_probs)
        ]
        return received.reply(
            shard_id, *[values.view(np.uint32) for values in requested]
        )

    return _cogroup_with_messages(
        state.shelves.select("key", "data"),
        _select_outgoing_messages(state.reports),
        sample_shard,
    )


def _sample_parent_tables(
    vocabulary: DataFrame,
    reports: DataFrame,
    previous: _SamplerState | None,
    model: PitmanYor,
) -> DataFrame:
    """Aggregate the bigram partitions' reports by word, and sample the parent's table counts."""
    sweep, weight = 0, None
    if previous is not None:
        sweep, (n_words, _, n_tables) = previous.sweep + 1, previous.overall()
        rng = np.random.default_rng([model.seed, sweep, 3])
        weight = sample_new_table_weights(
            n_tables, model.discount, model.strength, rng
        ) / (n_words + 1)

    def resample_shard(shard_id: int, row: pa.Table, messages: pa.Table) -> pa.Table:
        # Every token is the context of exactly one token, so word and context counts are equal.
        (counts,) = unpack_arrays(row["data"][0])
        indices, *joined_counts = ReceivedMessages(messages, 3).columns
        context_tables, customers = (
            counts - _sum_by(indices, values, len(counts)) for values in joined_counts
        )
        tables = np.minimum(customers, 1)
        if weight is not None:
            rng = np.random.default_rng([model.seed, sweep, 4, shard_id])
            tables = sample_table_counts(
                customers, np.full(len(counts), weight), model.discount, rng
            )
        totals = [int(values.sum()) for values in (counts > 0, customers, tables)]
        return _single_row_table(
            key=shard_id,
            data=pack_arrays(counts, context_tables, customers, tables),
            totals=totals,
        )

    schema = "key long, data binary, totals array<long>"
    return _cogroup_with_messages(
        vocabulary, _select_outgoing_messages(reports), resample_shard, schema
    )


def _lookup_word_stats(
    word_ids: DataFrame, samples: list[_SamplerState], n_shards: int
) -> DataFrame:
    """Look up the training counts of each block's words, plus three state columns per sample."""

    def lookup(shard_id: int, rows: pa.Table, messages: pa.Table) -> pa.Table:
        received = ReceivedMessages(messages, 2)
        indices = received.columns[1] // n_shards
        states = [unpack_arrays(payload) for payload in rows.sort_by("sweep")["data"]]
        columns = [states[0][0], *[column for state in states for column in state[1:]]]
        return received.reply(shard_id, *[column[indices] for column in columns])

    requests = word_ids.select(
        alias_columns(sender="receiver", receiver="sender", data="data")
    )
    states = union_by_name(
        sample.shelves.withColumn("sweep", lit(sample.sweep)) for sample in samples
    )
    return _cogroup_with_messages(states.drop("totals"), requests, lookup)


def _lookup_bigram_stats(cells: DataFrame, samples: list[_SamplerState]) -> DataFrame:
    """Look up each block's bigrams: customers, and customers minus tables summed over samples."""

    def lookup(partition_id: int, row: pa.Table, messages: pa.Table) -> pa.Table:
        customers = unpack_arrays(row["dishes"][0])[-1]
        joined_counts = sum(
            (customers - unpack_arrays(payload)[0] for payload in messages["data"]),
            0 * customers,
        )
        block_ids, lengths, slots = unpack_arrays(row["asked"][0])
        columns = (
            np.append([0, 1], customers)[slots],
            np.append([0, 0], joined_counts)[slots],
        )
        return scatter_messages(partition_id, np.repeat(block_ids, lengths), *columns)

    table_counts = union_by_name(
        _select_local_state(sample.reports) for sample in samples
    ).withColumnRenamed("key", "receiver")
    return _cogroup_with_messages(cells, table_counts, lookup)


def _score_blocks(
    blocks: DataFrame,
    replies: DataFrame,
    model: PitmanYor,
    parent_totals: list[tuple[int, int, int]],
    train_tokens: int,
    n_shards: int,
    n_partitions: int,
) -> DataFrame:
    n_words = parent_totals[0][0]

    def score_block(block_id: int, row: pa.Table, messages: pa.Table) -> pa.Table:
        def filter_by_kind(kind: str) -> pa.Table:
            return messages.filter(pc.equal(messages["kind"], kind))

        tokens, lengths, is_train = unpack_arrays(row["tokens"][0])
        ids = _get_block_word_ids(filter_by_kind("ids"))
        contexts, words, indices = _distinct_bigrams(tokens, ids)
        counts, *states = gather_replies(
            filter_by_kind("words"), ids % n_shards, 1 + 3 * len(parent_totals)
        )
        partition_ids = _bigram_partition_id(ids[contexts], ids[words], n_partitions)
        customers, joined_counts = gather_replies(
            filter_by_kind("pairs"), partition_ids, 2
        )

        # Predictions are linear in a bigram's table count, so its mean can be used in every sample.
        mean_tables = customers - joined_counts / len(parent_totals)
        context_counts = counts[contexts]
        prob_sum = 0
        for i, (_, total_customers, total_tables) in enumerate(parent_totals):
            context_tables, *parent_counts = states[3 * i : 3 * i + 3]
            parent_probs = model.predict(
                *parent_counts, total_customers, total_tables, 1 / (n_words + 1)
            )
            prob_sum += model.predict(
                customers,
                mean_tables,
                context_counts,
                context_tables[contexts],
                parent_probs[words],
            )

        def sum_by_document(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])

        unigram_log_probs = np.log10((counts + 1) / (train_tokens + n_words + 1))
        scores = {
            "doc_id": row["doc_ids"][0].values,
            "trained": is_train.astype(bool),
            "n_tokens": lengths,
            "n_known": sum_by_document(np.minimum(counts, 1)[tokens]),
            "train_tokens": np.full(len(lengths), train_tokens),
            "base_score": sum_by_document(unigram_log_probs[tokens]),
            "score": sum_by_document(np.log10(prob_sum / len(parent_totals))[indices]),
        }
        return pa.table(scores)

    schema = f"""
        doc_id {blocks.schema["doc_ids"].dataType.elementType.simpleString()}, trained boolean,
        n_tokens long, n_known long, train_tokens long, base_score double, score double
    """
    return _cogroup_with_messages(
        blocks.select("key", "tokens", "doc_ids"), replies, score_block, schema
    )


def _get_block_word_ids(messages: pa.Table) -> np.ndarray:
    local_ids, ids = ReceivedMessages(messages, 2).columns
    return ids[np.argsort(local_ids)]


def _distinct_bigrams(tokens: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return distinct bigrams' contexts and words in id order, and each token's bigram index."""
    id_order = np.argsort(ids)
    ranks = np.argsort(id_order)[tokens]
    # A block ends with an EOS token, which the roll makes the context of its first token.
    bigrams, indices = np.unique(np.roll(ranks, 1) << 32 | ranks, return_inverse=True)
    return id_order[bigrams >> 32], id_order[bigrams.astype(np.uint32)], indices


def _bigram_partition_id(
    contexts: np.ndarray, words: np.ndarray, n_partitions: int
) -> np.ndarray:
    hashes = mix64(mix64(contexts.view(np.uint64)) + words.view(np.uint64))
    return (hashes % np.uint64(n_partitions)).view(np.int64)


def _sum_by(groups: np.ndarray, values: np.ndarray, size: int = 0) -> np.ndarray:
    return np.bincount(groups, values, size).astype(np.int64)


def _single_row_table(**cells: object) -> pa.Table:
    return pa.Table.from_pylist([cells])


def _select_local_state(messages: DataFrame) -> DataFrame:
    return messages.filter(col("receiver") == _LOCAL_STATE_RECEIVER).select(
        alias_columns(key="sender", data="data")
    )


def _select_outgoing_messages(messages: DataFrame) -> DataFrame:
    return messages.filter(col("receiver") != _LOCAL_STATE_RECEIVER)


def _flat_map_rows(
    df: DataFrame, handler: Callable[[int, pa.Scalar], pa.Table]
) -> DataFrame:
    """Apply ``handler`` to every (key, binary payload) row and return the resulting messages."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, payload in zip(*batch.columns):
                yield from handler(key.as_py(), payload).to_batches()

    return df.mapInArrow(map_batches, MESSAGE_SCHEMA)


def _cogroup_with_messages(
    df: DataFrame,
    messages: DataFrame,
    handler: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Call ``handler`` with every ``key`` of ``df``, its rows and the messages addressed to it."""
    cogrouped = df.groupBy("key").cogroup(messages.groupBy("receiver"))
    return cogrouped.applyInArrow(
        lambda key, left, right: handler(key[0].as_py(), left, right), schema
    )
