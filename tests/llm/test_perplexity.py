"""Test the language model against exact distributions, a sequential sampler and held-out text."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import generate_text, tokenize_words
from tillwatch.llm.perplexity import PitmanYor, score_documents
from tillwatch.llm.seating import sample_table_counts, log_stirling_numbers

TEXTS_SCHEMA = "doc_id long, text string, learn boolean"
FAST_MODEL = PitmanYor(burn_in=0, samples=2)


def tokenize_with_eos(text):
    return [*tokenize_words(text), None]


def get_bigrams(text):
    return list(zip([None, *tokenize_with_eos(text)], tokenize_with_eos(text)))


class ChineseRestaurantProcess:
    """Reference Chinese restaurant process with explicit tables, resampled per customer."""

    def __init__(self, model, draw, parent=None, base=None):
        self.model = model
        self.draw = draw
        self.parent = parent
        self.base = base
        self.tables = defaultdict(list)
        self.customers = 0
        self.opened = 0

    def new_table(self, word):
        base_prob = self.parent.probability(word) if self.parent else self.base
        return (self.model.strength + self.model.discount * self.opened) * base_prob

    def probability(self, word):
        discounted_count = sum(size - self.model.discount for size in self.tables[word])
        return (discounted_count + self.new_table(word)) / (
            self.model.strength + self.customers
        )

    def seat(self, word):
        sizes = self.tables[word]
        weights = [
            *[size - self.model.discount for size in sizes],
            self.new_table(word),
        ]
        [table_index] = self.draw.choices(range(len(weights)), weights)
        if table_index == len(sizes):
            sizes.append(0)
            self.opened += 1
            if self.parent:
                self.parent.seat(word)
        sizes[table_index] += 1
        self.customers += 1

    def leave(self, word):
        sizes = self.tables[word]
        [table_index] = self.draw.choices(range(len(sizes)), sizes)
        sizes[table_index] -= 1
        self.customers -= 1
        if not sizes[table_index]:
            del sizes[table_index]
            self.opened -= 1
            if self.parent:
                self.parent.leave(word)


def test_stirling_numbers_match_weighted_partition_counts():
    # Three customers can occupy one table (one way), two tables (three ways) or three (one way).
    assert np.exp(log_stirling_numbers(3, 0.25)[3]) == pytest.approx(
        [0, 0.75 * 1.75, 3 * 0.75, 1]
    )


@pytest.mark.parametrize("customers", [2, 40, 129, 1500])
@pytest.mark.parametrize("weight", [1e-9, 0.5, 30, 400, 1e5])
def test_table_counts_match_exact_distribution(customers, weight):
    counts = np.arange(customers + 1)
    log_weights = log_stirling_numbers(customers, 0.8)[customers] + counts * math.log(
        weight
    )
    pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = pmf @ counts
    stddev = math.sqrt(pmf @ (counts - mean) ** 2)
    sampler_args = np.full(20_000, customers), np.full(20_000, weight)
    samples = sample_table_counts(*sampler_args, 0.8, np.random.default_rng(0))
    assert abs(samples.mean() - mean) <= 0.02 * mean + 0.1 * stddev
    assert samples.std() == pytest.approx(stddev, rel=0.1, abs=0.5)


def test_scores_match_sequential_gibbs_sampler(table):
    rng = random.Random(0)
    model = PitmanYor(discount=0.6, strength=3, burn_in=3, samples=6)

    def generate_walk():
        steps = rng.choices([1, 2, 3, 11], [8, 4, 1, 1], k=40)
        word_ids = [
            sum(steps[:i]) % 30 // (2 if step == 3 else 1)
            for i, step in enumerate(steps)
        ]
        return " ".join(f"w{word_id}" for word_id in word_ids)

    training = [generate_walk() for _ in range(30)]
    held_out = [generate_walk() + " novel" for _ in range(10)]
    bigrams = [pair for text in training for pair in get_bigrams(text)]
    parent = ChineseRestaurantProcess(
        model, rng, base=1 / (len({word for _, word in bigrams}) + 1)
    )
    crp_by_context = defaultdict(lambda: ChineseRestaurantProcess(model, rng, parent))
    mean_probs = Counter()
    for sweep in range(120):
        for context, word in bigrams:
            if sweep:
                crp_by_context[context].leave(word)
            crp_by_context[context].seat(word)
        for context, word in {
            pair for text in held_out if sweep >= 20 for pair in get_bigrams(text)
        }:
            mean_probs[context, word] += crp_by_context[context].probability(word) / 100

    docs = table(
        [(n, text, n >= 10) for n, text in enumerate(held_out + training)], TEXTS_SCHEMA
    )
    actual = (
        score_documents(docs, "learn", model, task_tokens=100)
        .orderBy("doc_id")
        .take(10)
    )
    expected = [
        sum(math.log10(mean_probs[pair]) for pair in get_bigrams(text))
        for text in held_out
    ]
    assert [row.score for row in actual] == pytest.approx(expected, rel=0.02)
    assert sum(row.score for row in actual) > sum(row.base_score for row in actual)


def test_token_counts_and_base_scores_for_edge_case_rows(table):
    rows = [
        (1, None, True),
        (2, "", False),
        (None, "The\tthe THÉ x", True),
        (4, "the new", None),
    ]
    rows += [(5, "a b a b a", True)] * 2 + [
        (6, generate_text(0, 50_000), True),
        (7, generate_text(1, 999), False),
    ]
    counts = Counter(
        token
        for _, text, is_training in rows
        if is_training
        for token in tokenize_with_eos(text)
    )
    docs = table(rows, TEXTS_SCHEMA, ["key", "tokens", "score", "trained"])
    actual = score_documents(docs, "learn", FAST_MODEL, task_tokens=4000).collect()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    for row in actual:
        _, text, is_training = next(
            input_row for input_row in rows if input_row[0] == row.doc_id
        )
        frequencies = [counts[token] for token in tokenize_with_eos(text)]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        assert row[1:5] == (
            bool(is_training),
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(base_score) and row.score < 0
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_empty_training_set_and_empty_input(table):
    [row] = score_documents(
        table([(1, "some words", True)], TEXTS_SCHEMA), lit(False), FAST_MODEL
    ).collect()
    assert tuple(row) == (1, False, 3, 0, 0, 0.0, 0.0, 1.0)
    assert score_documents(table([], TEXTS_SCHEMA), "learn", FAST_MODEL).collect() == []
