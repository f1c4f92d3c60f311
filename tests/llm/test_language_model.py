"""Test the suffix tree language model against a dict-based reference and on held-out text."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat

from tallyfold.llm import language_model
from tallyfold.llm.language_model import (
    SuffixTreeConfig,
    score_texts,
    suffix_tree_scoring_query,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, words_of
from tests.support import listed

BOUNDARY_TOKEN = " "


class ReferenceTree:
    def __init__(self, texts, settings):
        self.counts = Counter()
        self.listed = defaultdict(list)
        self.settings = settings
        for text in texts:
            tokens = (BOUNDARY_TOKEN, *words_of(text), BOUNDARY_TOKEN)
            for n in range(1, settings.max_depth + 2):
                ends = range(max(n, 2), len(tokens) + 1)
                self.counts.update(tokens[end - n : end] for end in ends)
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.total = sum(unigram_counts) + (len(unigram_counts) + 1) / 2
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= settings.min_count:
                self.listed[ngram[:-1]].append(ngram[-1])
        self.probability = cache(self.probability)
        divergent_contexts = [
            context for context in self.listed if self.diverges(context)
        ]
        self.retained = {
            context[start:]
            for context in divergent_contexts
            for start in range(len(context))
        }

    def probability(self, context, token):
        if not context:
            return (self.counts[token,] + 0.5) / self.total
        if token in self.listed[context]:
            return (
                self.counts[*context, token] - self.settings.discount
            ) / self.counts[context]
        residual_mass, suffix_residual_mass = self.outcomes(context)[-1]
        return (
            residual_mass / suffix_residual_mass * self.probability(context[1:], token)
        )

    def outcomes(self, context):
        """Return (context, suffix) probabilities for each frequent next token, then the residual mass."""
        pairs = [
            (self.probability(context, token), self.probability(context[1:], token))
            for token in self.listed[context]
        ]
        return [*pairs, [1 - sum(column) for column in zip(*pairs)]]

    def diverges(self, context):
        kl_divergence = sum(p * math.log(p / q) for p, q in self.outcomes(context))
        gain_threshold = self.settings.min_gain * len(self.listed[context])
        return self.counts[context] * kl_divergence > gain_threshold

    def score(self, text):
        tokens = (BOUNDARY_TOKEN, *words_of(text), BOUNDARY_TOKEN)
        num_in_vocab = 0
        base_score = 0
        score = 0
        for position in range(1, len(tokens)):
            context = tokens[max(position - self.settings.max_depth, 0) : position]
            while context and context not in self.retained:
                context = context[1:]
            num_in_vocab += self.counts[tokens[position],] > 0
            base_score += math.log10(self.probability((), tokens[position]))
            score += math.log10(self.probability(context, tokens[position]))
        return len(tokens) - 1, num_in_vocab, self.tokens, base_score, score


def generate_context_dependent_text(rng):
    """Generate text in which the word after 'of the' depends on the word before that phrase."""
    phrases = [
        "King of the hill",
        "top of the morning",
        "the",
        "a b",
        f"rare{rng.randrange(300)}",
    ]
    return " ".join(rng.choices(phrases, k=rng.randrange(25)))


def test_scores_match_reference_tree(spark, no_broadcast):
    rng = random.Random(3)
    settings = SuffixTreeConfig(broadcast_share=2e-4)
    rows = [
        (doc_id, generate_context_dependent_text(rng)) for doc_id in range(300)
    ] + EDGE_CASE_ROWS
    is_held_out = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    tree = ReferenceTree(
        [text for (_, text), held_out in zip(rows, is_held_out) if not held_out],
        settings,
    )
    assert {("king", "of", "the"), ("of", "the")} <= tree.retained < tree.listed.keys()
    vocabulary = [
        "unseen",
        *(ngram[0] for ngram in list(tree.counts) if len(ngram) == 1),
    ]
    for context in [("king", "of", "the"), ("the",)]:
        assert sum(
            tree.probability(context, word) for word in vocabulary
        ) == pytest.approx(1)

    scored_rows = listed(
        score_texts(documents(spark, rows), col("doc_id") % 3 == 0, settings)
    )
    expected_rows = [
        (doc_id, held_out, *tree.score(text))
        for (doc_id, text), held_out in zip(rows, is_held_out)
    ]
    for actual, expected in zip(
        sorted(scored_rows, key=str), sorted(expected_rows, key=str), strict=True
    ):
        assert actual[:5] == expected[:5]
        assert actual[5:] == pytest.approx(expected[5:], rel=1e-9)


def test_learns_phrase_seen_four_times_in_millions_of_tokens(spark):
    filler_df = (
        spark.range(1, 901)
        .select("id", repeat(lit("a "), 10_000))
        .toDF("doc_id", "text")
    )
    phrase_df = documents(spark, [(0, "once upon some time")] * 4).select(
        "doc_id", "text"
    )
    row = score_texts(filler_df.union(phrase_df)).filter("doc_id = 0").first()
    assert row.train_tokens > 9_000_000
    assert row.score == pytest.approx(
        math.log10(3.1 / 904) + 4 * math.log10(3.1 / 4), rel=1e-9
    )


def test_broadcast_and_join_strategies_produce_identical_scores(spark):
    rng = random.Random(6)
    rows = [
        (doc_id, f"{generate_text(rng, 30, 12)} {generate_context_dependent_text(rng)}")
        for doc_id in range(200)
    ]
    tree = ReferenceTree([text for _, text in rows[:150]], SuffixTreeConfig())
    broadcast_scores, join_scores = (
        sorted(
            listed(score_texts(documents(spark, rows), col("doc_id") >= 150, settings))
        )
        for settings in (SuffixTreeConfig(), SuffixTreeConfig(broadcast_share=1))
    )
    assert broadcast_scores == join_scores
    for actual, (_, text) in zip(join_scores, rows, strict=True):
        assert actual[2:] == pytest.approx(tree.score(text), rel=1e-9)


def test_handles_empty_training_set(spark):
    assert listed(score_texts(documents(spark, []))) == []
    scored_df = score_texts(documents(spark, [(1, "two words")]), held_out=lit(True))
    assert listed(scored_df) == [(1, True, 3, 0, 0, 0, 0)]


def test_scoring_does_not_modify_caller_session_config(spark, monkeypatch):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    observed_values = set()
    original_materialize = language_model.materialize

    def record_conf(df):
        observed_values.add(
            (df.sparkSession.conf.get(conf_key), spark.conf.get(conf_key))
        )
        return original_materialize(df)

    monkeypatch.setattr(language_model, "materialize", record_conf)
    scored_df = score_texts(
        documents(spark, [(1, "two words")]), settings=SuffixTreeConfig(max_depth=1)
    )
    assert observed_values == {("true", "false")} and scored_df.sparkSession is spark


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = suffix_tree_scoring_query(spark, sample_dir).filter("held_out")
    base_score, score = held_out_df.agg(F.sum("base_score"), F.sum("score")).first()
    assert base_score < score < 0
