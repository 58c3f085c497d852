"""Tests for hierarchical token budgets and budget-based document sampling."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, xxhash64

from flowmart.llm.corpus import TRAINING_MIX
from flowmart.llm.mixing import Level, Recipe, leaf_budgets, mix_documents
from flowmart.llm.queries import training_mix
from flowmart.sources.tables import literal_table
from tests.llm.samples import read_records
from tests.support import rows

SCHEMA = "doc_id bigint, lang string, source string, tokens bigint"
LEVELS = Level("lang", {"en": 3, "de": 1}), Level("source", {"big": 2, "banned": 0})


def compute_budgets(spark, available_tokens, **recipe_options):
    leaves_df = literal_table(
        spark, [(0, *leaf, tokens) for leaf, tokens in available_tokens.items()], SCHEMA
    )
    return {
        (lang, source): budget
        for lang, source, _, budget in rows(
            leaf_budgets(leaves_df, Recipe(LEVELS, **recipe_options), col("tokens"))
        )
    }


def test_redistributes_shortfall_to_siblings_with_capacity(spark):
    available_tokens = {
        ("en", "big"): 9000,
        ("en", "a"): 30,
        ("en", None): 9000,
        ("en", "banned"): 9000,
        ("de", "a"): 9000,
    }
    assert compute_budgets(spark, available_tokens, total_tokens=1200) == dict(
        zip(available_tokens, [580, 30, 290, 0, 300])
    )


def test_propagates_remaining_shortfall_to_parent_level(spark):
    available_tokens = {
        ("en", "big"): 100,
        ("en", "a"): 50,
        ("de", "a"): 9000,
        ("de", "b"): 100,
        (None, "a"): None,
    }
    assert compute_budgets(
        spark, available_tokens, total_tokens=1200, max_epochs=2
    ) == dict(zip(available_tokens, [200, 100, 700, 200, 0]))


def test_caps_budgets_when_total_exceeds_capacity(spark):
    available_tokens = {("en", "a"): 50, ("de", "a"): 7, ("de", "banned"): 100}
    assert compute_budgets(
        spark, available_tokens, total_tokens=10**6, max_epochs=3
    ) == dict(zip(available_tokens, [150, 21, 0]))


def test_each_leaf_selects_longest_epoch_ordered_prefix_within_budget(
    spark, many_blocks
):
    rng = random.Random(3)
    leaves = [("en", "big")] * 12 + [("en", "a"), ("de", None), ("de", "banned")]
    records = [
        (doc_id, *rng.choice(leaves), rng.choice([None, 0, 5, 40, 90]))
        for doc_id in range(300)
    ]
    docs_df = literal_table(spark, records + records[:20], SCHEMA)
    recipe = Recipe(LEVELS, corpus_share=0.7, max_epochs=4, seed=5)

    sort_keys = [
        xxhash64(lit(recipe.seed), lit(epoch), xxhash64("doc_id"))
        for epoch in range(recipe.max_epochs)
    ]
    grouped_docs = (
        docs_df.groupBy("doc_id", "lang", "source")
        .agg(F.sum("tokens"), count("*"), array(sort_keys))
        .collect()
    )
    expected = Counter()
    for lang, source, _, budget in rows(
        leaf_budgets(docs_df, recipe, col("tokens")).filter("budget > 0")
    ):
        leaf_docs = [
            doc for doc in grouped_docs if (doc.lang, doc.source) == (lang, source)
        ]
        for epoch, _, doc in sorted(
            (epoch, doc[-1][epoch], doc)
            for epoch in range(recipe.max_epochs)
            for doc in leaf_docs
        ):
            if (budget := budget - (doc[3] or 0)) < 0:
                break
            expected[doc.doc_id, epoch] = doc[4]

    assert (
        Counter(
            rows(
                mix_documents(
                    docs_df.repartition(5), recipe, col("tokens"), ["doc_id"]
                ),
                "doc_id",
                "epoch",
            )
        )
        == expected
    )
    assert max(epoch for _, epoch in expected) > 1


def test_training_mix_meets_token_budget_and_domain_weights(spark, data_dir):
    token_budget = TRAINING_MIX.corpus_share * sum(
        len(doc["text"].split()) for doc in read_records(data_dir)
    )
    tokens_by_domain = dict(
        training_mix(spark, data_dir).groupBy("domain").sum("n_tokens").collect()
    )
    assert 0.85 * token_budget < sum(tokens_by_domain.values()) <= token_budget
    shares = {
        domain: tokens / sum(tokens_by_domain.values())
        for domain, tokens in tokens_by_domain.items()
    }
    assert shares == pytest.approx(TRAINING_MIX.levels[0].weights, abs=0.03)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        Level("lang", {"en": -1})
