"""Test exact per-bucket verification of candidate groups that transitively link dissimilar lines."""

import random
from string import ascii_lowercase

import numpy as np
import pytest

from starcast.llm import set_similarity
from starcast.llm.line_dedup import dedup_lines
from tests.llm.support import documents
from tests.llm.test_line_dedup import brute_force_line_dedup
from tests.support import assert_same_rows, assert_scalable


@pytest.mark.parametrize("n_variants", [0, 110])
def test_prefix_filtering_applies_only_to_oversized_buckets(
    spark, monkeypatch, stored_plans, n_variants
):
    monkeypatch.setattr(set_similarity, "BLOCK_WEIGHT", 3000)
    # Synthetic data: overlapping windows of a random string, plus near-duplicates of a few.
    source_text = "".join(random.Random(5).choices(ascii_lowercase, k=6000))
    texts = [source_text[start : start + 100] for start in range(0, 5900, 12)]
    texts += [f"{text}!" for text in texts[::7]] + [
        f"{texts[9]} {i}" for i in range(n_variants)
    ]
    expected = list(brute_force_line_dedup(texts))
    assert sum(n_removed for *_, n_removed in expected) == 71 + n_variants
    assert_same_rows(dedup_lines(documents(spark, texts)), expected)
    assert any("reach" in plan for plan in stored_plans) == bool(n_variants)
    assert_scalable(*stored_plans)


def test_intersection_sizes_count_rare_frequent_and_duplicate_values_once():
    rng = np.random.default_rng(1)
    rows = [rng.zipf(1.3, 40).astype(np.uint64) for _ in range(200)]
    sizes = set_similarity._intersection_sizes(
        np.concatenate(rows), np.arange(200).repeat(40), 200
    )
    sets = [set(row.tolist()) for row in rows]
    assert sizes.tolist() == [[len(left & right) for right in sets] for left in sets]
