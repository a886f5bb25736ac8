"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations
from unittest.mock import patch

import pytest

from footfall.llm.jaccard import (
    DEFAULT_SIMILARITY,
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_texts,
    ascii_lower,
    prose,
    table,
    with_extra_columns,
)
from tests.support import assert_rows


def get_shingles(text, shingle_size):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def brute_force_similar_pairs(sets, threshold_pct):
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in pairs
        if overlap and 100 * overlap >= threshold_pct * union
    ]


def generate_near_duplicates(seed):
    """Generate clusters of repeatedly edited copies on both sides of the similarity threshold, plus texts sharing a passage."""
    rng = random.Random(seed)
    shared_passage, texts = prose(rng, 70), []
    for num_words, num_copies in [
        (1, 3),
        (4, 4),
        (8, 6),
        (12, 8),
        (40, 30),
        (90, 150),
        (400, 30),
    ]:
        cluster = [prose(rng, num_words).split()]
        for _ in range(num_copies):
            words = list(rng.choice(cluster[: rng.choice([1, 1000])]))
            for _ in range(rng.randint(0, 1 + num_words // 30)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randint(0, 1)] = [
                    prose(rng, 1)
                ] * rng.randint(0, 1)
            cluster.append(words)
        texts += [rng.choice([" ", "\n\t"]).join(words) for words in cluster]
    texts += [f"{shared_passage} {prose(rng, rng.randint(6, 30))}" for _ in range(60)]
    return rng.sample(texts, len(texts))


CASES = [
    pytest.param(
        [*generate_near_duplicates(1), "ÉCHO A", "Écho a", "écho a", *EDGE_CASE_TEXTS],
        DEFAULT_SIMILARITY,
        id="families",
    ),
    pytest.param(
        generate_random_texts(2, [f"{n} " for n in range(60)], 250, 40),
        SimilarityConfig(1, 50, orders=2),
        id="dense",
    ),
]


@pytest.mark.parametrize("texts, similarity", CASES)
def test_duplicate_groups_match_connected_components(spark, texts, similarity):
    shingle_sets = [get_shingles(text, similarity.width) for text in texts]
    group_ids = list(range(len(texts)))
    for a, b, _ in brute_force_similar_pairs(shingle_sets, similarity.percent):
        min_id, max_id = sorted([group_ids[a], group_ids[b]])
        group_ids = [
            min_id if group_id == max_id else group_id for group_id in group_ids
        ]
    with patch("footfall.llm.jaccard.TILE_SETS", 8):
        groups_df = find_duplicate_groups(make_documents_df(spark, texts), similarity)
    assert_rows(
        groups_df,
        [
            (doc_id, len(shingle_sets[doc_id]), group_ids[doc_id])
            for doc_id in range(len(texts))
        ],
    )


@pytest.mark.parametrize("texts, similarity", CASES)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, texts, similarity):
    shingle_sets = [get_shingles(text, similarity.width) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    with patch("footfall.llm.jaccard.TILE_SETS", 8):
        pairs_df, members_df = find_similar_pairs(
            make_documents_df(spark, texts), similarity
        )
    assert_rows(members_df, enumerate(canonical_ids))
    assert_rows(
        pairs_df,
        [
            pair
            for pair in brute_force_similar_pairs(shingle_sets, similarity.percent)
            if {pair[0], pair[1]} <= set(canonical_ids)
        ],
    )


def test_handles_null_and_duplicate_ids_long_texts_and_extra_columns(spark):
    rng = random.Random(3)
    prefix, suffix_a, suffix_b = (prose(rng, 100_000) for _ in range(3))
    retained_docs = [
        (1, prefix + suffix_a),
        (3, prefix + suffix_b),
        (None, "a b"),
        (None, "a b"),
        (4, "a b"),
    ]
    duplicate_docs = [
        (2, f"new {prefix}{suffix_a}"),
        (4, "a b"),
        (5, "a b"),
        (5, "c d"),
        (6, "c d"),
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in retained_docs + duplicate_docs
    ]
    docs_df = with_extra_columns(
        table(spark, rows), "id", "size", "set", "component_id"
    )
    assert_rows(
        drop_near_duplicates(docs_df),
        [
            (*row, "id", "size", "set", "component_id")
            for row in rows[: len(retained_docs)]
        ],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(make_documents_df(spark, [])).isEmpty()
