"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from skygap.llm.jaccard import Similarity, drop_near_copies, find_near_copies
from skygap.llm.jaccard.shingles import build_token_sets
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, prose, with_conflicting_columns, words


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    }


def links(shingle_sets, threshold_pct):
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            yield i, j


def brute_force_clusters(shingle_sets, threshold_pct):
    clusters = [{row} for row in range(len(shingle_sets))]
    for i, j in links(shingle_sets, threshold_pct):
        merged = clusters[i] | clusters[j]
        for row in merged:
            clusters[row] = merged
    return clusters


def generate_near_duplicate_texts(rng, num_groups, max_group_size):
    """Generate chains of near-duplicates by editing a few words of an earlier text in the same group."""
    texts, boilerplate = [], words(rng, 25)
    for _ in range(num_groups):
        group = [
            words(rng, rng.choice([4, 30, 90, 200]), 300)
            + boilerplate * rng.randrange(2)
        ]
        for _ in range(rng.randrange(max_group_size)):
            variant = list(rng.choice(group))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randrange(3)] = words(rng, rng.randrange(3))
            group.append(variant)
        texts += map(" ".join, group)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [Similarity(3, 90), Similarity(), Similarity(1, 50, 5), Similarity(2, 100, 1)],
)
def test_candidate_filters_have_no_false_negatives(similarity):
    texts = [text for text in generate_near_duplicate_texts(Random(1), 12, 30) if text]
    levels = np.random.default_rng(0).integers(0, 20, 2**23, np.uint8)
    token_sets = build_token_sets(pa.array(texts), similarity.words, levels)
    shingle_sets = [shingles(t, similarity.words) for t in texts]
    assert similarity.components(token_sets).tolist() == list(
        map(min, brute_force_clusters(shingle_sets, similarity.percent))
    )
    for pair in links(shingle_sets, similarity.percent):
        shared_tokens = np.intersect1d(
            *(similarity.long_prefix(token_sets[row]) for row in pair)
        )
        assert len(shared_tokens) >= max(
            similarity.long_prefix_overlap(len(token_sets[row])) for row in pair
        )


def test_each_additional_token_ordering_prunes_candidates():
    rng = Random(2)
    token_sets = build_token_sets(
        pa.array([prose(rng, 40, 400) for _ in range(150)]),
        1,
        np.zeros(2**23, np.uint8),
    )
    counts = [
        Similarity(1, 90, num_orderings).candidates(token_sets).sum()
        for num_orderings in (1, 2, 3)
    ]
    assert counts[0] > 2 * counts[1] > 4 * counts[2]


def test_components_match_brute_force_with_split_neighbourhoods(spark):
    rng = Random(3)
    tokens = [f"w{i}" for i in range(150_000)]
    texts = generate_near_duplicate_texts(rng, 14, 60)
    texts += [
        None,
        "",
        " \n",
        "One two",
        "ONE\ttwo",
        "one",
        "É a b",
        "é a b",
        "x x x x",
        "x x x",
    ]
    # Pairs at the threshold (90 of 100 shingles) and just below (89), then very long texts differing only in the suffix.
    texts += [
        " ".join(tokens[:102]),
        " ".join(tokens[:92]),
        " ".join(tokens[200:302]),
        " ".join(tokens[200:291]),
    ]
    texts += [" ".join(tokens), " ".join(tokens[:-100]), " ".join(tokens[:120_000])]
    rng.shuffle(texts)
    shingle_sets = [shingles(text, 3) for text in texts]
    clusters = brute_force_clusters(shingle_sets, 90)
    expected = [
        (row, len(shingle_sets[row]), min(cluster), len(cluster))
        for row, cluster in enumerate(clusters)
    ]
    result_df = find_near_copies(
        documents(spark, enumerate(texts)), Similarity(3, 90), block_nodes=2
    )
    assert sorted(values(result_df)) == expected


def test_counts_each_link_once_with_overlapping_and_split_neighbourhoods(spark):
    texts = [
        *generate_near_duplicate_texts(Random(6), 10, 60),
        None,
        "",
        "",
        "twice",
        "TWICE",
    ]
    expected = Counter(
        row for pair in links([shingles(text, 3) for text in texts], 80) for row in pair
    )
    result_df = find_near_copies(
        documents(spark, enumerate(texts)),
        Similarity(3, 80),
        block_nodes=2,
        count_links=True,
    )
    assert sorted(values(result_df, "doc_id", "n_links")) == [
        (row, expected[row]) for row in range(len(texts))
    ]


def test_keeps_one_complete_row_per_cluster(spark):
    text_a = prose(Random(4), 100)
    text_b = prose(Random(5), 100)
    expected_rows = [
        (2, text_a + " more"),
        (5, None),
        (6, ""),
        (6, ""),
        (None, text_b),
        (7, "twice"),
    ]
    duplicate_rows = [
        (3, text_a),
        (None, text_a),
        (None, text_b),
        (7, "twice"),
        (8, "TWICE"),
    ]
    deduped_df = drop_near_copies(
        with_conflicting_columns(
            documents(spark, duplicate_rows + expected_rows), "stays"
        )
    )
    assert_same_rows(
        values(deduped_df),
        values(with_conflicting_columns(documents(spark, expected_rows), "stays")),
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_returns_no_rows(spark, count_links):
    assert find_near_copies(documents(spark, []), count_links=count_links).count() == 0
