"""Tests for near-duplicate text groups, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from stationbook.llm import hyperminhash
from stationbook.llm.grouping import spanning_links
from stationbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from stationbook.llm.queries import TEXT_DUPLICATES_SQL, text_duplicates
from stationbook.llm.shingles import OverlapIndex
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_connected_components,
    generate_text,
    run_sql,
)
from tests.support.compare import assert_same_rows, collect_rows


def deduplicate_brute_force(rows, threshold_percent):
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 4, min(len(words), 1)))
        shingle_sets[doc_id] = {tuple(words[start : start + 5]) for start in starts}
    edges = (
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    )
    roots = reference_connected_components(shingle_sets, edges)
    return [(n, len(shingle_sets[n]), roots[n], roots[n] == n) for n, _ in rows]


def make_numbered_text(start, num_shingles):
    return " ".join(f"w{number}" for number in range(start, start + num_shingles + 4))


def make_near_duplicate_rows():
    """Generate duplicates, variants around the threshold, a chain and texts sharing a passage."""
    rng = random.Random(7)
    original = generate_text("original", 150).split()
    texts = [generate_text("copied")] * 40 + [
        generate_text("copied").upper().replace(" ", "\t\n")
    ]
    for variant in range(120):
        changed_indices = set(rng.sample(range(150), rng.randint(1, 4)))
        texts.append(
            " ".join(
                f"x{variant}" if n in changed_indices else w
                for n, w in enumerate(original)
            )
        )
    texts += [make_numbered_text(7 * step, 100) for step in range(30)]
    texts += [
        f"{generate_text('passage')} {generate_text(seed, 30)}" for seed in range(60)
    ]
    texts += ["one two", "ONE  two", "one two three", "É", "é", "a b", "a b"]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


def make_overlapping_set_pairs(size, overlap, num_pairs):
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (num_pairs, 2 * size - overlap), np.uint64
    )
    return [hash_set for row in hashes for hash_set in (row[:size], row[-size:])]


@pytest.mark.parametrize("size", [20, 300, 20_000])
@pytest.mark.parametrize("share", [0, 0.9])
def test_jaccard_estimates_are_unbiased_despite_register_collisions(size, share):
    overlap, num_pairs = int(share * size), 150
    registers = hyperminhash.compute_sketches(
        make_overlapping_set_pairs(size, overlap, num_pairs)
    )
    estimator = hyperminhash.JaccardEstimator(registers, np.full(2 * num_pairs, size))
    estimates = [
        estimator.of(row, np.array([row + 1]))[0] for row in range(0, 2 * num_pairs, 2)
    ]
    similarity = overlap / (2 * size - overlap)
    assert np.mean(estimates) == pytest.approx(
        similarity, abs=0.006 if share else 0.002
    )
    assert not share or min(estimates) > hyperminhash.estimate_lower_bound(similarity)


@pytest.mark.parametrize("size", [20, 2_000])
def test_lsh_band_collision_rate_matches_expected_probability(size):
    registers = hyperminhash.compute_sketches(
        make_overlapping_set_pairs(size, size * 9 // 10, 300)
    )
    keys = hyperminhash.band_keys(registers, 6)
    assert np.mean(keys[0::2] == keys[1::2]) == pytest.approx((9 / 11) ** 6, abs=0.02)
    assert not (keys[:-2] == keys[2:]).any()


def test_overlap_index_returns_exact_intersection_and_union_sizes():
    rng = random.Random(8)
    sets = [set(rng.sample(range(30), rng.randint(1, 30))) for _ in range(12)]
    index = OverlapIndex([np.array(sorted(values), np.uint64) for values in sets])
    for row, left in enumerate(sets):
        intersection_sizes, union_sizes = index.of(row)
        assert list(zip(intersection_sizes, union_sizes)) == [
            (len(left & right), len(left | right)) for right in sets
        ]


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        text_duplicates(spark, corpus_dir), run_sql(TEXT_DUPLICATES_SQL, corpus_dir)
    )


@pytest.mark.parametrize(
    "block_texts", [1024, 30, 4], ids=["whole", "in blocks", "huge"]
)
def test_groups_match_brute_force_for_any_block_size(spark, as_if_large, block_texts):
    rows = make_near_duplicate_rows()
    result_df = near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(0.85, block_texts=block_texts)
    )
    assert_same_rows(result_df, deduplicate_brute_force(rows, 85))


@pytest.fixture
def compared(monkeypatch):
    """Spy on ``spanning_links`` and record the input row count of each call."""
    row_counts = []

    def spanning_links_spy(members, *args):
        row_counts.append(members.count())
        return spanning_links(members, *args)

    monkeypatch.setattr(
        "stationbook.llm.near_duplicates.spanning_links", spanning_links_spy
    )
    return row_counts


def test_documents_sharing_only_a_template_skip_pairwise_comparison(spark, compared):
    rows = [
        (n, f"{make_numbered_text(0, 100)} {make_numbered_text(1000 * n, 20)}")
        for n in range(1, 400)
    ]
    rows.append((0, f"{rows[-1][1]} again"))
    result_df = near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(0.85, block_texts=4)
    )
    assert_same_rows(result_df, deduplicate_brute_force(rows, 85))
    assert compared[-1] == 2


def test_heavily_duplicated_row_is_compared_once(spark, as_if_large, compared):
    rows = [(1, make_numbered_text(0, 100))] * 3_000 + [
        (2, make_numbered_text(1, 100)),
        (3, generate_text(3)),
    ]
    result_df = near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(0.85)
    )
    assert_same_rows(result_df, deduplicate_brute_force(rows, 85))
    assert compared[-1] == 2


def test_similarity_threshold_is_inclusive(spark):
    spans = [
        (0, 100),
        (0, 85),
        (1000, 101),
        (1000, 85),
        (2000, 7),
        (2000, 6),
        (3000, 6),
        (3000, 5),
    ]
    docs = make_documents_df(
        spark, [(n, make_numbered_text(*span)) for n, span in enumerate(spans)]
    )
    actual = sorted(
        collect_rows(
            near_duplicate_groups(docs, SimilarityConfig(0.85)),
            "doc_id",
            "component_id",
        )
    )
    assert [component for _, component in actual] == [0, 0, 2, 3, 4, 4, 6, 7]


def test_edge_case_rows_match_brute_force(spark, odd_docs):
    # Variants of the very long text: one with a single word appended, one 50% longer.
    extra_rows = [
        (7, f"{EDGE_CASE_ROWS[-1][1]} end"),
        (8, f"{EDGE_CASE_ROWS[-1][1]} {generate_text('more', 200_000)}"),
    ]
    docs = odd_docs.unionByName(
        make_documents_df(spark, extra_rows), allowMissingColumns=True
    )
    rows_with_id = [row for row in EDGE_CASE_ROWS + extra_rows if row[0] is not None]
    assert_same_rows(
        near_duplicate_groups(docs), deduplicate_brute_force(rows_with_id, 80)
    )


def test_keeps_one_row_per_group_with_all_columns(odd_docs):
    expected = {row for row in collect_rows(odd_docs) if row[0] != 6}
    assert_same_rows(drop_near_duplicates(odd_docs), list(expected))


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
