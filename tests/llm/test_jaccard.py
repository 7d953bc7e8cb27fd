import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import frames
from riskloom.llm.jaccard import metric
from riskloom.llm.jaccard.components import connected_components
from riskloom.llm.jaccard.join import drop_near_duplicates, find_similarity_groups
from riskloom.llm.jaccard.metric import SimilarityConfig
from riskloom.llm.jaccard.regions import join_regions
from riskloom.llm.jaccard.screen import BUCKET_BYTES, profile_documents
from riskloom.llm.jaccard.sets import Sets, build_shingle_sets
from tests.llm.corpus import (
    documents,
    random_text,
    perturb_text,
    with_conflicting_columns,
)
from tests.support import make_df, records

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_similar_pairs(texts, similarity):
    sets = [shingles(text, similarity.width) for text in texts]
    return {
        (left, right)
        for right, b in enumerate(sets)
        for left, a in enumerate(sets[:right])
        if (overlap := len(a & b))
        and 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap)
    }


def reference_duplicate_groups(texts, similarity):
    pairs, component_ids = reference_similar_pairs(texts, similarity), list(
        range(len(texts))
    )
    for pair in pairs:
        low, high = sorted(component_ids[node] for node in pair)
        if low != high:
            component_ids = [low if label == high else label for label in component_ids]
    degrees = np.bincount(
        [node for pair in pairs for node in pair], minlength=len(texts)
    )
    return [
        (i, len(shingles(text, similarity.width)), component_ids[i], degrees[i])
        for i, text in enumerate(texts)
    ]


def make_near_duplicates(seed, count=10):
    """Generate groups of edited copies above and below the similarity threshold, plus a chain of cumulative edits."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        original = random_text(rng, rng.randint(40, 200))
        texts += [
            perturb_text(rng, original, rng.randint(0, 4))
            for _ in range(rng.randint(1, 12))
        ]
    chain = [random_text(rng, 150)]
    for _ in range(30):
        chain.append(perturb_text(rng, chain[-1], 2))
    texts += chain
    rng.shuffle(texts)
    return texts


@given(
    st.lists(st.text("abAB é\t\n\x0b\x1c\xa0É", max_size=20), min_size=1, max_size=6),
    st.integers(1, 4),
)
@settings(deadline=None)
def test_hashed_shingle_overlaps_match_reference(texts, width):
    sets = build_shingle_sets(pa.array(texts), width)
    reference_sets = [shingles(text, width) for text in texts]
    assert sets.overlaps(sets).tolist() == [
        [len(a & b) for b in reference_sets] for a in reference_sets
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 90),
        SimilarityConfig(5, 80),
        SimilarityConfig(1, 60),
        SimilarityConfig(2, 100),
    ],
)
@pytest.mark.parametrize("seed", range(4))
def test_recursive_join_finds_each_pair_exactly_once(seed, similarity):
    texts = make_near_duplicates(seed, count=2 + 3 * seed)
    sets = build_shingle_sets(pa.array(texts), similarity.width)
    empty_marks = Sets.of([np.empty(0, np.int64)] * len(texts))
    actual = [
        pair
        for block in metric.join_recursively(sets, empty_marks, similarity)
        for pair in zip(*block)
    ]
    assert sorted(actual) == sorted(reference_similar_pairs(texts, similarity))


def test_separated_clusters_get_distinct_cells_without_replication():
    rng = random.Random(1)
    texts = [
        perturb_text(rng, original, 1)
        for original in [random_text(rng, 300) for _ in range(4)]
        for _ in range(20)
    ]
    sets = build_shingle_sets(pa.array(texts), 3)
    pivots = metric.choose_pivots(sets.take(np.arange(0, 80, 5)), 0.1)
    assert (
        metric.place(metric.jaccard_distances(sets, pivots), 0.1)[1]
        .sum(axis=0)
        .tolist()
        == [20] * 4
    )


def test_large_region_is_split_across_tasks_without_missing_or_duplicate_links(spark):
    rng = random.Random(2)
    similarity = SimilarityConfig(3, 90)
    originals = [random_text(rng, 150) for _ in range(3)]
    texts = make_near_duplicates(2, 0) + [
        perturb_text(rng, text, rng.randint(0, 3))
        for text in originals
        for _ in range(30)
    ]
    sets = build_shingle_sets(pa.array(texts), 3).to_arrow().to_pylist()
    schema = "region bigint, node bigint, copies bigint, shingles array<bigint>, marks array<bigint>"
    region_df = make_df(
        spark, schema, [(0, node, 1, hashes, []) for node, hashes in enumerate(sets)]
    )
    degrees = dict(
        join_regions(region_df, similarity, capacity=24)
        .groupBy("node")
        .sum("links")
        .collect()
    )
    assert [degrees.get(node, 0) for node in range(len(texts))] == [
        row[3] for row in reference_duplicate_groups(texts, similarity)
    ]


@pytest.mark.parametrize(
    "similarity, capacity",
    [(SimilarityConfig(3, 90), 1024), (SimilarityConfig(5, 80), 16)],
)
def test_groups_match_all_pairs_reference(spark, similarity, capacity):
    rng = random.Random(3)
    base_text = random_text(rng, 120)
    shared_prefix = random_text(rng, 200)
    long_text = random_text(rng, 30_000)
    short_text = random_text(rng, 12)
    texts = [
        *make_near_duplicates(3),
        *(perturb_text(rng, base_text, rng.randint(0, 3)) for _ in range(70)),
        *(f"{shared_prefix} {random_text(rng, rng.randint(1, 60))}" for _ in range(25)),
        *(
            long_text,
            perturb_text(rng, long_text, 50),
            long_text[: len(long_text) // 2],
        ),
        *(short_text, short_text.rpartition(" ")[0]),
        *(
            None,
            None,
            "",
            " \n",
            "one",
            "ONE\t",
            "one two",
            "One  Two",
            "two one",
            "é",
            "É",
            "a\xa0b",
            "a b",
        ),
    ]
    df = with_conflicting_columns(
        documents(spark, texts), "node", "digest", "n_shingles", "text_hash"
    ).repartition(5)
    result = find_similarity_groups(df, similarity, capacity).collect()
    assert sorted(map(tuple, result)) == reference_duplicate_groups(texts, similarity)


@pytest.mark.parametrize("bucket_bytes", [BUCKET_BYTES, 500])
def test_prefilter_excludes_unrelated_documents(spark, bucket_bytes):
    rng = random.Random(4)
    texts = [random_text(rng, 200) for _ in range(50)]
    df = documents(spark, [*texts, perturb_text(rng, texts[7], 2)]).repartitionByRange(
        3, "doc_id"
    )
    profiles_df = profile_documents(df, SimilarityConfig(3, 90), bucket_bytes)
    assert sorted(row.doc_id for row in profiles_df.filter("may_link").collect()) == [
        7,
        50,
    ]


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (500, 500),
    ]
    roots = dict(
        connected_components(make_df(spark, "a bigint, b bigint", edges)).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 200), 999], 100
    )


def test_connected_components_on_random_graph_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    edges = np.random.default_rng(7).integers(0, 200, (120, 2)).tolist()
    expected_roots = list(range(200))
    for left, right in edges * len(edges):
        expected_roots[left] = expected_roots[right] = min(
            expected_roots[left], expected_roots[right]
        )
    roots = connected_components(
        make_df(spark, "a bigint, b bigint", [*map(tuple, edges + edges[:30])])
    ).collect()
    assert sorted(map(tuple, roots)) == [
        (node, root) for node, root in enumerate(expected_roots) if node != root
    ]


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rng = random.Random(6)
    a, b, c, d = (random_text(rng, 100) for _ in range(4))
    ids = [1, 1, 2, None, 3, 3, None, None, 8, 8]
    texts = [a, a, perturb_text(rng, a, 1), b, b, c, d, d, None, None]
    df = with_conflicting_columns(
        documents(spark, texts, ids), "identity", "tied", "row", "a.b"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = [(1, a), (3, b), (3, c), (None, d), (8, None), (8, None)]
    assert sorted(
        ((row["doc_id"], row["text"]) for row in records(deduplicated_df)), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_groups(spark):
    assert find_similarity_groups(documents(spark, [])).collect() == []
