"""Test the chosen-path similarity join against a brute-force all-pairs comparison."""

from random import Random

import pytest

from speedmend.llm.chosen_paths import JoinSettings, candidate_regions
from speedmend.llm.components import connected_components
from speedmend.llm.near_duplicates import drop_near_duplicates, similarity_classes
from speedmend.llm.queries import document_similarity_classes
from speedmend.llm.shingles import minhash_sketch
from tests.event_log import executions
from tests.frames import make_df, collect_sorted, values
from tests.llm.texts import generate_words, create_documents_df, extract_words

SMALL_BUCKETS = JoinSettings(leaf_sets=8, block_sets=16, block_shingles=3000)


def brute_force_classes(
    texts: dict[int, str | None], percent: int = 80, length: int = 5
) -> list[tuple[int, int, int]]:
    shingles = {}
    for doc_id, text in texts.items():
        words = extract_words(text)
        shingles[doc_id] = {
            " ".join(words[i : i + length])
            for i in range(max(1, len(words) - length + 1))
            if words
        }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= percent * (
            len(left) + len(right) - overlap
        )

    neighbours = {
        a: [b for b in shingles if b != a and is_similar(shingles[a], shingles[b])]
        for a in shingles
    }
    classes = {}
    for root_id in sorted(shingles):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in classes:
                classes[doc_id] = root_id
                stack += neighbours[doc_id]
    return [
        (doc_id, classes[doc_id], len(neighbours[doc_id]))
        for doc_id in sorted(shingles)
    ]


def collect_similarity_classes(
    texts: list[str | None], settings: JoinSettings = JoinSettings()
) -> list[tuple]:
    return collect_sorted(
        similarity_classes(create_documents_df(texts), settings),
        "doc_id",
        "class_id",
        "n_links",
    )


def make_near_duplicate_corpus() -> list[str]:
    """Build a shuffled corpus with several kinds of overlap.

    About a third are near-duplicates and another third share a long passage. The rest are exact duplicates and a
    chain of overlapping sliding windows.
    """
    rng = Random(0)
    base = generate_words(150, 1)
    passage = generate_words(100, 2)
    chain_words = generate_words(400, 3)
    near_duplicates = []
    for copy_id in range(90):
        edit_positions = rng.sample(range(150), rng.randint(1, 3))
        near_duplicates.append(
            [
                f"edit{copy_id}" if i in edit_positions else word
                for i, word in enumerate(base)
            ]
        )
    passage_docs = [
        passage + generate_words(40, seed // 2) + [str(seed)]
        for seed in range(100, 190)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 7)]
    texts = [
        " ".join(words)
        for words in near_duplicates
        + passage_docs
        + chain
        + [base] * 40
        + passage_docs[:5]
    ]
    rng.shuffle(texts)
    return texts


def test_oversized_buckets_are_split_or_tiled_without_double_counting_links():
    texts = make_near_duplicate_corpus()
    assert collect_similarity_classes(texts, SMALL_BUCKETS) == brute_force_classes(
        dict(enumerate(texts))
    )


def test_custom_settings_match_brute_force_without_broadcasts(no_broadcasts):
    texts = make_near_duplicate_corpus()[:120]
    settings = JoinSettings(threshold=0.65, shingle_words=3, block_sets=16)
    assert collect_similarity_classes(texts, settings) == brute_force_classes(
        dict(enumerate(texts)), percent=65, length=3
    )


def test_counts_links_in_large_cluster_without_pairwise_comparison(tmp_path):
    base, num_copies = generate_words(150, 1), 2000
    texts = [
        " ".join([*base[: i % 150], f"edit{i}", *base[i % 150 + 1 :]])
        for i in range(num_copies)
    ]
    docs = create_documents_df(texts)
    with executions(tmp_path / "log") as summary:
        classes = similarity_classes(
            docs.union(docs.where("doc_id < 9")), SMALL_BUCKETS
        )
        assert (
            collect_sorted(classes, "class_id", "n_links")
            == [(0, num_copies - 1)] * num_copies
        )
    assert summary.shuffled("first_block") < num_copies
    assert not summary.nodes("^(CartesianProduct|BroadcastNestedLoopJoin)")


def test_meets_target_recall_for_pairs_at_threshold():
    num_pairs = 3000
    # Each pair is a 50-shingle set and a 40-shingle subset, giving a Jaccard similarity of 0.8.
    texts = [
        " ".join(generate_words(54, seed)[:length])
        for seed in range(num_pairs)
        for length in (54, 44)
    ]
    actual = collect_similarity_classes(texts)
    assert all(
        class_id in (doc_id, doc_id - doc_id % 2) for doc_id, class_id, _ in actual
    )
    assert (
        sum(n_links for _, _, n_links in actual) / 2
        >= JoinSettings().recall * num_pairs
    )


def test_shared_passage_does_not_group_texts_into_one_region():
    texts = [
        " ".join(generate_words(50, 0) + generate_words(50, seed))
        for seed in range(1, 601)
    ]
    sketches = (
        create_documents_df(texts)
        .withColumn("set", minhash_sketch("text", 5))
        .selectExpr("doc_id AS id", "set.*")
        .cache()
    )
    members = candidate_regions(sketches, SMALL_BUCKETS).selectExpr(
        "explode(regions) AS region"
    )
    assert (
        sum(size**2 for size in values(members.groupBy("region").count(), "count"))
        < 600**2 / 20
    )


def test_threshold_is_inclusive_and_edge_case_texts_match_brute_force():
    words = generate_words(30, 5)
    long_doc = generate_words(200_000, 6)
    boundary_texts = [
        " ".join(words[:14]),
        "\n".join(words[:12]),
        " ".join(words[15:28]),
        " ".join(words[15:26]),
    ]
    texts = [
        *boundary_texts,
        None,
        "",
        " \n",
        "a b",
        " a\tb ",
        "A b",
        "a b c",
        " ".join(long_doc),
        " ".join(long_doc[9:]),
    ]
    actual = collect_similarity_classes(texts)
    assert actual == brute_force_classes(dict(enumerate(texts)))
    assert [class_id for _, class_id, _ in actual] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        9,
        10,
        11,
        11,
    ]


def test_deduplication_keeps_one_row_per_class_and_preserves_columns():
    rows = [
        (1, "a b", "y", 0),
        (1, "a b", "x", 0),
        (2, "a b", "z", 0),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "c"),
    ]
    docs = make_df("doc_id int, text string, stays string, class_id int", rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id", "stays") == [
        (None, None),
        (1, "x"),
        (3, None),
        (4, None),
        (5, None),
    ]


def test_handles_empty_input_and_texts_without_words():
    assert drop_near_duplicates(create_documents_df([])).collect() == []
    assert collect_similarity_classes([None, ""]) == [(0, 0, 0), (1, 1, 0)]


@pytest.mark.parametrize("options", [{"threshold": 0}, {"recall": 1}, {"leaf_sets": 0}])
def test_rejects_invalid_settings(options):
    with pytest.raises(ValueError):
        JoinSettings(**options)


def test_connected_components_handles_long_path_star_and_self_loop():
    path = Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(900, leaf) for leaf in range(200, 400)],
        (5000, 5000),
        (900, 200),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in [*range(201, 400), 900]
    ]
    assert (
        collect_sorted(connected_components(make_df("one bigint, other bigint", edges)))
        == expected
    )


def test_sample_matches_brute_force(spark, sample_folder, sample_texts):
    assert collect_sorted(
        document_similarity_classes(spark, sample_folder)
    ) == brute_force_classes(sample_texts)
