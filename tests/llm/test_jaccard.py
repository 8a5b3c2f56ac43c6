from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from tallyward.llm.crowds import crowd_links
from tallyward.llm.jaccard import (
    keep_first_per_group,
    group_near_duplicates,
    find_similar_sets,
)
from tallyward.llm.overlap import choose_size_boundary, find_overlapping_pairs
from tallyward.session import checkpoint
from tests.llm.corpus import (
    documents,
    lowercase_ascii,
    generate_prose,
    with_edge_case_rows,
    split_words,
)
from tests.support.compare import (
    to_multiset,
    count_python_workers,
    settings,
    collect_shuffle_metrics,
)
from tests.support.tables import create_dataframe


def shingles(text, width):
    words = split_words(lowercase_ascii(text))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(shingle_sets, threshold):
    pairs = combinations(
        [shingle_set for shingle_set in set(shingle_sets) if shingle_set], 2
    )
    return {
        frozenset([a, b])
        for a, b in pairs
        if Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    }


def generate_near_duplicates(rng):
    """Generate near-duplicate clusters of varying sizes, with similarities just above and below a threshold."""
    texts, footer = [], generate_prose(rng, 12)
    for cluster_size, n_words in [
        (2, 30),
        (3, 60),
        (5, 400),
        (60, 90),
        (25, 12),
        (4, 8),
    ]:
        cluster = [split_words(f"{generate_prose(rng, n_words)} {footer}")]
        while len(cluster) < cluster_size:
            words = list(rng.choice(cluster))
            words[rng.randrange(len(words))] = rng.choice(
                ["", "edit", generate_prose(rng, 1)]
            )
            cluster.append(words)
        texts += map(" ".join, cluster)
    return texts


@pytest.mark.parametrize("boundary", [0, 4, 99, None])
def test_subset_enumeration_and_inverted_index_find_same_pairs(spark, dice, boundary):
    sets = [
        (set_id, 1, sorted(dice.sample(range(25), dice.randrange(9))), 12)
        for set_id in range(40)
    ]
    sets_df = create_dataframe(
        spark, "set_id bigint, size int, tokens array<bigint>, scan_cost bigint", sets
    )

    pairs = find_overlapping_pairs(sets_df, 3, lit(True), boundary).collect()

    expected = [
        [a[0], b[0]]
        for a, b in combinations(sets, 2)
        if len(set(a[2]) & set(b[2])) >= 3
    ]
    assert sorted(map(sorted, pairs)) == expected


def test_size_boundary_minimizes_total_cost():
    assert (
        choose_size_boundary([(3, 10, 100), (5, 10, 90), (6, 10, 200), (50, 1, 300)], 2)
        == 6
    )
    assert choose_size_boundary([(50, 1, 300)], 2) == choose_size_boundary([], 2) == 0


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (1, 0.5)])
def test_finds_each_similar_pair_of_distinct_sets_once(spark, dice, width, threshold):
    rows = list(enumerate([*generate_near_duplicates(dice), "a", "a b", "A  B"]))

    members, pairs = find_similar_sets(
        documents(spark, rows), width, threshold, longest_list=6, block_shingles=3000
    )

    shingle_sets = {
        row.set_id: shingles(rows[row.key.doc_id][1], width)
        for row in members.collect()
    }
    assert len(shingle_sets) == len({shingles(text, width) for _, text in rows})
    expected = Counter(find_similar_pairs(shingle_sets.values(), threshold))
    assert (
        Counter(frozenset(map(shingle_sets.get, pair)) for pair in pairs.collect())
        == expected
    )


def test_groups_match_brute_force_and_deduplicate_to_one_row_each(spark, dice):
    numbered_words = [f"w{i}" for i in range(24)]
    long_text = generate_prose(dice, 60_000)
    threshold_texts = [
        " ".join(numbered_words[:23]),
        " ".join(numbered_words[:20]),
        " ".join(numbered_words[5:]),
    ]
    rows = with_edge_case_rows(
        [
            *generate_near_duplicates(dice),
            *threshold_texts,
            long_text,
            long_text.upper() + " more",
            "ONE",
            "one two",
            "",
        ]
    )
    shingle_sets = [shingles(text, 4) for _, text in rows]
    group_by_set = {
        shingle_set: frozenset([shingle_set]) for shingle_set in shingle_sets
    }
    for left, right in find_similar_pairs(shingle_sets, 0.85):
        group_by_set |= dict.fromkeys(
            merged := group_by_set[left] | group_by_set[right], merged
        )
    expected = Counter()
    for (doc_id, _), shingle_set in zip(rows, shingle_sets):
        member_ids = (
            [
                other_id
                for (other_id, _), other_set in zip(rows, shingle_sets)
                if other_set in group_by_set[shingle_set]
            ]
            if shingle_set
            else [doc_id]
        )
        expected[
            doc_id,
            len(shingle_set),
            min((x for x in member_ids if x is not None), default=None),
            len(member_ids),
        ] += 1
    docs = documents(spark, rows)

    groups = checkpoint(
        group_near_duplicates(docs, 4, 0.85, longest_list=6, block_shingles=3000)
    )

    assert (
        to_multiset(
            groups.select("doc_id", "n_shingles", "component_id", "n_documents")
        )
        == expected
    )
    deduplicated = keep_first_per_group(docs, groups)
    assert deduplicated.columns == docs.columns
    assert Counter(
        group_by_set[shingles(row.text, 4)] for row in deduplicated.collect()
    ) == {
        group: 1 if shingle_set else shingle_sets.count(shingle_set)
        for shingle_set, group in group_by_set.items()
    }


def test_incidental_shingle_overlap_does_not_trigger_block_comparison(
    spark, dice, monkeypatch
):
    # Synthetic texts from a five-word vocabulary, with sizes on both sides of a sketch-width boundary.
    texts = [
        " ".join(dice.choices("abcde", k=dice.randrange(60, 160))) for _ in range(400)
    ]
    texts += [
        f"{text} {' '.join(dice.choices('abcdef', k=len(text) // 9))}"
        for text in texts[:20]
    ]
    compared_set_counts = []

    def crowd_links_spy(sets_df, *args):
        compared_set_counts.append(sets_df.count())
        return crowd_links(sets_df, *args)

    monkeypatch.setattr("tallyward.llm.jaccard.crowd_links", crowd_links_spy)
    members, pairs = find_similar_sets(
        documents(spark, list(enumerate(texts))), 5, 0.8, longest_list=4
    )

    shingle_sets = {
        row.set_id: shingles(texts[row.key.doc_id], 5) for row in members.collect()
    }
    expected = Counter(find_similar_pairs(shingle_sets.values(), 0.8))
    assert (
        expected
        and Counter(frozenset(map(shingle_sets.get, pair)) for pair in pairs.collect())
        == expected
    )
    assert compared_set_counts[0] <= 40


def test_unique_documents_are_kept_without_shuffle(spark, dice):
    rows = [(doc_id, generate_prose(dice, 30)) for doc_id in range(300)]
    docs = documents(spark, [*rows, rows[0], (300, rows[1][1])])
    deduplicated = keep_first_per_group(docs, group_near_duplicates(docs))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            sum(shuffle.rows for shuffle in collect_shuffle_metrics(deduplicated)) < 30
        )
    assert to_multiset(deduplicated.select("doc_id", "text")) == Counter(rows)


def test_each_task_uses_at_most_one_python_worker(spark, dice, monkeypatch):
    docs = documents(spark, list(enumerate(generate_near_duplicates(dice))))
    worker_counts = []
    original_checkpoint = type(docs).checkpoint

    def checkpoint_spy(df):
        worker_counts.append(count_python_workers(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(docs), "checkpoint", checkpoint_spy)
    checkpoint(keep_first_per_group(docs, group_near_duplicates(docs)))

    assert max(worker_counts) == 1


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0
