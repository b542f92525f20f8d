"""Test near-duplicate groups and fingerprints against exact all-pairs Jaccard similarity."""

import random
from itertools import combinations
from statistics import mean
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from brandreel.llm import queries, set_overlap
from brandreel.llm.fingerprints import Fingerprinter, to_hex, with_fingerprints
from brandreel.llm.lsh_forest import find_candidate_pairs
from brandreel.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from brandreel.llm.set_overlap import (
    comparison_tiles,
    verify_candidate_pairs,
    find_cross_component_links,
)
from brandreel.llm.shingles import shingle_set, minhash_signature
from brandreel.operators import skew
from brandreel.runtime import store_as_table
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    generate_text,
    read_table_rows,
    split_words,
)


def get_shingles(text):
    words = split_words(ascii_lower(text))
    return {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def find_similar_pairs(shingle_sets, threshold_percent):
    return {
        (a, b)
        for a, b in combinations(sorted(shingle_sets), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def find_duplicate_groups(texts, threshold_percent):
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in find_similar_pairs(shingle_sets, threshold_percent):
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = [f"edit{rng.random()}"] * rng.randrange(3)
    return " ".join(words)


def generate_near_duplicates(count):
    """Generate copies of one text, edited so that most pairs are near the similarity threshold."""
    rng = random.Random(count)
    return [
        apply_random_edits(generate_text(0, 150), rng.randint(1, 4), rng)
        for _ in range(count)
    ]


def test_verifying_few_pairs_uses_one_shuffle_join_and_matches_non_broadcast_path(
    spark, tmp_path, capsys
):
    rows = [(1, [*range(10)]), (2, [*range(8)]), (3, [*range(7)]), (4, [*range(10)])]
    shingles_df = store_as_table(
        spark.createDataFrame(rows, "doc_id bigint, shingles array<bigint>")
    )
    pairs_df = make_df(spark, "a bigint, b bigint", [(1, 2), (1, 3), (2, 3)])
    links_df = verify_candidate_pairs(pairs_df, shingles_df, 80, str(tmp_path))
    links_df.explain()
    assert capsys.readouterr().out.count("SortMergeJoin") == 1
    assert len(list(tmp_path.iterdir())) == 1
    with patch.object(skew, "MAX_BROADCAST_ROWS", 1):
        assert (
            collect_sorted_rows(links_df)
            == collect_sorted_rows(verify_candidate_pairs(pairs_df, shingles_df, 80))
            == [(1, 2), (2, 3)]
        )


def test_groups_match_brute_force(spark, corpus_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table_rows(corpus_dir)}
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, corpus_dir)
    ) == find_duplicate_groups(texts, 85)


@pytest.mark.parametrize("percent, huge", [(80, False), (85, True)])
def test_groups_are_exact_for_dense_clusters_chains_and_templates(
    spark, request, percent, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
        request.getfixturevalue("monkeypatch").setattr(set_overlap, "LITTLE_WORK", 0)
    words = generate_text(1, 400).split()
    chain = [" ".join(words[i : i + 100]) for i in range(0, 300, 7)]
    templated = [
        f"{generate_text(2, 100)} {generate_text(100 + i, 3 + i % 25)}"
        for i in range(150)
    ]
    texts = (
        generate_near_duplicates(500) + chain + templated + [generate_text(3, 50)] * 300
    )
    random.Random(0).shuffle(texts)
    groups_df = group_near_duplicates(
        make_documents_df(spark, texts).repartition(3), SimilarityConfig(percent)
    )
    assert collect_sorted_rows(groups_df) == find_duplicate_groups(
        dict(enumerate(texts)), percent
    )


def test_threshold_is_inclusive_and_null_duplicate_and_negative_ids_are_handled(spark):
    rows = [
        *[
            (1, generate_text(0, 104)),
            (2, generate_text(0, 84)),
            (3, generate_text(1, 104)),
            (4, generate_text(1, 83)),
        ],
        *[(5, "short"), (5, "the longest"), (5, "the longest"), (6, "The  longest")],
        *[(None, "the longest"), (7, None), (8, None), (-9, generate_text(1, 104))],
    ]
    docs_df = make_df(spark, "doc_id bigint, text string", rows)
    assert collect_sorted_rows(
        drop_near_duplicates(docs_df), "doc_id", "text = 'short' IS TRUE"
    ) == [(doc_id, False) for doc_id in (-9, 1, 4, 5, 7, 8, None)]


def test_lsh_forest_limits_candidate_pairs_and_flags_only_the_dense_cluster(spark):
    texts = generate_near_duplicates(1500) + [
        generate_text(seed, 200 - trimmed)
        for seed in range(1, 101)
        for trimmed in (0, 9)
    ]
    signatures_df = make_documents_df(spark, texts).select(
        "doc_id", minhash_signature(5, 24, 0).labels.alias("labels")
    )
    pairs = set(collect_sorted_rows(find_candidate_pairs(signatures_df, leaf_size=8)))
    assert {pair for pair in pairs if pair[1] >= 1500} == {
        (a, a + 1) for a in range(1500, 1700, 2)
    }
    assert sum(a == b for a, b in pairs) > 1400
    assert len(pairs) < 30 * len(texts)


def test_templated_pages_are_compared_by_their_rare_differences(spark):
    rng, texts = random.Random(0), []
    for page in range(2000):
        changed_positions = set(rng.sample(range(300), 4))
        words = enumerate(generate_text(0, 300).split())
        texts.append(
            " ".join(
                f"own{page}" if i in changed_positions else word for i, word in words
            )
        )
    pages_df = make_documents_df(spark, texts).withColumn("shingles", shingle_set(5))
    shingles_df = store_as_table(
        pages_df.selectExpr("doc_id", "doc_id AS component", "shingles")
    )
    tiles_df = store_as_table(comparison_tiles(shingles_df, 85))
    host_counts_df = tiles_df.groupBy(tiles_df.columns[:4]).agg(
        F.count_if("is_host").alias("hosts")
    )
    assert tiles_df.count() < 20 * len(texts) and collect_sorted_rows(
        tiles_df, "max(size(tokens))"
    ) == [(20,)]
    assert collect_sorted_rows(host_counts_df, "sum(hosts * hosts)") < [
        (0.5 * len(texts) ** 2,)
    ]

    with patch.object(set_overlap, "comparison_tiles", return_value=tiles_df):
        actual = {
            tuple(sorted(link))
            for link in collect_sorted_rows(find_cross_component_links(shingles_df, 85))
        }
    template_shingles = get_shingles(generate_text(0, 300))
    missing_shingles = [template_shingles - get_shingles(text) for text in texts]
    assert actual == {
        (a, b)
        for a, b in combinations(range(2000), 2)
        if len(missing_shingles[a] | missing_shingles[b]) <= 24
    }


@pytest.mark.parametrize("little_work, work_to_open", [(1e9, 0), (0, 1e9), (0, -1e9)])
def test_exact_search_links_same_components_as_brute_force(
    spark, monkeypatch, little_work, work_to_open
):
    monkeypatch.setattr(set_overlap, "LITTLE_WORK", little_work)
    monkeypatch.setattr(set_overlap, "_WORK_TO_OPEN_A_GROUP", work_to_open)
    monkeypatch.setattr(set_overlap, "ROW_WEIGHT", 1)
    monkeypatch.setattr(set_overlap, "BLOCK_SHINGLES", 30)
    rng = random.Random(0)
    shingle_sets = {
        doc_id: set(rng.sample(range(14), rng.randint(1, 13))) for doc_id in range(200)
    }
    rows = [
        (doc_id, doc_id % 40, sorted(shingles))
        for doc_id, shingles in shingle_sets.items()
    ]
    shingles_df = spark.createDataFrame(
        rows, "doc_id long, component long, shingles array<long>"
    )
    actual = {
        tuple(sorted(link))
        for link in collect_sorted_rows(find_cross_component_links(shingles_df, 80))
    }

    def to_component_pairs(links):
        return {frozenset([a % 40, b % 40]) for a, b in links if a % 40 != b % 40}

    assert actual <= find_similar_pairs(shingle_sets, 80) and to_component_pairs(
        actual
    ) == to_component_pairs(find_similar_pairs(shingle_sets, 80))


def test_near_threshold_documents_are_not_paired_with_members_of_large_component(spark):
    def drop_random_shingles(seed, num_dropped):
        return sorted(
            set(range(200)) - set(random.Random(seed).sample(range(200), num_dropped))
        )

    rows = [(doc_id, 0, drop_random_shingles(doc_id, 4)) for doc_id in range(300)]
    rows += [
        (doc_id, doc_id, drop_random_shingles(doc_id, 35)) for doc_id in range(300, 400)
    ]
    shingles_df = spark.createDataFrame(
        rows, "doc_id long, component long, shingles array<long>"
    )
    assert (
        len(rows)
        <= set_overlap._find_boundary_documents(shingles_df, 80).count()
        < 2 * len(rows)
    )


@pytest.mark.parametrize(
    "words, bits", [(8, 4), (40, 1), (40, 8), (2000, 2), (2000, 4)]
)
def test_similarity_estimate_is_unbiased_regardless_of_empty_bins(spark, words, bits):
    fingerprinter = Fingerprinter(bits=bits)
    pairs = [
        (
            generate_text(seed, words),
            f"{generate_text(seed, words * 3 // 4)} {generate_text(seed + 99, words // 4)}",
        )
        for seed in range(60)
    ]
    pairs_df = make_df(spark, "one string, other string", pairs)
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("one"), fingerprinter.fingerprint("other")
    )
    errors = [
        estimate
        - len(get_shingles(a) & get_shingles(b))
        / len(get_shingles(a) | get_shingles(b))
        for a, b, estimate in collect_sorted_rows(
            pairs_df.withColumn("estimate", similarity)
        )
    ]
    assert abs(mean(errors)) < 0.025
    assert mean(map(abs, errors)) < 0.07


def test_fingerprints_ignore_only_case_and_whitespace(spark):
    fingerprinter = Fingerprinter()
    texts = [
        None,
        "",
        " \n",
        "Éa b",
        "éA\tB ",
        "b éa",
        generate_text(0, 9000),
        generate_text(0, 12_000),
    ]
    fingerprints_df = with_fingerprints(make_documents_df(spark, texts), fingerprinter)
    digests = [
        digest
        for _, digest in collect_sorted_rows(
            fingerprints_df.select("doc_id", to_hex("fingerprint"))
        )
    ]
    assert [digests.index(digest) for digest in digests] == [0, 0, 0, 3, 3, 5, 6, 7]
    assert {len(digest) for digest in digests} == {
        fingerprinter.bins * fingerprinter.bits // 4
    }

    similarity_to_empty = fingerprinter.likeness(
        "fingerprint", fingerprinter.fingerprint(F.lit(""))
    )
    similarities = [
        value
        for _, value in collect_sorted_rows(
            fingerprints_df.select("doc_id", similarity_to_empty)
        )
    ]
    assert similarities[:3] == [1, 1, 1] and all(
        0 <= value < 0.08 for value in similarities[3:]
    )


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, sample_dir, capsys):
    with_fingerprints(queries.read_table(spark, sample_dir, "documents")).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )
