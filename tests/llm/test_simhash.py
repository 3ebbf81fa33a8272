"""Test SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from stillroom.llm import anchors, components, queries, simhash
from tests.llm import corpus


def reference_simhash(text):
    words = corpus.words(text, lower=True)
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a].update(component_by_node[b])
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )
    return component_by_node


def find_close_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def flip_bits(value, bits):
    value = (value ^ sum(1 << bit for bit in bits)) % 2**64
    return value - 2**64 * (value >> 63)


def collect_spanning_links(spark, values, max_distance, **options):
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": list(values)}))
    return anchors.build_spanning_edges(
        fingerprints_df, max_distance, **options
    ).collect()


def test_groups_match_all_pairs_reference(spark, tmp_path):
    original = corpus.generate_text(5, 900)
    near_duplicates = [(100 + k, original + " extra" * k) for k in range(4)]
    docs = [
        *corpus.EDGE_CASE_DOCS,
        *near_duplicates,
        (200, original.upper().replace("É", "é")),
    ]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    component_by_node = reference_components(
        fingerprints.values(), find_close_pairs(set(fingerprints.values()), 4)
    )
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                other
                for other in fingerprints
                if fingerprints[other] in component_by_node[value]
            ),
        )
        for doc_id, value in fingerprints.items()
    ]
    result_df = queries.near_duplicate_groups(
        spark, corpus.write_data_dir(tmp_path, docs)
    )
    assert corpus.rows(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == corpus.sort_rows(expected)
    assert {row[2] for row in expected if row[0] >= 100} == {100}


@pytest.mark.parametrize("distance", [0, 1, 4, 5])
def test_finds_pairs_for_every_hamming_distance_split_across_halves(spark, distance):
    rng, values = random.Random(distance), set()
    for n_bits in (distance, distance + 1):
        for n_low in list(range(n_bits + 1)) * 12:
            bits = rng.sample(range(32), n_low) + rng.sample(
                range(32, 64), n_bits - n_low
            )
            base = flip_bits(rng.getrandbits(64), [])
            values |= {base, flip_bits(base, bits)}
    actual = {
        frozenset(edge) for edge in collect_spanning_links(spark, values, distance)
    }
    assert actual == set(map(frozenset, find_close_pairs(values, distance)))


def test_dense_near_duplicate_cluster_is_tiled_and_yields_few_edges(spark):
    rng = random.Random(0)
    variable_bits = rng.sample(range(64), 26)
    values = {
        flip_bits(12345, rng.sample(variable_bits, rng.randint(1, 9)))
        for _ in range(900)
    }
    pairs = find_close_pairs(values, 4)
    edges = collect_spanning_links(spark, values, 4, tile_size=4)
    assert reference_components(values, edges) == reference_components(values, pairs)
    assert len(edges) < 4 * len(values) < len(pairs) / 5


def test_long_shuffled_chain_and_star_each_form_one_component(spark):
    chain = random.Random(1).sample(range(200), 200)
    pairs = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(1000, 1100))]
    edges = pa.table({"high": list(map(max, pairs)), "low": list(map(min, pairs))})
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1001, 1100), 5000], 1000
    )
    assert (
        dict(components.roots(spark.createDataFrame(edges), 10**6).collect())
        == expected
    )


def test_small_graph_uses_default_parallelism(spark):
    n_cores = spark.sparkContext.defaultParallelism
    star_df = spark.range(1, 1000, numPartitions=3 * n_cores).selectExpr(
        "id AS high", "0L AS low"
    )
    assert components.roots(star_df, 1000).rdd.getNumPartitions() == n_cores


def test_handles_null_ids_and_duplicate_rows(spark):
    docs_df = corpus.frame(
        spark, [*corpus.NULL_AND_DUPLICATE_ID_DOCS, (7, ""), (950, "TWICE")]
    )
    actual = corpus.rows(
        simhash.find_near_duplicates(docs_df), "doc_id", "component_id"
    )
    root_rows = [
        (doc_id, doc_id)
        for doc_id in (None, 7, 900, 900, 901, 901, 2**63 - 1, -(2**63))
    ]
    assert actual == corpus.sort_rows([*root_rows, (None, 7), (950, 900)])

    deduped_df = simhash.deduplicate(docs_df)
    assert deduped_df.columns == docs_df.columns
    duplicates = [(None, None), (900, "twice")]
    expected = [
        doc for doc in corpus.NULL_AND_DUPLICATE_ID_DOCS if doc not in duplicates
    ] + [(900, "twice"), (7, "")]
    assert corpus.rows(deduped_df, "doc_id", "text") == corpus.sort_rows(expected)


def test_keeps_one_row_per_component_regardless_of_ids(spark):
    a, b, c, d = (corpus.generate_text(seed, 40) for seed in range(4))
    docs = [
        (1, a),
        (2, a),
        (2, b),
        *[(None, c)] * 300,
        (None, c.upper().replace("É", "é")),
    ]
    deduped_df = simhash.deduplicate(
        corpus.frame(spark, [*docs, (None, d), (3, corpus.VERY_LONG_TEXT)])
    )
    actual = [
        (doc_id, text.lower())
        for doc_id, text in corpus.rows(deduped_df, "doc_id", "text")
    ]
    expected = [(1, a), (2, b), (None, c), (None, d), (3, corpus.VERY_LONG_TEXT)]
    assert corpus.sort_rows(actual) == corpus.sort_rows(
        (k, text.lower()) for k, text in expected
    )


def test_deduplication_shuffles_text_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        deduped_df = simhash.deduplicate(
            corpus.frame(spark, [(1, "one text"), (2, "one text")])
        )
        plan_node = deduped_df._jdf.queryExecution().executedPlan().initialPlan()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    text_branch_operators = []
    while plan_node.children().nonEmpty():
        text_branch_operators.append(plan_node.nodeName())
        plan_node = plan_node.children().head()
    assert text_branch_operators.count("Exchange") == 1


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        collect_spanning_links(spark, [1], 20)
