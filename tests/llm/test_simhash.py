import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tieout.llm.components import connected_components
from tieout.llm.queries import near_duplicates, read_documents
from tieout.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicates,
)
from tieout.sources.tables import create_small_df


def to_signed_int64(bits):
    return bits - 2**64 * (bits >= 2**63)


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_groups(nodes, has_edge):
    unvisited, groups = set(nodes), []
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbours = {node for node in unvisited if has_edge(member, node)}
            unvisited -= neighbours
            group += neighbours
        groups.append(frozenset(group))
    return set(groups)


def within(max_distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance


def brute_force_near_duplicates(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    for group in find_connected_groups({bits for _, bits in fingerprints}, within(4)):
        members = [member for member in fingerprints if member[1] in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield min_doc_id, members


def test_groups_match_brute_force_and_deduplication_keeps_one_per_group(spark):
    rng, rows = Random(1), list(EDGE_CASE_ROWS)
    for cluster_id in range(12):
        words = generate_random_text(rng, 400).split()
        for variant in range(cluster_id):
            words[rng.randrange(400)] = "changed"
            rows.append((100 * variant + cluster_id, " ".join(words)))
    docs_df = with_conflicting_columns(documents(spark, rows))
    groups = list(brute_force_near_duplicates(rows))
    expected = [
        (doc_id, to_signed_int64(bits), min_doc_id)
        for min_doc_id, members in groups
        for doc_id, bits in members
    ]
    assert_same_rows(find_near_duplicates(docs_df), expected)

    deduplicated_rows = collect_sorted_rows(drop_near_duplicates(docs_df))
    assert_same_rows(
        [row[:1] for row in deduplicated_rows],
        [(min_doc_id,) for min_doc_id, _ in groups],
    )
    assert all(
        row[:2] in rows and list(row[2:]) == CONFLICTING_COLUMNS
        for row in deduplicated_rows
    )


@pytest.mark.parametrize(
    "distance, bucket_rows", [(4, 4096), (4, 150), (1, 100), (0, 100)]
)
def test_splitting_oversized_buckets_preserves_connectivity(
    spark, distance, bucket_rows
):
    rng = Random(2)
    centre = rng.getrandbits(64)
    variable_bits = [*range(0, 64, 3), 63]
    cluster = {
        centre ^ sum(1 << b for b in rng.sample(variable_bits[1:], 5))
        for _ in range(700)
    }
    pairs = [rng.getrandbits(64) for _ in range(100)]
    pairs += [
        bits ^ sum(1 << b for b in rng.sample(range(64), bits % 6)) for bits in pairs
    ]
    nodes = {to_signed_int64(bits % 2**64) for bits in (*cluster, *pairs)}
    fingerprints_df = create_small_df(
        spark, [(node,) for node in nodes], "fingerprint long"
    )
    edges = set(
        collect_sorted_rows(
            find_near_duplicate_edges(fingerprints_df, distance, bucket_rows)
        )
    )
    actual = find_connected_groups(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert actual == find_connected_groups(nodes, within(distance))
    assert len(edges) < 5 * len(nodes)


def test_connected_components_of_path_and_star_graphs(spark):
    path = Random(3).sample(range(-100, 100), 60)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(500, 600)), (7000, 7000)]
    components_df = connected_components(
        create_small_df(spark, edges, "one long, other long")
    )
    expected = [(n, min(path)) for n in path] + [
        (n, 500) for n in (*range(500, 600), 999)
    ]
    assert_same_rows(components_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicates_query_matches_brute_force(spark, tiny_data):
    groups = brute_force_near_duplicates(
        collect_sorted_rows(read_documents(spark, tiny_data).select("doc_id", "text"))
    )
    expected = [
        (doc_id, f"{bits:016x}", min_doc_id)
        for min_doc_id, members in groups
        for doc_id, bits in members
    ]
    assert_same_rows(near_duplicates(spark, tiny_data), expected)
