import random
import re
from itertools import combinations

import pytest
import xxhash

from starmill.llm import queries, simhash
from starmill.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir


def compute_reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_groups(rows):
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in rows
    }
    group_ids = {doc_id: doc_id for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            low, high = sorted((group_ids[left_id], group_ids[right_id]))
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return {
        (doc_id, fingerprints[doc_id], group_ids[doc_id]) for doc_id in fingerprints
    }


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_each_pair_within_hamming_distance_once(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for base_fingerprint in (0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(25))):
        bit_masks = [
            1 << bit for bit in rng.sample(range(15), 3) + rng.sample(range(15, 63), 4)
        ]
        for _ in range(25):
            fingerprints.add(
                base_fingerprint
                ^ sum(rng.sample([*bit_masks, -(2**63)], rng.randint(0, 4)))
            )
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    pairs = combinations(sorted(fingerprints), 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    assert (
        sorted(map(tuple, simhash.find_near_duplicate_pairs(df, distance).collect()))
        == expected
    )


def test_edit_chains_skewed_duplicates_and_edge_cases_match_brute_force(cluster):
    words = generate_text(600, 0).split()
    revisions = []
    for step in range(60):
        words[step * 10] = f"edit{step}"
        revisions.append(" ".join(words))
    texts = [*revisions, *[generate_text(40, 1)] * 40, *EDGE_CASE_TEXTS]
    texts += ["Two WORDS", "two\nwords", generate_text(40_000, 2)]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    groups = simhash.find_near_duplicate_groups(documents(cluster, rows)).collect()
    assert {
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups
    } == compute_reference_groups(rows)


def test_keeps_exactly_one_row_per_group(spark):
    a, b, c, d = (generate_text(50, seed) for seed in range(4))
    rows = [
        (3, a),
        (3, a),
        (4, a.upper()),
        (None, a),
        (None, b),
        (None, b),
        (4, c),
        (3, d),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*rows, (8, None), (9, "")]))
    deduplicated = simhash.drop_near_duplicates(docs_df)
    assert deduplicated.columns == docs_df.columns
    deduplicated = deduplicated.collect()
    assert len(deduplicated) == 5
    assert {row[:2] for row in deduplicated} == {
        (3, a),
        (None, b),
        (4, c),
        (3, d),
        (8, None),
    }
    assert_conflicting_columns_preserved(deduplicated)


def test_report_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.01")
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = {
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in compute_reference_groups(rows)
    }
    assert (
        set(map(tuple, queries.near_duplicates(spark, data_dir).collect())) == expected
    )
