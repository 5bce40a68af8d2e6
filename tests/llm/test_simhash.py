"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
import xxhash

from marginfold.llm import jobs, simhash
from marginfold.llm.segments import Segmentation
from marginfold.runtime import create_small_dataframe
from tests.helpers import to_sorted_rows, write_table
from tests.llm.helpers import (
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_text,
    find_component_roots,
    replace_random_words,
    with_clashing_columns,
)


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def close(left: int, right: int) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= 4


def test_job_matches_brute_force(spark, small_dir, tmp_path):
    texts = [
        *pd.read_parquet(f"{small_dir}/documents.parquet").text,
        None,
        "",
        " \n",
        "One two",
        "oNE\ttwo",
        "É",
        "é",
    ]
    texts += [
        replace_random_words(generate_text(900, 0), 2, seed) for seed in range(40)
    ] + [generate_text(70_000, 1), "a b c d e"]
    write_table(
        tmp_path,
        jobs.DOCUMENTS,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )
    fingerprints = [compute_reference_fingerprint(text) for text in texts]
    ids = range(len(texts))
    roots = find_component_roots(
        ids,
        (
            (a, b)
            for a, b in combinations(ids, 2)
            if close(fingerprints[a], fingerprints[b])
        ),
    )
    assert to_sorted_rows(jobs.simhash_near_dedup(spark, str(tmp_path))) == [
        (n, f"{fingerprints[n]:016x}", roots[n]) for n in ids
    ]
    assert any(fingerprints[n] != fingerprints[roots[n]] for n in ids)


@pytest.mark.parametrize("key_segments", [1, 2, 3])
def test_skewed_buckets_preserve_connected_components_with_few_links(
    spark, key_segments
):
    rng = random.Random(key_segments)

    def flip_random_bits(centre: int, bits: range, n_flips: int) -> int:
        return (centre ^ sum(1 << bit for bit in rng.sample(bits, n_flips))) - 2**63

    centres = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = {
        flip_random_bits(centre, range(64), n_flips)
        for centre in centres
        for n_flips in (0, 4, 5)
    }
    fingerprints |= {flip_random_bits(centres[0], range(14), 4) for _ in range(400)}
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    links = to_sorted_rows(
        simhash.find_spanning_links(
            fingerprints_df, Segmentation(64, 4, key_segments), block_rows=100
        ).distinct()
    )
    pairs = [pair for pair in combinations(fingerprints, 2) if close(*pair)]
    assert find_component_roots(fingerprints, links) == find_component_roots(
        fingerprints, pairs
    )
    assert len(links) < len(pairs) / 4


@pytest.mark.parametrize("key_segments", [1, 2, 5])
def test_chain_filter_keeps_all_close_pairs_and_prunes_distant_pairs(key_segments):
    segmentation = Segmentation(64, 4, key_segments)
    rng = random.Random(0)

    def get_viable_indices(diffs, start):
        return set(
            simhash.find_viable_chains(
                np.array(diffs, np.uint64), np.full(3000, start), segmentation
            )
        )

    close_diffs = [
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(3000)
    ]
    matches_per_mask = [
        {
            index
            for index in get_viable_indices(close_diffs, start)
            if not close_diffs[index] & mask
        }
        for start, mask in enumerate(segmentation.masks)
    ]
    assert set.union(*matches_per_mask) == set(range(3000))
    assert (
        len(
            get_viable_indices(
                [rng.getrandbits(64) & ~segmentation.masks[0] for _ in range(3000)], 0
            )
        )
        < 5
    )


def test_keeps_one_row_per_group_with_edge_case_rows(spark, too_large_to_broadcast):
    first, second, third = (generate_text(50, seed) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (9, first),
        (None, first),
        (None, second),
        (None, second),
        (5, third),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, [*rows, (5, third.upper()), (7, None), (8, "")]),
        "fingerprint",
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    result_rows = deduplicated_df.collect()
    assert len(result_rows) == 4
    assert {(row.doc_id, row.text and row.text.lower()) for row in result_rows} == {
        rows[0],
        rows[4],
        rows[6],
        (7, None),
    }
    assert_clashing_columns_preserved(result_rows)

    groups_df = simhash.find_near_duplicate_groups(
        create_documents_df(spark, rows)
    ).select("doc_id", "component_id")
    assert to_sorted_rows(groups_df) == [
        (None, None),
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
        (5, 5),
        (9, 5),
    ]


def test_handles_empty_input(spark):
    assert (
        simhash.find_near_duplicate_groups(create_documents_df(spark, [])).collect()
        == []
    )
