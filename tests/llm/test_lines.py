"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations, islice
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marginfold.llm import lines
from marginfold.llm.line_similarity import (
    HASH_MULTIPLIERS,
    are_similar,
    compute_ngram_hashes,
    compute_minhashes,
    char_count_signature,
    passes_char_count_filter,
)
from marginfold.runtime import get_shared_dir, create_small_dataframe
from tests.helpers import get_physical_plan, to_sorted_rows
from tests.llm.helpers import (
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_text,
    find_component_roots,
    replace_random_words,
    with_clashing_columns,
)


def normal(line: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def filter_similar_pairs(pairs: list[tuple[str, str]]) -> list[tuple[str, str]]:
    relation = duckdb.from_df(pd.DataFrame(pairs, columns=["a", "b"]))
    return relation.filter(
        "5 * levenshtein(a, b) <= greatest(length(a), length(b))"
    ).fetchall()


def test_minhashes_match_reference_over_all_ngrams(spark):
    texts = [
        "a",
        "größe \U00020000b",
        *(generate_text(2000, 0)[:length] for length in (12, 13, 16, 125, 126, 9000)),
    ]
    ngram_sizes = [[2], [2], [2], [2, 3], [3], [4], [4], [8]]
    ngrams = [
        (
            node,
            size,
            f"{' ' * (size - 1)}{text}{' ' * (size - 1)}"[start : start + size].encode(
                "utf-32-be"
            ),
        )
        for node, text in enumerate(texts)
        for size in ngram_sizes[node]
        for start in range(len(text) + size - 1)
    ]
    grouped_ngrams = create_small_dataframe(
        spark, ngrams, "node long, size int, gram binary"
    ).groupBy("node", "size")
    expected = {
        (node, size): [
            min(value * multiplier % 2**32 for value in hashes) % 2**12
            for multiplier in HASH_MULTIPLIERS
        ]
        for node, size, hashes in grouped_ngrams.agg(
            F.collect_list(F.hash("gram"))
        ).collect()
    }
    result = compute_minhashes(
        compute_ngram_hashes(
            create_small_dataframe(spark, enumerate(texts), "node long, normal string"),
            0.8,
        )
    )
    assert {
        (row.node, row.gram_size): row.minima for row in result.collect()
    } == expected


def test_finds_near_duplicates_across_line_lengths(spark):
    # The lines and their typos are synthetic.
    def add_typos(line: str, seed: int) -> str:
        positions = random.Random(seed).sample(
            range(len(line)), max(1, len(line) // 16)
        )
        return "".join(
            "x" if position in positions else char for position, char in enumerate(line)
        )

    kind_by_line, seeds = {}, iter(range(10_000))
    for n_words in (2, 8, 15, 30, 60):
        for seed in islice(seeds, 30):
            line, other_line = generate_text(n_words, seed), generate_text(
                n_words, 10_000 + seed
            )
            kind_by_line |= dict.fromkeys(
                [line, add_typos(line, seed)], (n_words, "letters")
            )
            kind_by_line |= dict.fromkeys(
                [other_line, replace_random_words(other_line, n_words // 7, seed)],
                (n_words, "words"),
            )
    id_by_line = {line: doc_id for doc_id, line in enumerate(kind_by_line)}
    links = [
        (id_by_line[left], id_by_line[right])
        for left, right in filter_similar_pairs([*combinations(kind_by_line, 2)])
    ]
    roots = find_component_roots(id_by_line.values(), links)
    result = lines.drop_duplicate_lines(
        create_documents_df(spark, enumerate(kind_by_line))
    )
    removed_ids = {row.doc_id for row in result.where("n_removed_lines > 0").collect()}

    duplicates = pd.DataFrame(
        {"kind": kind_by_line[line], "no": doc_id}
        for line, doc_id in id_by_line.items()
        if roots[doc_id] != doc_id
    )
    recall = duplicates.no.isin(removed_ids).groupby(duplicates.kind).mean()
    assert len(recall) == 9 and recall.min() >= 0.9, recall
    assert removed_ids <= set(duplicates.no)


def test_optimized_similarity_check_matches_plain_levenshtein(spark):
    rng = random.Random(0)
    pairs = [
        ("abcde", "abcdx"),
        ("abcd", "abcx"),
        (generate_text(200, 0), f"{generate_text(30, 1)} {generate_text(200, 0)}"),
    ]
    for seed in range(300):
        edited = list(line := generate_text(rng.randint(1, 20), seed))
        for _ in range(len(line) // 5):
            position = rng.randrange(len(edited))
            edited[position : position + rng.randint(0, 1)] = rng.choice(
                ["x", " ", "xy"]
            )
        pairs.append((line, normal("".join(edited))))
    result = create_small_dataframe(spark, pairs, "a string, b string").where(
        are_similar(F.col("a"), F.col("b"), 0.8)
    )
    assert (
        to_sorted_rows(result) == sorted(filter_similar_pairs(pairs))
        and 30 < result.count() < 270
    )


def test_char_count_filter_prunes_unrelated_lines_without_false_negatives(spark):
    # The lines and their typos are synthetic.
    rng, pairs = random.Random(0), []
    for _ in range(3000):
        edited = list(
            line := "".join(
                rng.choices("abhiö \U00020005", k=rng.choice([1, 2, 5, 40, 240]))
            )
        )
        for _ in range(rng.randint(1, 4)):
            position = rng.randint(0, len(edited))
            edited[position : position + rng.randint(0, 1)] = rng.choice(
                ["", "z", "\U00020006"]
            )
        pairs.append((line, "".join(edited), True))
    pairs += [
        (generate_text(20, seed)[:50], generate_text(20, 1000 + seed)[:50], False)
        for seed in range(200)
    ]
    pairs_df = create_small_dataframe(
        spark, pairs, "a string, b string, related boolean"
    )

    def build_signature_struct(col_name: str):
        signature_cols = (
            column.alias(field)
            for field, column in char_count_signature(F.col(col_name)).items()
        )
        return F.struct(F.length(col_name).alias("length"), *signature_cols)

    pairs_df = pairs_df.withColumns(
        {"one": build_signature_struct("a"), "other": build_signature_struct("b")}
    )
    assert pairs_df.where(
        passes_char_count_filter("one", "other", F.levenshtein("a", "b"))
    ).count() == len(pairs)
    assert (
        pairs_df.where("NOT related")
        .where(passes_char_count_filter("one", "other", F.lit(10)))
        .count()
        < 10
    )


def test_cross_group_join_emits_each_pair_once_in_bounded_tiles(spark, monkeypatch):
    monkeypatch.setattr(lines, "TILE_ROWS", 50)
    members = spark.range(500).selectExpr(
        "id AS node", "7L AS block", "if(id < 200, 0, id) AS root"
    )
    tile_sizes = (
        lines._join_cross_group_pairs(members)
        .groupBy("one.across", "one.down")
        .count()
        .toPandas()["count"]
    )
    assert tile_sizes.sum() == 300 * 200 + 300 * 299 // 2
    assert len(tile_sizes) == 6 * 10 and tile_sizes.max() < 2 * 50 * 50


def get_candidate_pairs(spark, texts: list[str]) -> set[tuple[int, int]]:
    minhashes_df = lines._minhash_lines(
        create_small_dataframe(spark, enumerate(texts), "node long, normal string"), 0.8
    )
    return set(to_sorted_rows(lines._LSHBlocks(minhashes_df, 0.8).outside_crowds()))


def test_shared_words_yield_candidates_only_within_allowed_position_shift(spark):
    rng = random.Random(0)
    words = generate_text(100, 0).split()
    unrelated = [" ".join(rng.choices(words, k=70)) for _ in range(100)]
    originals = [generate_text(n_words, n_words) for n_words in range(30, 1200, 24)]
    shifted = [
        generate_text(300, i)[: len(line) // 4] + line
        for i, line in enumerate(originals)
    ]
    candidates = get_candidate_pairs(spark, unrelated + originals + shifted)
    assert candidates >= {
        (100 + len(originals) + i, 100 + i) for i in range(len(originals))
    }
    assert sum(larger_id < 100 for larger_id, _ in candidates) < 50


def test_lines_sharing_a_passage_are_verified_without_materializing_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(lines, "CROWD_ROWS", 4)
    passage = generate_text(30, 0)
    candidate_counts = []
    original_verify = lines._verified

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(lines, "_verified", verify_spy)
    originals = [f"{generate_text(20, seed)} {passage}" for seed in range(1, 151)]
    near_duplicates = [
        replace_random_words(line, 3, seed) for seed, line in enumerate(originals[:20])
    ]
    result = lines.drop_duplicate_lines(
        create_documents_df(spark, enumerate(originals + near_duplicates))
    )
    assert [text for _, text, _ in to_sorted_rows(result)] == originals + [""] * len(
        near_duplicates
    )
    assert sum(candidate_counts) < 15 * len(originals)


def test_links_groups_with_similar_lines_in_any_shared_block(spark):
    originals = [
        f"{generate_text(20, seed)} {generate_text(30, 0)}" for seed in range(1, 21)
    ]
    near_duplicates = [
        replace_random_words(line, 3, seed) for seed, line in enumerate(originals)
    ]
    lines_df = create_small_dataframe(
        spark, enumerate(originals + near_duplicates), "node long, normal string"
    )
    members = lines.explode_lsh_bands(
        lines._minhash_lines(lines_df, 0.8), range(len(lines.LSH_BANDS))
    ).withColumn("root", -F.col("node"))
    assert set(
        to_sorted_rows(lines._find_cross_group_links(members, lines_df, 0.8))
    ) == {(-i, -i - 20) for i in range(20)}


@pytest.mark.parametrize(
    "sizes", [{}, {"CROWD_ROWS": 4, "TILE_ROWS": 7}], ids=["cool", "hot"]
)
def test_groups_match_brute_force(spark, monkeypatch, sizes):
    for name, size in {"CHAIN_ROWS": 20, **sizes}.items():
        monkeypatch.setattr(lines, name, size)
    rng = random.Random(0)
    words = generate_text(12, 1).split()
    all_lines = [
        replace_random_words(generate_text(45, 0), 1 + seed % 2, seed)
        for seed in range(150)
    ]
    all_lines += [" ".join(rng.sample(words, 12)) for _ in range(30)] + [
        " ".join(words),
        " ".join(words + words[:1]),
    ]
    all_lines += [
        line
        for seed in range(2, 40)
        for line in (
            generate_text(70, seed),
            replace_random_words(generate_text(70, seed), 1, seed),
        )
    ]
    all_lines += [
        "Accept all cookies.",
        "accept  ALL cookies!",
        "",
        "---",
        "Über 9",
    ] * 20
    rng.shuffle(all_lines)
    docs = {doc_id: all_lines[doc_id::60] for doc_id in range(60)}

    normalized_lines = {*map(normal, all_lines)} - {""}
    pairs = list(combinations(normalized_lines, 2))
    links = filter_similar_pairs(pairs)
    assert 100 < len(links) < len(pairs) - 100
    roots = find_component_roots(normalized_lines, links)
    seen = set()
    expected = []
    for doc_id, doc_lines in docs.items():
        retained_lines = []
        for line in doc_lines:
            root = roots.get(normal(line))
            retained_lines += [line] * (root is None or root not in seen)
            seen.add(root)
        expected.append(
            (doc_id, "\n".join(retained_lines), len(doc_lines) - len(retained_lines))
        )

    result = lines.drop_duplicate_lines(
        create_documents_df(
            spark,
            [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in docs.items()],
        )
    )
    assert to_sorted_rows(result) == expected
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result)
    )


def test_small_passes_find_all_duplicates_and_clean_up_intermediate_files(
    spark, monkeypatch
):
    for name, size in {
        "FEW_LINES": 1,
        "PASS_MEMBERS": 24,
        "PASS_CANDIDATES": 0.25,
    }.items():
        monkeypatch.setattr(lines, name, size)
    originals = [generate_text(40, seed) for seed in range(30)]
    near_duplicates = [
        replace_random_words(line, 1, seed) for seed, line in enumerate(originals)
    ]
    shared_dir = Path(get_shared_dir(spark))
    paths_before = set(shared_dir.glob("marginfold/*"))
    result = lines.drop_duplicate_lines(
        create_documents_df(spark, enumerate(originals + near_duplicates))
    )
    assert len(set(shared_dir.glob("marginfold/*")) - paths_before) == 1
    assert [text for _, text, _ in to_sorted_rows(result)] == originals + [""] * len(
        near_duplicates
    )


def test_handles_edge_case_rows_and_clashing_columns(spark, too_large_to_broadcast):
    long_line = generate_text(60_000, 0)
    rows = [
        (None, "one\ntwo"),
        (1, "one\n\none\n"),
        (1, "one\n\none\n"),
        (2, None),
        (3, ""),
        (4, "ONE."),
    ]
    rows += [(5, long_line), (6, f"begin {long_line}\nend"), (7, "many\n" * 20_000)]
    docs = with_clashing_columns(
        create_documents_df(spark, rows), "n_removed_lines", "place"
    )
    result = lines.drop_duplicate_lines(docs)
    result_rows = result.orderBy("doc_id").collect()
    assert result.columns == docs.columns
    assert [row.text for row in result_rows] == [
        "two",
        "one\n\n",
        None,
        "",
        "",
        long_line,
        "end",
        "many\n",
    ]
    assert [row.n_removed_lines for row in result_rows] == [1, 1, 0, 0, 1, 0, 1, 19_999]
    assert_clashing_columns_preserved(result_rows)
