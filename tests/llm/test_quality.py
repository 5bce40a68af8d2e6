"""Tests for text metrics and the quality rule cascade."""

import random
import re
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from marginfold.llm import jobs, jobs_sql, quality
from marginfold.llm.quality import QualityRule, RuleProfile
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    run_sql,
    write_table,
)
from tests.llm.helpers import (
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


def compute_reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_brute_force_and_sql(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n\t\n",
        "a " * 8,
        "a " * 9,
        "x\n\nx\n \n \nx\r\nx ",
        "\U0001f600# <b>\x0b\x1c\x85|",
    ]
    texts += [
        f"{generate_text(60_000, 1)} {generate_text(11, 1)}",
        generate_text(19, 2),
        generate_text(20, 2),
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randint(8, 70)))
        for _ in range(60)
    ]
    write_table(
        tmp_path,
        jobs.DOCUMENTS,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )
    result = jobs.quality_rules(spark, str(tmp_path))
    assert [row[1:-1] for row in to_sorted_rows(result)] == [
        compute_reference_metrics(text) for text in texts
    ]
    assert_same_rows(result, run_sql(jobs_sql.QUALITY_RULES_SQL, tmp_path))


def test_filters_only_low_quality_documents_from_sample_corpus(spark, medium_dir):
    result = jobs.quality_rules(spark, medium_dir).toArrow()
    assert_same_rows(result, run_sql(jobs_sql.QUALITY_RULES_SQL, medium_dir))
    labeled_pdf = result.to_pandas().merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    assert labeled_pdf.query("quality == 1 and not base_failed").kept.mean() > 0.99
    assert labeled_pdf.query("quality == 0").kept.mean() < 0.1


def test_each_rule_rejects_its_target_defect(spark):
    # Synthetic texts, deliberately corrupted to trigger each rule.
    text_by_rule = {
        "too_short": generate_text(19, 0),
        "repeated_passages": " ".join([generate_text(20, 0)] * 2),
        "many_symbols": generate_text(40, 0).replace(" ", "# ", 5),
        "shouting": generate_text(40, 0).upper(),
        "few_letters": " ".join(map(str, range(100, 140))),
        "repeated_lines": "\n".join(
            f"{generate_text(7, 0)}\n{generate_text(1, seed)}\n{generate_text(1, -seed)}"
            for seed in range(1, 9)
        ),
        "odd_word_length": " ".join(
            generate_text(5, seed).replace(" ", "") for seed in range(30)
        ),
        None: generate_text(40, 0),
    }
    result_rows = (
        quality.with_quality_flags(
            create_documents_df(spark, enumerate(text_by_rule.values()))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.rejected_by, row.kept) for row in result_rows] == [
        (name, name is None) for name in text_by_rule
    ]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    seconds = {"costly": 10.0, "twin": 1.1, "cheap": 1.0, "idle": 0.1, "rare": 1.0}
    failures = {
        frozenset({"cheap", "twin"}): 50,
        frozenset({"costly"}): 100,
        frozenset({"rare"}): 20,
        frozenset(): 900,
    }
    assert RuleProfile(seconds, failures).best_order() == [
        "cheap",
        "rare",
        "costly",
        "idle",
        "twin",
    ]


def test_cost_and_selectivity_are_measured_on_a_sample(spark):
    def slow_predicate(text):
        return (
            F.aggregate(
                F.sequence(F.lit(1), F.lit(12_000)),
                text,
                lambda digest, _: F.sha2(digest, 512),
            )
            != ""
        )

    docs = create_documents_df(
        spark, [(doc_id, "x" * (doc_id % 2)) for doc_id in range(2000)]
    )
    profile = quality.profile_rules(
        docs,
        [
            QualityRule("slow", slow_predicate),
            QualityRule("empty", lambda text: text == ""),
        ],
        sample_rows=300,
    )
    assert 200 < sum(profile.failures.values()) < 400 and len(profile.failures) == 2
    assert profile.best_order() == ["empty", "slow"]


def test_rules_short_circuit_after_first_failure(spark):
    rules = [
        QualityRule("first", lambda text: text == "bad"),
        QualityRule("second", lambda text: text.cast("int") > 5),
    ]
    docs = create_documents_df(spark, enumerate(["bad", "9", "1"]))
    assert to_sorted_rows(
        docs.select(quality.first_failed_rule(F.col("text"), rules))
    ) == [(None,), ("first",), ("second",)]


def test_handles_edge_case_rows_and_clashing_columns(spark):
    valid_text = generate_text(30, 0)
    docs = with_clashing_columns(
        create_documents_df(
            spark,
            [(1, valid_text), (1, valid_text), (None, valid_text), (2, None), (3, "")],
        ),
        "kept",
    )
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns and to_sorted_rows(
        filtered_df.select("doc_id")
    ) == [(None,), (1,), (1,)]
    assert_clashing_columns_preserved(filtered_df.collect())
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(filtered_df))
    assert (
        quality.with_quality_flags(docs.limit(0))
        .select("kept", "rejected_by")
        .collect()
        == []
    )
