"""Test document metrics against a reference implementation, and host verdicts under Bayesian shrinkage."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.host_quality import (
    TEXT_METRICS,
    BetaPrior,
    evaluate_quality_by_host,
    url_host,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted_rows


def reference_quality_metrics(text):
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    num_duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 50 or 2 * num_repeated_words > len(words)
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        num_duplicate_lines,
        num_repeated_words,
        failed,
    )


def _make_distinct_words(count, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_metrics_match_reference_implementation(spark):
    repeated_text = " ".join([_make_distinct_words(15, "r")] * 2)
    boundary_texts = [
        _make_distinct_words(49),
        _make_distinct_words(50),
        f"{repeated_text} {_make_distinct_words(30)}",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                *boundary_texts,
                f"{repeated_text} {_make_distinct_words(29)}",
                "#*$%&|<> @! ##",
            ],
            100,
        ),
    ]
    scored_df = evaluate_quality_by_host(
        with_clashing_columns(documents(spark, rows))
    ).documents
    expected = sort_rows(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert (
        collect_sorted_rows(scored_df, "doc_id", *TEXT_METRICS[:-1], "base_failed")
        == expected
    )
    assert [row[-1] for row in expected[-5:-1]] == [True, False, False, True]
    assert scored_df.where("base_failed AND kept").isEmpty()


def test_host_verdicts_use_smoothed_failure_rates(spark, without_broadcasts):
    counts_by_host = {
        "good": (150, 1),
        "mixed": (20, 8),
        "spam": (2, 38),
        "tiny": (1, 2),
        None: (5, 1),
    }
    rows = [
        (
            generate_text(i).replace(" ", " " if i < num_clean else "### "),
            "clean" if i < num_clean else "junk",
            host,
        )
        for host, (num_clean, num_junk) in counts_by_host.items()
        for i in range(num_clean + num_junk)
    ]
    report = evaluate_quality_by_host(
        documents(spark, [(i, *row) for i, row in enumerate(rows)])
    )
    retained_host_labels = {
        (row.host, rows[row.doc_id][1])
        for row in report.documents.where("kept").collect()
    }
    assert retained_host_labels == {
        ("good", "junk"),
        *((host, "clean") for host in ("good", "mixed", "tiny", None)),
    }
    host_stats = {row.host: row for row in report.hosts.collect()}
    verdicts = [host_stats[host].host_verdict for host in ("good", "tiny", "spam")]
    assert verdicts == ["trusted", "suspect", "blocked"]
    assert report.prior.mean < host_stats["tiny"].host_failure_rate < 0.6 < 2 / 3
    assert host_stats["spam"].symbols == 38

    failures, doc_counts = np.array(
        [
            (num_junk, num_clean + num_junk)
            for num_clean, num_junk in counts_by_host.values()
        ]
    ).T
    prior = BetaPrior.from_moments(
        (failures / doc_counts).mean(),
        (failures / doc_counts).var(ddof=1),
        (1 / doc_counts).mean(),
    )
    smoothed_rates = (failures + prior.mean * prior.strength) / (
        doc_counts + prior.strength
    )
    assert [
        host_stats[host].host_failure_rate for host in counts_by_host
    ] == pytest.approx(smoothed_rates)


def test_method_of_moments_recovers_beta_prior():
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 50_000)
    rates = rng.binomial(doc_counts, rng.beta(3, 9, len(doc_counts))) / doc_counts
    prior = BetaPrior.from_moments(
        rates.mean(), rates.var(ddof=1), (1 / doc_counts).mean()
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.25, 12), rel=0.05)


def test_extracts_normalized_host_from_url(spark):
    urls_df = spark.createDataFrame(
        [("https://WWW.A.example:80/x?y",), ("no url",), (None,)], "url string"
    )
    assert collect_sorted_rows(urls_df.select(url_host(F.col("url")))) == [
        (None,),
        (None,),
        ("a.example",),
    ]


def test_empty_table(spark):
    assert (
        collect_sorted_rows(evaluate_quality_by_host(documents(spark, [])).documents)
        == []
    )
