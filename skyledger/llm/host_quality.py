"""Document quality filtering based on per-host failure rates.

Rule failures are counted per host. Rates for small hosts are noisy, so every rate is shrunk towards
a beta prior fitted to all hosts by the method of moments. Each host is classified as trusted, suspect
or blocked by its smoothed rate, and that verdict is joined back to its documents.
"""

from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import limit_arrow_batches, iter_utf8_bytes, word_slices
from skyledger.llm.documents import null_safe_key, attach, document_text
from skyledger.storage.scratch import Scratch

TEXT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Bounds on the prior's strength, expressed as an equivalent number of documents per host.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds, and the failure rates above which a host is suspect or blocked."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    suspect_rate: float = 0.05
    blocked_rate: float = 0.6

    def base_failures(self) -> dict[str, Column]:
        """Return the failure conditions that reject a document regardless of its host."""
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeated_percent * n_words,
        }

    def failures(self) -> dict[str, Column]:
        """Return all failure conditions on a document's text metrics, keyed by rule name."""
        n_words = F.col("n_words")
        min_length, max_length = self.mean_word_length
        return self.base_failures() | {
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": F.col("n_dup_lines")
            > self.max_duplicate_line_share * F.col("n_lines"),
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior over host failure rates, defined by its mean and strength (alpha + beta)."""

    mean: float
    strength: float

    @classmethod
    def from_moments(
        cls, mean: float | None, variance: float | None, inverse_size: float | None
    ) -> "BetaPrior":
        """Fit the prior to the observed rates, subtracting the sampling variance expected from host sizes.

        Uses the weakest prior if between-host and sampling variance cannot be separated, e.g. with one host.
        """
        if variance is None or mean in (0, 1) or inverse_size == 1:
            return cls(mean or 0.0, _WEAKEST_PRIOR)
        correlation = (variance / (mean * (1 - mean)) - inverse_size) / (
            1 - inverse_size
        )
        strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
        return cls(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))

    def shrink(self, failure_count: Column, document_count: Column) -> Column:
        """Return a host's posterior mean, rounded so it does not depend on floating-point summation order."""
        return F.round(
            (failure_count + self.mean * self.strength)
            / (document_count + self.strength),
            9,
        )


@dataclass(frozen=True)
class QualityReport:
    """Per-document and per-host verdicts, and the fitted prior used to compute them."""

    documents: DataFrame
    hosts: DataFrame
    prior: BetaPrior


def url_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading `www.`, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def evaluate_quality_by_host(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> QualityReport:
    """Compute text metrics, classify each host, and flag whether each document is `kept`.

    Documents that fail a base rule are always rejected. Of the rest, trusted hosts keep all, suspect hosts
    keep those that pass every rule, and blocked hosts keep none. A rate equal to a threshold passes it.

    Null text has zero words. Rows with a null host are grouped as one host. Every row is counted and gets a
    result, even if its id is null or duplicated. Only the id, text and host are read. Long texts are not
    truncated, and empty input produces no documents and no hosts.
    """
    limit_arrow_batches(docs.sparkSession)
    scratch = Scratch(docs.sparkSession)
    failures = rules.failures()
    failed_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in failures.items()))
    )
    doc_metrics = scratch.save(
        docs.select(
            "doc_id",
            null_safe_key(host).alias("host"),
            compute_text_metrics(document_text()).alias("measures"),
        )
        .select("doc_id", "host", "measures.*")
        .withColumn("failed_rules", failed_rules)
    ).rows

    has_failures = F.size("failed_rules") > 0
    failure_rate = F.col("failed") / F.col("documents")
    host_counts = scratch.save(
        doc_metrics.groupBy("host").agg(
            F.count("*").alias("documents"),
            F.count_if(has_failures).alias("failed"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in failures.items()
            ),
        ),
        mean=F.avg(failure_rate),
        variance=F.var_samp(failure_rate),
        inverse_size=F.avg(1 / F.col("documents")),
    )
    prior = BetaPrior.from_moments(**host_counts.metrics)
    smoothed_rate = prior.shrink(F.col("failed"), F.col("documents"))
    verdict = F.when(smoothed_rate > rules.blocked_rate, "blocked").when(
        smoothed_rate > rules.suspect_rate, "suspect"
    )
    hosts = scratch.save(
        host_counts.rows.withColumns(
            {
                "host_failure_rate": smoothed_rate,
                "host_verdict": verdict.otherwise("trusted"),
            }
        )
    )

    base_failed = F.arrays_overlap("failed_rules", F.lit(list(rules.base_failures())))
    passes_host_filter = (F.col("host_verdict") == "trusted") | (
        (F.col("host_verdict") == "suspect") & ~has_failures
    )
    documents = attach(
        doc_metrics, hosts, "host", F.struct("doc_id", *TEXT_METRICS)
    ).select(
        "doc_id",
        *TEXT_METRICS[:-1],
        base_failed.alias("base_failed"),
        (~base_failed & passes_host_filter).alias("kept"),
        "failed_rules",
        F.col("host.name").alias("host"),
        "host_failure_rate",
        "host_verdict",
    )
    return QualityReport(
        documents, hosts.rows.withColumn("host", F.col("host.name")), prior
    )


def compute_text_metrics(text: Column) -> Column:
    """Compute a struct of `TEXT_METRICS`. Words are split on ASCII whitespace, and blank lines are ignored.

    `n_repeat_words` counts the words covered by any trigram that occurs more than once.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in TEXT_METRICS))
    def measure_batch(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [_measure_text(text) for text in iter_utf8_bytes(texts)], np.int64
        ).reshape(-1, len(TEXT_METRICS))
        return pa.StructArray.from_arrays(list(counts.T), TEXT_METRICS)

    return measure_batch(text)


def _measure_text(text: bytes) -> tuple[int, ...]:
    word_ids = _encode_words(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    word_chars = len(text.translate(None, _SPACES + _CONTINUATION_BYTES))
    return (
        len(word_ids),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(word_ids),
        len(lines),
    )


def _encode_words(text: bytes) -> np.ndarray:
    """Encode each word as the index of its first occurrence, so only distinct words are kept as objects."""
    return np.fromiter(
        map({}.setdefault, chain.from_iterable(word_slices(text)), count()), np.int64
    )


def _count_repeated_words(word_ids: np.ndarray) -> int:
    bigram_keys = word_ids[:-2] * len(word_ids) + word_ids[1:-1]
    third_ids = word_ids[2:]
    starts = np.lexsort((third_ids, bigram_keys))
    bigram_keys = bigram_keys[starts]
    third_ids = third_ids[starts]
    duplicate_indices = np.flatnonzero(
        (bigram_keys[1:] == bigram_keys[:-1]) & (third_ids[1:] == third_ids[:-1])
    )
    is_repeated = np.zeros(len(word_ids), bool)
    for repeat_starts in (starts[duplicate_indices], starts[duplicate_indices + 1]):
        is_repeated[repeat_starts] = is_repeated[repeat_starts + 1] = is_repeated[
            repeat_starts + 2
        ] = True
    return np.count_nonzero(is_repeated)
