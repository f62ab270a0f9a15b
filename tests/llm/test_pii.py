"""Test PII seed detection against reference regexes, and pattern bootstrapping. All PII here is synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from skyledger.llm.pii import BootstrapConfig, find_personal_data
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, get_query_plan, collect_sorted_rows


def _extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def _is_valid_card_number(value):
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10)) for index, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def reference_seeds(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]


def _found(docs, **options):
    span_rows = (
        find_personal_data(docs, BootstrapConfig(**options)).spans(docs).collect()
    )
    return [(row.doc_id, [tuple(span) for span in row.spans]) for row in span_rows]


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        *"@@..--  ()+_19é😀\n",
        "a",
        "b.c",
        "255",
        "256",
        "0007",
        "10.0.0.1",
        "4111 1111",
        "+44 20",
    ]
    parts += ["4111111111111111", "7946 0000", "x@y.example"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
    ]
    texts += [" é ".join(f"u{n}@mail.example" for n in range(5000))]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts, 100),
        *[(None, "x@y.example")] * 2,
        (100, "at 10.0.0.1"),
    ]
    detections = _found(with_clashing_columns(documents(spark, rows)))
    seeds = [
        (doc_id, [span for span in spans if span[0] != "identifier"])
        for doc_id, spans in detections
    ]
    assert sort_rows(seeds) == sort_rows(
        (doc_id, reference_seeds(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in seeds for span in spans} == set(REFERENCE_DETECTORS)
    for _, spans in detections:
        for _, start, end in (span for span in spans if span[0] == "identifier"):
            assert (
                sum(
                    start < other_end and other_start < end
                    for _, other_start, other_end in spans
                )
                == 1
            )


def _make_chained_context_texts():
    texts = [
        f"{generate_text(n, 9)} reach me at u{n}@mail.example {generate_text(-n, 9)}"
        for n in range(20)
    ]
    texts += [
        f"{generate_text(n, 5)} reach me at ZX-{n}00471 {generate_text(n + 9, 5)}"
        for n in range(1, 7)
    ]
    texts += [
        f"{generate_text(n, 7)} Badge: ZX-{n}00471, {generate_text(n + 30, 5)}"
        for n in range(1, 7)
    ]
    texts += [f"the u{n}@mail.example and " + "the thing and " * 20 for n in range(5)]
    texts += ["my badge QQ-90210.", "reach me at ann [at] mail [dot] example"]
    return [*texts, "é QQ-90210", "the AB-123456"]


def test_bootstrap_learns_new_patterns_from_discovered_identifiers(
    spark, without_broadcasts
):
    texts = _make_chained_context_texts()
    docs = documents(spark, enumerate(texts))
    detector = find_personal_data(docs)
    spans_by_text = {
        texts[row.doc_id]: row.spans for row in detector.spans(docs).collect()
    }
    detected = [
        [text[span.start : span.end] for span in spans_by_text[text]]
        for text in texts[-4:]
    ]
    assert detected == [["QQ-90210"], ["ann [at] mail [dot] example"], ["QQ-90210"], []]
    patterns = {row.pattern for row in detector.patterns.collect()}
    assert {"me at _", "badge _"} <= patterns and "the _" not in patterns


def _patterns_after(words, index):
    """Return the context patterns for the slot after `words[index]`."""
    base_pattern = f"{words[index]} _"
    bigram_patterns = [
        f"{prev_word} {base_pattern}" for prev_word in words[:index][-1:]
    ]
    return [
        base_pattern,
        *bigram_patterns,
        *(f"{base_pattern} {next_word}" for next_word in words[index + 1 :][:1]),
    ]


def reference_bootstrap(texts):
    """Return reliable patterns and trusted tokens for space-delimited texts with at most one non-word token each."""
    pattern_counts = Counter()
    filler_counts = defaultdict(Counter)
    for tokens in map(str.split, texts):
        words = [token for token in tokens if token.isalpha()]
        pattern_counts.update(
            pattern
            for index in range(len(words))
            for pattern in _patterns_after(words, index)
        )
        for index, token in enumerate(tokens):
            for pattern in [] if token.isalpha() else _patterns_after(words, index - 1):
                filler_counts[pattern][token] += 1
    seeds = {
        token: 1.0
        for tokens in filler_counts.values()
        for token in tokens
        if "@" in token
    }
    scores, prev_scores = seeds, None
    while scores != prev_scores:
        reliable_patterns, error_probs = {}, defaultdict(list)
        for pattern, tokens in filler_counts.items():
            confidence = sum(
                scores.get(token, 0) * n for token, n in tokens.items()
            ) / (pattern_counts[pattern] + 2)
            if confidence >= 0.5 and (support := len(tokens.keys() & scores)) >= 3:
                reliable_patterns[pattern] = (pytest.approx(confidence), support)
                for token in tokens:
                    error_probs[token].append(1 - confidence)
        prev_scores, scores = (
            scores,
            {
                token: round(1 - math.prod(probs), 2)
                for token, probs in error_probs.items()
            }
            | seeds,
        )
    return reliable_patterns, set(scores)


def test_graph_scores_match_reference_bootstrap(spark):
    rng = random.Random(2)
    addresses = [f"u{n}@mail.example" for n in range(30)]
    badges, tickets, parts = (
        [f"{prefix}-{n:04}" for n in range(8)] for prefix in ("zx", "qq", "ab")
    )
    fillers = {
        "write to": addresses + badges,
        "my badge": badges * 5 + tickets,
        "go to": ["town"] * 30 + addresses[:5],
        "back to": ["work", "school"],
        "spare part": parts * 3 + tickets[:3],
    }
    texts = [
        f"{generate_text(n, 3)} {context} {rng.choice(fillers[context])} {rng.choice(['now', 'soon', ''])}"
        for n, context in enumerate(rng.choices(list(fillers), k=600))
    ]
    rows = [*enumerate(texts), *enumerate(texts[:50])]
    reliable_patterns, trusted_tokens = reference_bootstrap(text for _, text in rows)
    assert trusted_tokens & set(tickets) and not trusted_tokens & set(parts)

    docs = documents(spark, rows)
    detector = find_personal_data(docs)
    assert {
        row.pattern: (row.confidence, row.support)
        for row in detector.patterns.collect()
    } == reliable_patterns
    span_rows = detector.spans(docs).collect()
    detected = [
        (row.doc_id, texts[row.doc_id][span.start : span.end])
        for row in span_rows
        for span in row.spans
    ]
    assert sorted(detected) == sorted(
        (n, token) for n, text in rows for token in set(text.split()) & trusted_tokens
    )


def test_bootstrap_propagates_through_eight_long_range_contexts(spark):
    def make_identifiers(step):
        return [
            f"u{n}@mail.example" if step == 0 else f"K{step}{n:02}" for n in range(40)
        ]

    contexts = "alfa bravo charlie delta echo foxtrot golf hotel".split()
    texts = [
        f"{context} {'* ' * 60}{v}"
        for n, context in enumerate(contexts)
        for v in make_identifiers(n) * 9 + make_identifiers(n + 1)
    ]
    docs = documents(spark, enumerate([*texts, "K839", "K900"]))
    spans_by_id = dict(_found(docs, shortest_identifier=4, min_confidence=0.3))
    assert [spans_by_id[len(texts)], spans_by_id[len(texts) + 1]] == [
        [("identifier", 0, 4)],
        [],
    ]


def test_single_iteration_learns_only_seed_contexts(spark):
    texts = _make_chained_context_texts()
    spans_by_id = dict(_found(documents(spark, enumerate(texts)), max_turns=1))
    assert [bool(spans_by_id[n]) for n in range(len(texts) - 4, len(texts))] == [
        False,
        True,
        False,
        False,
    ]


def test_redaction_replaces_only_detected_spans(spark):
    redactions = {
        "é😀 ann@mail.example, 10.0.0.1": "é😀 [EMAIL], [IP]",
        "4111-1111-1111-1111 not 4111-1111-1111-1112": "[CARD] not 4111-1111-1111-1112",
        "+1 10.20.30.40 55 ü": "[PHONE] ü",
    }
    pii_rows = [*enumerate(redactions, 100), *[(None, text) for text in redactions] * 2]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS + pii_rows))
    expected_df = documents(
        spark,
        EDGE_CASE_ROWS + [(doc_id, redactions[text]) for doc_id, text in pii_rows],
    )
    redacted_df = find_personal_data(docs).redact(docs, "n_chars")
    assert redacted_df.dtypes == docs.dtypes
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        with_clashing_columns(expected_df)
    )
    assert not re.search("Python|Pandas|InArrow", get_query_plan(redacted_df))


def test_empty_table(spark):
    assert _found(documents(spark, [])) == []
