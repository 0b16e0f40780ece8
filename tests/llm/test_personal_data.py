"""Tests that PII mentions match the reference regexes and that terms are redacted exactly when they disclose one."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import regex

from mapslice.llm import queries
from mapslice.llm.personal_data import RedactionPolicy, sanitise
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_own_columns_kept,
    assert_runs_no_python,
    edge_case_rows,
    documents,
    with_clashing_columns,
)


def digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits(text)))
    )
    return 16 <= len(digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}

# All of these addresses and numbers are synthetic test data.
PII_TEXTS = [
    "🙂 éa.b@x.example_c@y.example, d@e, f@g..h and i@j@k.example.",
    "1.2.3.4.5.6.7.8 256.1.1.1.1 000000000000255.0.0.01 99999999999.1.1.1 1.2.3",
    "4111 1111-1111 1111, 4111111111111112, 4111 1111 1111 1111 1111, 0000000000000000000, 4111  1111 1111 1111",
    "+1 (555) 010-0199. +1234567 +12345678 +1234567890123456 +1.2.3.4567.8) 10.0.0.1@a.example",
    " ".join(f"u{n}@x.example" for n in range(5000)),
]


def mentions(text: str | None) -> list[tuple[int, int, str]]:
    return [
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def terms(text: str) -> list[tuple[int, int, str]]:
    return [
        (*match.span(), match[0].lower())
        for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", text)
    ]


def term_spans(
    texts: list[str],
    mention_spans: list[list],
    policy: RedactionPolicy = RedactionPolicy(),
) -> list[list]:
    """Return the spans of each text's disclosing terms, excluding those fully covered by its ``mention_spans``."""
    doc_freq = Counter(
        term for text in texts for term in {term for _, _, term in terms(text)}
    )
    rows_by_entity = defaultdict(set)
    cooccurrences = defaultdict(set)
    for row, text in enumerate(texts):
        for start, end, kind in mention_spans[row]:
            rows_by_entity[kind, text[start:end].lower()].add(row)
    for entity_rows in set(map(frozenset, rows_by_entity.values())):
        for row in entity_rows:
            for _, _, term in terms(texts[row]):
                cooccurrences[entity_rows, term].add(row)
    pairs = [
        (entity_rows, term, rows) for (entity_rows, term), rows in cooccurrences.items()
    ]
    global_terms, local_terms = set(), set()
    for entity_rows, term, rows in pairs:
        pmi = math.log(len(texts) * len(rows) / len(entity_rows) / doc_freq[term])
        if pmi >= policy.share * math.log(len(texts) / len(entity_rows)):
            local_terms |= {(row, term) for row in rows}
            if len({texts[row] for row in rows}) >= policy.min_texts:
                global_terms.add(term)
    covered = [
        {offset for start, end, _ in spans for offset in range(start, end)}
        for spans in mention_spans
    ]
    return [
        [
            (start, end, "term")
            for start, end, term in terms(text)
            if term in global_terms or (row, term) in local_terms
            if not covered[row].issuperset(range(start, end))
        ]
        for row, text in enumerate(texts)
    ]


def redact_in_corpus(spark, texts: list[str]) -> list[str]:
    background = [
        f"ask at the market of town {n} today, see from left" for n in range(200)
    ]
    rows = (
        sanitise(documents(spark, enumerate(texts + background)))
        .select("doc_id", "sanitised")
        .collect()
    )
    return [text for _, text in sorted(rows)[: len(texts)]]


def test_detects_mentions_in_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        *((100 + n // 2, text) for n, text in enumerate(PII_TEXTS)),
        *[(None, PII_TEXTS[0])] * 2,
    ]
    long_runs = [
        "7" * 200_000,
        "x" * 200_000 + "@",
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
    ]
    mention_spans = [
        *(mentions(row[1]) for row in rows),
        [],
        [],
        [],
        [(0, 200003, "email")],
    ]
    rows += enumerate(long_runs, 200)
    disclosing_spans = term_spans([row[1] or "" for row in rows], mention_spans)
    expected = [
        (row[0], str(pii + disclosing))
        for row, pii, disclosing in zip(rows, mention_spans, disclosing_spans)
    ]
    result_df = sanitise(with_clashing_columns(documents(spark, rows)))
    actual = [
        (row.doc_id, str(list(map(tuple, row.spans))))
        for row in result_df.select("doc_id", "spans").collect()
    ]
    assert_same_rows(actual, expected)
    assert result_df.where("size(spans) = 0 AND NOT sanitised <=> text").isEmpty()
    assert_own_columns_kept(result_df, ["spans"])
    assert_runs_no_python(result_df)


def test_disclosing_terms_are_generalised_or_removed(spark):
    texts = [
        "Ask Zyxwell of Marlowby at zy@x.example today",
        "today zyxwell left Marlowby, see zy@x.example",
        "Zyxwell writes from zy@x.example",
        "Only once is Quillon seen at q@x.example",
        "Zyxwell again",
        *(f"ask at the market of town {n} today, see from left" for n in range(60)),
    ]
    docs_df = documents(spark, enumerate(texts))
    redacted = [
        "Ask  of mar* at [EMAIL] today",
        "today  left mar*, see [EMAIL]",
        "  from [EMAIL]",
        "     at [EMAIL]",
    ]
    for policy, name_only_text in (
        (RedactionPolicy(everywhere=False), texts[4]),
        (RedactionPolicy(), " again"),
    ):
        assert_same_rows(
            sanitise(docs_df, policy).select("doc_id", "sanitised"),
            enumerate([*redacted, name_only_text, *texts[5:]]),
        )


def test_evidence_from_single_text_applies_only_to_it_and_its_duplicates(spark):
    # The names and addresses are synthetic test data.
    texts = [
        *["ask Quillon at quillon@x.example"] * 5,
        "see Quillon today",
        "see Quillon at b@x.example",
    ]
    texts += [f"town {n} at b@x.example" for n in range(3)]
    expected = [*["ask  at [EMAIL]"] * 5, "see Quillon today", "see Quillon at [EMAIL]"]
    assert redact_in_corpus(spark, texts)[:7] == expected


def test_query_reports_disclosing_name_in_documents_without_email(spark, tmp_path):
    # The name and the address are synthetic test data.
    texts = [
        *["see Zyxwell today"] * 2,
        *(f"ask Zyxwell at zy@x.example{'!' * n}" for n in range(8)),
    ]
    background = [f"ask at {n} today, see" for n in range(200)]
    documents(spark, enumerate(texts + background)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.find_personal_data(spark, str(tmp_path)).where(
        "n_email = 0 AND spans != ''"
    )
    assert_same_rows(
        result_df.select("doc_id", "spans"), [(0, "term:4:11"), (1, "term:4:11")]
    )


def test_name_is_redacted_regardless_of_distance_from_email(spark):
    # The names and addresses are synthetic test data.
    bodies = [" ask at the market today" * n + " " for n in (20, 30, 40, 50)]
    texts = [
        *(f"Zyxwell{body}zy@x.example" for body in bodies[:3]),
        f"Quillon{bodies[3]}q@x.example",
    ]
    expected = [*(f"{body}[EMAIL]" for body in bodies), "see  today"]
    assert redact_in_corpus(spark, [*texts, "see Zyxwell today"]) == expected


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, data_dir, sample_texts):
    texts = list(sample_texts.values())
    term_spans_by_doc = dict(
        zip(sample_texts, term_spans(texts, list(map(mentions, texts))))
    )

    def format_spans(spans: list) -> str:
        return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)

    def expected_row(doc_id: int, text: str) -> tuple:
        pii = mentions(text)
        disclosing = term_spans_by_doc[doc_id]
        counts = (sum(span[2] == kind for span in pii) for kind in REFERENCE_DETECTORS)
        return (
            doc_id,
            *counts,
            hashlib.sha256(format_spans(pii).encode()).hexdigest(),
            format_spans(pii + disclosing),
        )

    assert_same_rows(
        queries.find_personal_data(spark, data_dir),
        [expected_row(*item) for item in sample_texts.items()],
    )
