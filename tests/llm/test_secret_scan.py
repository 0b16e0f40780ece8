"""Tests that the indexed secret scan matches a brute-force scan of every text with every pattern."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mapslice.llm import queries
from mapslice.llm.secret_scan import (
    RULES,
    build_index,
    find_candidates,
    find_secrets,
    redact_secrets,
)
from mapslice.llm.spans import Rule
from mapslice.llm.trigram_query import ANY_TEXT, trigram_query
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_own_columns_kept,
    assert_runs_no_python,
    edge_case_rows,
    documents,
    with_clashing_columns,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
    **{rule.kind: (f"(?a){rule.pattern}", 0, 1) for rule in RULES[3:]},
}

# All of these credentials are synthetic test data.
SECRET_TEXTS = [
    '🙂 é PassWord = \'correct-horse-battery\' and token=short, APIKEY": "0123456789abcdef0123"',
    "token=token = abcdefghijklmnop secret:0123456789a passwd:0123456789ab ſecret=abcdefghijklmnop",
    f"AKIA{'X' * 13} AKIA{'X' * 14} akia{'X' * 20} {'f' * 15} {'f' * 16}F{'0' * 17}",
    f"ghp_{'x' * 36} xoxb-{'1' * 10} AIza{'z' * 35} eyJ{'a' * 9}.eyJ{'b' * 9}.{'c' * 9} ftp://me:pw@host.example",
    "-----BEGIN TEST PRIVATE KEY-----\nbm90IGEga2V5\n-----END TEST PRIVATE KEY----- after",
    "é0123456789abcdef " * 30_000,
]


def expected_secret_spans(text: str | None) -> list[tuple[int, int, str]]:
    spans = [
        (match.start(), match.end(), kind)
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def meets(query, text: str) -> bool:
    return any(
        all(trigram in text.lower() for trigram in alternative) for alternative in query
    )


@pytest.mark.parametrize(
    "pattern, wanted",
    [
        ("Hello", [{"hel", "ell", "llo"}]),
        ("abc.*(def|ghi)", [{"abc", "def"}, {"abc", "ghi"}]),
        ("ab[cd]e", [{"abc", "bce"}, {"abd", "bde"}]),
        ("ab?cd", [{"abc", "bcd"}, {"acd"}]),
        ("a+bc", [{"abc"}]),
        ("[0-9a-f]{16}", [set()]),
        ("abc|x", [set()]),
        (r"\p{L}abc", [set()]),
        ("[a[b]]cde", [set()]),
    ],
)
def test_builds_trigram_query_from_pattern(pattern, wanted):
    assert trigram_query(pattern) == frozenset(map(frozenset, wanted))


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "ab", "cab", "abca", "[ab]", "[^a]", ".", r"\b"]),
    lambda parts: (
        st.lists(parts, min_size=2, max_size=4).map("".join)
        | st.lists(parts, min_size=2, max_size=3).map(
            lambda choices: f"({'|'.join(choices)})"
        )
        | st.tuples(
            parts, st.sampled_from(["?", "*", "+", "{2}", "{2,3}", "{6,}"])
        ).map(lambda p: f"(?:{p[0]}){p[1]}")
    ),
    max_leaves=6,
)


@settings(max_examples=500, deadline=None)
@given(
    PATTERNS,
    st.lists(st.sampled_from(["a", "B", "ab", "cab", "abca", " "]), max_size=5).map(
        "".join
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, text):
    assert all(
        meets(trigram_query(pattern), match[0]) for match in re.finditer(pattern, text)
    )


def test_only_hex_rule_requires_full_scan():
    assert [rule.kind for rule in RULES if trigram_query(rule.pattern) == ANY_TEXT] == [
        "hex"
    ]


def test_full_index_selects_only_documents_with_all_trigrams(spark):
    texts = ["a TOKEN here", "tok oke ken", "tok ken", "secret", None]
    docs_df = documents(spark, enumerate(texts))
    index = build_index(docs_df)
    candidates_df = find_candidates(
        index, {0: trigram_query("token"), 1: trigram_query("token|secret")}
    )
    assert sorted(sorted(row.rules) for row in candidates_df.collect()) == [
        [0, 1],
        [0, 1],
        [1],
    ]
    result_df = find_secrets(docs_df, [Rule("word", "(?i)token")], index).where(
        "size(spans) > 0"
    )
    assert [(row.doc_id, *row.spans[0]) for row in result_df.collect()] == [
        (0, 2, 7, "word")
    ]


def test_detects_secrets_and_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        *((100 + n // 2, text) for n, text in enumerate(SECRET_TEXTS)),
        *[(None, SECRET_TEXTS[0])] * 2,
    ]
    result_df = find_secrets(with_clashing_columns(documents(spark, rows)))
    actual = [
        (row.doc_id, str(list(map(tuple, row.spans))))
        for row in result_df.select("doc_id", "spans").collect()
    ]
    assert_same_rows(
        actual, [(row[0], str(expected_secret_spans(row[1]))) for row in rows]
    )
    assert {
        kind for text in SECRET_TEXTS for _, _, kind in expected_secret_spans(text)
    } == {rule.kind for rule in RULES}
    assert_own_columns_kept(result_df, ["spans"])
    assert_runs_no_python(result_df)


def test_redaction_merges_overlapping_spans(spark):
    texts = [SECRET_TEXTS[0], None, "nothing here", f"﻿{'a' * 16}﻿!"]
    redacted_df = redact_secrets(
        find_secrets(documents(spark, enumerate(texts)))
    ).select("doc_id", "text")
    expected = [
        "🙂 é [SECRET]' and token=short, [SECRET]\"",
        None,
        "nothing here",
        "﻿[SECRET]﻿!",
    ]
    assert_same_rows(redacted_df, enumerate(expected))


def test_handles_empty_input_and_rules_without_trigrams(spark):
    assert find_secrets(documents(spark, [])).collect() == []
    assert (
        len(
            find_secrets(
                documents(spark, [(1, "a 12 b 3")]), [Rule("number", "[0-9]+")]
            )
            .first()
            .spans
        )
        == 2
    )


def test_sample_corpus_matches_brute_force(spark, data_dir, sample_texts):
    def expected_row(doc_id: int, spans: list) -> tuple:
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = (
            sum(span[2] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )

    expected = [
        expected_row(doc_id, expected_secret_spans(text))
        for doc_id, text in sample_texts.items()
    ]
    assert_same_rows(queries.scan_secrets(spark, data_dir), expected)
