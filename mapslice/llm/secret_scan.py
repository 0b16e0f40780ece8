"""Finding credentials through a trigram inverted index, with built-in functions alone.

Each rule's pattern gives a Boolean query over trigrams. Intersecting their postings leaves the few documents in which
the rule can match, and only there is the pattern run. A rule without mandatory trigrams is run on every document.
"""

from collections.abc import Collection, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    bit_or,
    col,
    collect_set,
    concat,
    explode_outer,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from mapslice.llm import spans
from mapslice.llm.columns import look_up, unique_column_name, text_or_empty
from mapslice.llm.spans import Rule
from mapslice.llm.trigram_query import ANY_TEXT, Query, trigram_query
from mapslice.runtime import literal_table, broadcast_keys_if_small, stage_lookup

_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MAX_TRIGRAMS = 63  # An alternative's trigrams are bits of one integer. Asking for fewer only adds candidates.

BASE_RULES = (
    Rule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda found: length(regexp_extract(found, _ASSIGNMENT_PATTERN, 1)) >= 12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Credentials that announce themselves by a published prefix or frame.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("url_login", r"://[^\s/:@]{1,256}+:[^\s/@]{1,256}+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def _document_key() -> Column:
    """Stands for a document in the index. Two that share a key only share their candidacy."""
    return xxhash64("doc_id", "text")


def _build_trie_regex(strings: Collection[str]) -> str:
    """A pattern for ASCII strings of one length that tests each common prefix once."""
    branches = [
        f"\\x{ord(first):02x}{_build_trie_regex([text[1:] for text in group])}"
        for first, group in groupby(sorted(filter(None, strings)), lambda text: text[0])
    ]
    return f"(?:{'|'.join(branches)})" if len(branches) > 1 else "".join(branches)


def build_index(docs: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Postings ``(trigram, key)`` of all ASCII trigrams in lower case, or of ``only`` some.

    A full index, stored sorted by trigram, serves any later rules over the same documents.
    """
    wanted = r"[\x00-\x7f]{3}" if only is None else _build_trie_regex(only) or "(?!)"
    found = array_distinct(
        regexp_extract_all(text_or_empty(), lit(f"(?i)(?=({wanted}))"), 1)
    )
    postings = docs.select(_document_key().alias("key"), found.alias("found"))
    postings = postings.select(explode_outer("found").alias("trigram"), "key").where(
        "trigram IS NOT NULL"
    )
    return postings.withColumn("trigram", lower("trigram"))


def find_candidates(index: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """``(key, rules)``: the documents that meet some query, with the numbers of all those that they meet."""
    terms = [
        (trigram, rule, number, 1 << place, (1 << len(trigrams)) - 1)
        for rule, query in queries.items()
        for number, trigrams in enumerate(
            sorted(sorted(alternative)[:_MAX_TRIGRAMS] for alternative in query)
        )
        for place, trigram in enumerate(trigrams)
    ]
    table = literal_table(
        index.sparkSession,
        terms,
        "trigram string, rule int, alternative int, bit long, bits long",
    )
    return (
        index.where(col("trigram").isin(sorted({term[0] for term in terms})))
        .join(broadcast_keys_if_small(table, len(terms)), "trigram")
        .groupBy("key", "rule", "alternative", "bits")
        .agg(bit_or("bit").alias("held"))
        .where("held = bits")
        .groupBy("key")
        .agg(collect_set("rule").alias("rules"))
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``spans``: every rule's matches as ``(start, end, kind)``, by start and then in the order of the rules.

    Without a stored ``index``, postings are built for just the trigrams that the rules ask about. Null and empty texts
    have no spans. Each row is scanned on its own, whatever its id, so repeated rows stay repeated and an empty
    table stays empty. An input column named ``spans`` is replaced. A very long text is scanned to its end.
    """
    queries = {
        n: query
        for n, rule in enumerate(rules)
        if (query := trigram_query(rule.pattern)) != ANY_TEXT
    }
    if index is None:
        index = build_index(
            docs,
            {
                trigram
                for query in queries.values()
                for both in query
                for trigram in both
            },
        )
    candidates = stage_lookup(
        find_candidates(index, queries), "candidates", 4 * size("rules")
    )
    candidate = unique_column_name(docs, "candidate")

    def verified(number: int, rule: Rule) -> Column:
        worth_a_look = (
            array_contains(col(candidate)["rules"], number)
            if number in queries
            else lit(True)
        )
        found = spans.find_spans(
            when(worth_a_look, text_or_empty()).otherwise(""), rule
        )
        return transform(
            found,
            lambda s: struct(
                s.start.alias("at"), lit(number).alias("rule"), s.alias("span")
            ),
        )

    ordered = sort_array(
        concat(*(verified(number, rule) for number, rule in enumerate(rules)))
    )
    scanned = look_up(docs, _document_key(), candidates, candidate)
    return scanned.withColumn("spans", spans.drop_span_values(ordered["span"])).drop(
        candidate
    )


def redact_secrets(found: DataFrame) -> DataFrame:
    """Replace the spans of :func:`find_secrets` in ``text`` by ``[SECRET]``. Other texts, null included, stay as is."""
    return found.withColumn(
        "text", spans.redact(col("text"), col("spans"), lambda _: lit("[SECRET]"))
    )
