"""Information-theoretic sanitisation of personal data, with built-in functions alone.

Patterns find the protected entities: addresses and numbers. Blanking them is not enough when a word of the same text
occurs hardly anywhere else, for that word then names it just as well. After Sánchez and Batet, "C-sanitized" (2016), a
term ``t`` discloses an entity ``c`` when their pointwise mutual information in the corpus is nearly all of the entity's
information content::

    log(p(c, t) / (p(c) p(t))) >= share * -log p(c)

Such a term is generalised if its generalisation is harmless, and is removed otherwise.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    first,
    forall,
    greatest,
    inline,
    length,
    lit,
    log,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from mapslice.llm import spans
from mapslice.llm.columns import let, look_up, unique_column_name, text_or_empty
from mapslice.llm.spans import Rule
from mapslice.runtime import hint_shuffle_join, stage, stage_keys, stage_lookup

_TERM_RULE = Rule("term", r"[\p{L}\p{M}\p{N}]++")
_ROUNDING_MARGIN = 1 + 1e-9
_TERM_SORT_RANK = 2**31 - 1


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add(total: Column, place: Column) -> Column:
            weighted = substring(digits, -place, 1).cast("int") * (2 - place % 2)
            return total + when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add)
        return when(length(digits) <= 19, checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


# Possessive repeats and the look-behinds change no match. They keep long runs of letters or digits from taking
# quadratic time or overflowing the matcher's stack.
DETECTORS = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Rule("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", _is_card_number),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
)


def leading_letters(term: Column) -> Column:
    """Generalise as is usual for postcodes: ``02139`` becomes ``021*``. Shorter terms have no generalisation."""
    return when(length(term) > 3, concat(substring(term, 1, 3), lit("*")))


@dataclass(frozen=True)
class RedactionPolicy:
    """What to protect, and how strictly.

    :param detectors: the patterns of protected entities; add rules for names or diagnoses.
    :param share: the share of an entity's information content from which a term counts as disclosing it.
    :param min_texts: in how many different texts a term must co-occur with an entity to be carried to other
        texts; one alone may be chance. In the texts where they do co-occur, a disclosing term is always treated.
    :param generalise: a lower-case term's broader form, such as a lookup in a taxonomy, or null if it has none.
    :param everywhere: carry terms to all documents; if false, only to those that mention some protected entity.
    """

    detectors: Sequence[Rule] = DETECTORS
    share: float = 0.9
    min_texts: int = 2
    generalise: Callable[[Column], Column] = leading_letters
    everywhere: bool = True


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Add ``spans`` of ``(start, end, kind)`` and the ``sanitised`` text.

    Spans are ordered by detector and then by start, and those of disclosing terms, of kind ``term``, come last. Null
    and empty texts have no spans and stay as they are. Ids play no part: equal texts get equal results, and repeated
    rows stay repeated and count in the statistics. An empty table stays empty. Input columns with the two names are
    replaced. A very long text is searched to its end, and a term exactly at the threshold discloses. A term that lies
    wholly within a mention goes with it and has no span of its own.
    """
    text_key = unhex(sha2(text_or_empty(), 256))
    texts = docs.select(text_key.alias("key"), text_or_empty().alias("text"))
    mentions = concat(
        *(spans.find_spans(col("text"), detector) for detector in policy.detectors)
    )
    treated = stage(
        texts.withColumn("mentions", mentions)
        .where(size("mentions") > 0)
        .groupBy("key")
        .agg(
            first("text").alias("text"),
            first("mentions").alias("mentions"),
            count("*").alias("copies"),
        ),
        "mentions",
    )
    risks = stage(find_disclosing_terms(texts, treated, policy), "risks")
    searched = texts if policy.everywhere else treated
    terms = _select_terms_to_redact(searched, risks)
    findings = stage_lookup(
        _combine_spans(treated, _find_term_spans(searched, terms)),
        "findings",
        96 * size("spans"),
    )

    name = unique_column_name(docs, "found")
    found = coalesce(col(name)["spans"], array())
    sanitised = spans.redact(col("text"), found, lambda span: span["replacement"])
    results = {"spans": spans.drop_span_values(found), "sanitised": sanitised}
    return look_up(docs, text_key, findings, name).withColumns(results).drop(name)


def find_disclosing_terms(
    texts: DataFrame, treated: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """``(key, term, replacement, carried)`` for each text in which a term occurs with an entity that it discloses.

    The replacement is empty for a removal, and a term is ``carried`` if enough texts back it to treat it in others too.
    Probabilities are shares of all documents, and a term co-occurs with an entity however far apart in a document they
    are. A generalisation is credited with the documents of its commonest term only, which can only overstate what it
    discloses.
    """
    n_documents = texts.count()
    general = policy.generalise(col("term")).alias("general")
    term_counts = stage(
        texts.select(explode(_extract_terms(col("text"))).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("n_term")),
        "vocabulary",
    )
    entities = _extract_entities(treated)
    pairs = _find_candidate_pairs(
        treated, entities, term_counts, n_documents, policy.share
    )
    beside = stage(pairs.select("*", general), "pairs")

    def documents_with(*columns: str, name: str) -> DataFrame:
        distinct = beside.select("key", "copies", *columns).distinct()
        return distinct.groupBy(*columns).agg(
            F.sum("copies").alias(name), count("*").alias(f"{name}_texts")
        )

    def discloses(together: str, alone: str) -> Column:
        content = log(n_documents / col("n_entity"))
        information = log(col(together) / greatest(together, alone)) + content
        return (information > 0) & (information >= policy.share * content)

    risks = (
        documents_with("entity", "n_entity", "term", "n_term", "general", name="n_pair")
        .where(discloses("n_pair", "n_term"))
        .join(
            hint_shuffle_join(
                documents_with("entity", "general", name="n_general_pair")
            ),
            ["entity", "general"],
            "left",
        )
        .join(
            hint_shuffle_join(
                term_counts.groupBy(general).agg(F.max("n_term").alias("n_general"))
            ),
            "general",
            "left",
        )
    )
    harmless = col("general").isNotNull() & ~discloses("n_general_pair", "n_general")
    replacement = when(harmless, col("general")).otherwise("").alias("replacement")
    verdicts = risks.select(
        "entity",
        "term",
        replacement,
        (col("n_pair_texts") >= policy.min_texts).alias("carried"),
    )
    return beside.join(hint_shuffle_join(verdicts), ["entity", "term"]).select(
        "key", "term", "replacement", "carried"
    )


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM_RULE.pattern), 0))


def _extract_entities(treated: DataFrame) -> DataFrame:
    """``(key, entity, n_entity)`` for each text's entities, with the number of documents that mention them.

    Entities in exactly the same texts are disclosed by the same terms, so one stands for all. A long list of addresses
    is then not paired with its words address by address.
    """
    named = transform(
        "mentions", lambda mention: xxhash64(mention["kind"], lower(mention["value"]))
    )
    held = stage(
        treated.select("key", "copies", explode(array_distinct(named)).alias("entity")),
        "entities",
    )
    standing = (
        held.groupBy("entity")
        .agg(
            F.sum("copies").alias("n_entity"), bit_xor(xxhash64("key")).alias("holders")
        )
        .groupBy("holders", "n_entity")
        .agg(F.min("entity").alias("entity"))
    )
    return stage(
        held.join(stage_keys(standing.drop("holders"), "entities"), "entity"),
        "entities",
    )


def _find_candidate_pairs(
    treated: DataFrame,
    entities: DataFrame,
    term_counts: DataFrame,
    n_documents: int,
    share: float,
) -> DataFrame:
    """``(key, copies, entity, n_entity, term, n_term)`` for each entity and each term of its text that may disclose it.

    A term in more than ``n_entity ** share * n_documents ** (1 - share)`` documents stays below the threshold even if
    it is in all of the entity's, and so does its generalisation. Leaving it out therefore changes no result.
    """
    reach = (
        F.pow("n_entity", share) * F.pow(lit(n_documents), 1 - share) * _ROUNDING_MARGIN
    )
    words = treated.select("key", explode(_extract_terms(col("text"))).alias("term"))
    widest = stage_keys(
        entities.groupBy("key").agg(F.max(reach).alias("reach")), "reach"
    )
    rare = (
        words.join(widest, "key")
        .join(hint_shuffle_join(term_counts), "term")
        .where("n_term <= reach")
        .drop("reach")
    )
    return (
        stage(rare, "rare")
        .join(hint_shuffle_join(entities), "key")
        .where(col("n_term") <= reach)
    )


def _select_terms_to_redact(searched: DataFrame, risks: DataFrame) -> DataFrame:
    """``(key, term, replacement)``: each text's own disclosing terms and the carried ones it holds. Removal wins."""
    strictest = F.min("replacement").alias("replacement")
    n_bytes = 2 * octet_length("term")
    carried = stage_lookup(
        risks.where("carried").groupBy("term").agg(strictest), "carried", n_bytes
    )
    words = searched.select("key", explode(_extract_terms(col("text"))).alias("term"))
    held = words.join(carried, "term").unionByName(
        risks.where("NOT carried").drop("carried")
    )
    return stage_lookup(held.groupBy("key", "term").agg(strictest), "terms", n_bytes)


def _find_term_spans(searched: DataFrame, terms: DataFrame) -> DataFrame:
    """``(key, start, end, kind, replacement)`` of each term. Words are located only in the texts that hold one."""
    holders = searched.join(
        stage_keys(terms.select("key").distinct(), "holders"), "key", "left_semi"
    )
    words = holders.select(
        "key", inline(spans.find_spans(col("text"), _TERM_RULE))
    ).withColumn("term", lower("value"))
    return words.join(terms, ["key", "term"]).drop("term", "value").distinct()


def _combine_spans(treated: DataFrame, term_spans: DataFrame) -> DataFrame:
    """``(key, spans)``: each text's mentions and the terms beyond them in order, each with its ``replacement``."""
    mentions = treated.select(
        "key",
        posexplode(spans.drop_span_values(col("mentions"))).alias("place", "span"),
    ).select(
        "key", "place", "span.*", spans.placeholder(col("span")).alias("replacement")
    )
    reading = Window.partitionBy("key").orderBy("start", desc("end"), "place")
    covered = coalesce(
        F.max("end").over(reading.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    entry = struct("place", struct("start", "end", "kind", "replacement").alias("span"))
    return (
        mentions.unionByName(term_spans.withColumn("place", lit(_TERM_SORT_RANK)))
        .withColumn("covered", covered)
        .where((col("place") < _TERM_SORT_RANK) | (col("end") > col("covered")))
        .groupBy("key")
        .agg(sort_array(collect_list(entry))["span"].alias("spans"))
    )
