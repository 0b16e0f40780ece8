"""Detect toxic passages as maximal scoring segments of per-word log-odds.

1. Each word and stem is scored by its log-odds of occurring in toxic versus clean texts, under a Dirichlet prior
   centred on no difference. Features with weak evidence are pooled into one slightly negative background score.
2. A single linear scan finds every maximal scoring segment of a text (Ruzzo and Tompa, 1999), so a short toxic passage
   in a long text is not averaged away.
3. In clean text of ``n`` words the top score has a Gumbel distribution, ``P(S >= x) = 1 - exp(-K n exp(-λx))``
   (Karlin and Altschul, 1990). This gives each segment a p-value. The surprisal (negative log p-value) of the
   significant segments is summed, and a logistic regression maps the sum to a probability.

Steps 2 and 3 are calibrated on leave-one-out scores of the training texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from mapslice.kernels.arrays import (
    build_list_array,
    offsets,
    parent_indices,
    split,
    build_struct_array,
    flatten_lists,
)
from mapslice.llm.batches import segment_sums, split_text_batches, make_text_udf
from mapslice.llm.columns import text_or_empty, expand_struct
from mapslice.llm.jaccard_join import jaccard_components
from mapslice.llm.words import WORD_PATTERN, to_sorted_sets, tokenize_alphanumeric
from mapslice.runtime import (
    broadcast_keys_if_small,
    stage,
    stage_with_count,
    stage_keys,
)

_STEM_LENGTH = 5
_PRIOR_PSEUDOCOUNT = 2.0  # Weight of the Dirichlet prior for each word.
# A word is informative if its log-likelihood ratio (per-class rates versus one shared rate) is high enough that only
# _CHANCE_WORDS words would reach it by chance, and is at least _LEAST_GAIN nats.
_CHANCE_WORDS, _LEAST_GAIN = 100, 4.0
_MIN_LOG_ODDS = 1.5
_MIN_DRIFT = 0.01
_NEAR_DUPLICATE_THRESHOLD = 0.8
_RESULT_SCHEMA = "score double, passages array<struct<start: int, end: int, log_odds: double, p_value: double>>"


class Segments(NamedTuple):
    """Maximal scoring segments in reading order, as ranges of word positions within their texts."""

    first: np.ndarray
    last: np.ndarray
    scores: np.ndarray
    per_text: np.ndarray
    n_words: np.ndarray


def find_maximal_segments(
    lows: list[float], highs: list[float]
) -> list[tuple[int, int, float]]:
    """Return ``(first, last, score)`` per maximal segment, from prefix sums before and after each positive score."""
    segments = []
    for last, (low, high) in enumerate(zip(lows, highs)):
        first, prev_idx = last, len(segments) - 1
        while prev_idx >= 0:
            prev_first, _, prev_low, prev_high, back_pointer = segments[prev_idx]
            if prev_low < low:
                if prev_high >= high:
                    break
                first, low = prev_first, prev_low
                del segments[prev_idx:]
            prev_idx = back_pointer
        segments.append((first, last, low, high, prev_idx))
    return [(first, last, high - low) for first, last, low, high, _ in segments]


def _stem_words(words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH), "*", ""
    )


@dataclass(frozen=True)
class Lexicon:
    """Informative words and stems, with their document frequencies in the toxic and clean training texts."""

    features: pa.Array
    n_toxic: np.ndarray
    n_clean: np.ndarray
    toxic_share: float
    min_gain: float
    background: float = -_MIN_DRIFT

    def log_odds(self, n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
        """Return the posterior log-odds for the given counts, or ``background`` where the evidence is weak."""
        share = self.toxic_share
        total = np.maximum(n_toxic + n_clean, 1)
        gain = sum(
            n * np.log(np.maximum(n, 1) / (total * p))
            for n, p in ((n_toxic, share), (n_clean, 1 - share))
        )
        odds = np.log(
            (n_toxic / share + _PRIOR_PSEUDOCOUNT)
            / (n_clean / (1 - share) + _PRIOR_PSEUDOCOUNT)
        )
        return np.where(
            (gain >= self.min_gain) & (odds >= _MIN_LOG_ODDS), odds, self.background
        )

    def segments(
        self, texts: pa.Array, train_labels: np.ndarray | None = None
    ) -> Segments:
        """Find each text's maximal scoring segments. Pass ``train_labels`` to score training texts leave-one-out."""
        words = tokenize_alphanumeric(texts)
        text_ids = parent_indices(words.per_text)
        scores = np.full(len(words.picks), self.background)
        for terms in (_stem_words(words.distinct), words.distinct):
            feature_ids = (
                pc.index_in(terms, self.features).fill_null(-1).to_numpy()[words.picks]
            )
            matched = np.flatnonzero(feature_ids >= 0)
            n_toxic = self.n_toxic[feature_ids[matched]]
            n_clean = self.n_clean[feature_ids[matched]]
            if train_labels is not None:
                n_toxic = n_toxic - train_labels[text_ids[matched]]
                n_clean = n_clean - ~train_labels[text_ids[matched]]
            odds = self.log_odds(n_toxic, n_clean)
            scores[matched[odds > 0]] = odds[odds > 0]

        hits = np.flatnonzero(scores > 0)
        n_hits = np.bincount(text_ids[hits], minlength=len(texts))
        positions = split(
            hits - offsets(words.per_text)[text_ids[hits]], n_hits[n_hits > 0]
        )
        segments = []
        per_text = np.zeros(len(texts), np.int64)
        for text_id, pos, hit_scores in zip(
            np.flatnonzero(n_hits), positions, split(scores[hits], n_hits[n_hits > 0])
        ):
            highs = (
                np.cumsum(hit_scores) + (pos - np.arange(len(pos))) * self.background
            )
            text_segments = find_maximal_segments(
                (highs - hit_scores).tolist(), highs.tolist()
            )
            segments += [
                (pos[first], pos[last], score) for first, last, score in text_segments
            ]
            per_text[text_id] = len(text_segments)
        first, last, totals = np.array(segments, float).reshape(-1, 3).T
        return Segments(
            first.astype(int), last.astype(int), totals, per_text, words.per_text
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the extreme-value distribution of its segment scores in clean text, and a logistic calibration."""

    lexicon: Lexicon
    segments_per_word: float
    decay: float
    significance: float
    slope: float = 0.0
    intercept: float = 0.0

    def surprises(
        self, scores: np.ndarray, per_text: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Return each segment's surprisal: -log P(a clean text of the same length scores at least as high)."""
        log_rate = np.log(
            self.segments_per_word * np.repeat(n_words, per_text)
        ) - self.decay * (scores - _MIN_LOG_ODDS)
        return np.where(
            log_rate < -30,
            -log_rate,
            -np.log(-np.expm1(-np.exp(np.maximum(log_rate, -30)))),
        )

    def evidence(self, surprisals: np.ndarray, per_text: np.ndarray) -> np.ndarray:
        """Return log1p of each text's total surprisal over significant segments, falling back to its best segment."""
        text_ids = parent_indices(per_text)
        significant = surprisals >= -math.log(self.significance)
        total = np.bincount(text_ids, surprisals * significant, len(per_text)).astype(
            float
        )
        np.maximum.at(total, text_ids, surprisals)
        return np.log1p(total)

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score and significant passages of each text."""
        segments = self.lexicon.segments(texts)
        surprisals = self.surprises(
            segments.scores, segments.per_text, segments.n_words
        )
        significant = surprisals >= -math.log(self.significance)
        n_passages = segment_sums(significant, segments.per_text)
        bounds = []
        for i, passages in enumerate(
            split(
                np.column_stack([segments.first, segments.last])[significant],
                n_passages,
            )
        ):
            if len(passages):
                word_spans = [
                    word.span()
                    for word in regex.finditer(WORD_PATTERN, texts[i].as_py())
                ]
                bounds += [
                    (word_spans[first][0], word_spans[last][1])
                    for first, last in passages
                ]
        start, end = np.array(bounds, np.int32).reshape(-1, 2).T.copy()
        passages = build_struct_array(
            start=start,
            end=end,
            log_odds=segments.scores[significant],
            p_value=np.exp(-surprisals[significant]),
        )
        score = _sigmoid(
            self.slope * self.evidence(surprisals, segments.per_text) + self.intercept
        )
        return build_struct_array(
            score=score, passages=build_list_array(passages, n_passages)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and its significant ``passages``, without a shuffle.

    A passage is ``(start, end, log_odds, p_value)``, with offsets in code points. Only the text column is read. Null
    and empty texts get no passages and the lowest score. Duplicate rows are preserved, empty input gives empty output,
    and existing ``score`` and ``passages`` columns are overwritten. Long texts are not truncated, and identical texts
    get identical scores.
    """
    return expand_struct(docs, make_text_udf(model.assess, _RESULT_SCHEMA)("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose :func:`score_toxicity` score is below the threshold, leaving their columns unchanged."""
    return docs.where(
        make_text_udf(model.assess, _RESULT_SCHEMA)("text")["score"] < threshold
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 200_000,
    max_features: int = 200_000,
    significance: float = 0.01,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels``, which has columns ``(doc_id, toxic)``.

    At most ``max_rows`` labelled texts are sampled by a hash of their ids, and the lexicon keeps the ``max_features``
    words and stems with the highest document frequency in toxic texts. Null ids and labels are ignored, and an id with
    both labels is treated as toxic. Exact and near duplicates count once, so that a heavily duplicated text does not
    make all of its words look informative. Near duplicates are texts with the same label that are connected by an exact
    Jaccard similarity of at least 0.8 over five-word shingles. Without toxic examples the model flags nothing as toxic.
    """
    examples = _build_training_set(docs, labels, max_rows)
    lexicon = _fit_lexicon(examples, max_features)

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in split_text_batches(batches):
            segments = lexicon.segments(
                rows["text"], rows["toxic"].to_numpy(zero_copy_only=False)
            )
            scores = build_list_array(pa.array(segments.scores), segments.per_text)
            yield pa.record_batch(
                {
                    "toxic": rows["toxic"],
                    "key": rows["key"],
                    "n": segments.n_words,
                    "scores": scores,
                }
            )

    scored = examples.mapInArrow(
        score_leave_one_out, "toxic boolean, key bigint, n bigint, scores array<double>"
    )
    scored = scored.orderBy("key", "toxic").limit(max_rows).toArrow()
    toxic = scored["toxic"].to_numpy()
    n_words = scored["n"].to_numpy()
    scores, per_text = flatten_lists(scored["scores"].combine_chunks())
    scores = scores.to_numpy()

    # Add one pseudo-observation in case the clean texts have no segments; true log-odds have a decay rate of 1.
    excess = np.append(scores[~np.repeat(toxic, per_text)] - _MIN_LOG_ODDS, 1.0)
    model = ToxicityModel(
        lexicon,
        len(excess) / (n_words[~toxic].sum() + 1),
        1 / excess.mean(),
        significance,
    )
    slope, intercept = _fit_logistic(
        model.evidence(model.surprises(scores, per_text, n_words), per_text), toxic
    )
    return replace(model, slope=slope, intercept=intercept)


def _build_training_set(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return ``(key, toxic, text)`` rows, with exact and near duplicates removed within each label."""
    doc_labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    doc_labels, n_labels = stage_with_count(
        doc_labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")), "labels"
    )
    if n_labels > max_rows:
        bucket = pmod(xxhash64("doc_id"), lit(n_labels))
        doc_labels = stage(
            doc_labels.where(bucket < 2 * max_rows)
            .orderBy(bucket, "doc_id")
            .limit(max_rows),
            "labels",
        )

    labelled = stage(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast_keys_if_small(doc_labels, min(n_labels, max_rows)), "doc_id")
        .withColumns({"key": xxhash64("text"), "row": monotonically_increasing_id()}),
        "examples",
    )
    # Suffix every word with the label so that texts with different labels share no shingles.
    suffixed = regexp_replace(
        "text", r"\S+", when(col("toxic"), "$0+").otherwise("$0-")
    ).alias("text")
    components = jaccard_components(
        labelled.select(struct("key", "toxic", "row").alias("doc_id"), suffixed),
        _NEAR_DUPLICATE_THRESHOLD,
    )
    # Texts without words never match in the similarity join, so deduplicate them by key.
    deduped = (
        components.select("component_id.*")
        .groupBy("key", "toxic")
        .agg(F.min("row").alias("row"))
    )
    return labelled.join(stage_keys(deduped.select("row"), "originals"), "row").select(
        "key", "toxic", "text"
    )


def _fit_lexicon(examples: DataFrame, max_features: int) -> Lexicon:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in split_text_batches(batches):
            words = tokenize_alphanumeric(rows["text"])
            toxic = rows["toxic"].to_numpy(zero_copy_only=False)
            for terms in (
                words.distinct.dictionary_encode(),
                _stem_words(words.distinct).dictionary_encode(),
            ):
                term_ids, per_text = flatten_lists(
                    to_sorted_sets(
                        terms.indices.to_numpy()[words.picks], words.per_text
                    )
                )
                bins = 2 * term_ids.to_numpy() + np.repeat(toxic, per_text)
                n_clean, n_toxic = (
                    np.bincount(bins, minlength=2 * len(terms.dictionary))
                    .reshape(-1, 2)
                    .T
                )
                yield pa.record_batch(
                    {
                        "feature": terms.dictionary,
                        "n_toxic": n_toxic,
                        "n_clean": n_clean,
                    }
                )

    totals = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("n_toxic", "n_clean")
    ]
    counts = examples.mapInArrow(
        count_doc_frequencies, "feature string, n_toxic bigint, n_clean bigint"
    )
    counts = stage(counts.groupBy("feature").agg(*totals), "counts")
    total_toxic, total_clean, n_features = (
        total + 1 for total in counts.agg(*totals, count("*")).first()
    )
    share = total_toxic / (total_toxic + total_clean)
    min_gain = max(math.log(n_features / _CHANCE_WORDS), _LEAST_GAIN)

    # Every informative feature passes both prefilters, even with one clean text left out.
    has_support = col("n_toxic") * -math.log(share) >= min_gain
    has_high_odds = col("n_toxic") / share >= (col("n_clean") - 1) / (
        1 - share
    ) * math.exp(_MIN_LOG_ODDS)
    selected = (
        counts.where(has_support & has_high_odds)
        .orderBy(desc("n_toxic"), "feature")
        .limit(max_features)
        .toArrow()
    )
    n_toxic = selected["n_toxic"].to_numpy()
    n_clean = selected["n_clean"].to_numpy()
    lexicon = Lexicon(
        selected["feature"].combine_chunks(), n_toxic, n_clean, share, min_gain
    )

    informative = lexicon.log_odds(n_toxic, n_clean) > 0
    pooled = math.log1p(-n_toxic[informative].sum() / total_toxic) - math.log1p(
        -n_clean[informative].sum() / total_clean
    )
    return replace(lexicon, background=min(pooled, -_MIN_DRIFT))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def _fit_logistic(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method, with a weak prior for a positive slope and a negative intercept."""
    inputs = np.column_stack([evidence, np.ones(len(evidence))])
    prior = np.array([1.0, -1.0])
    penalty = 0.1
    coefs = prior

    def loss(w: np.ndarray) -> float:
        return (
            np.logaddexp(0, np.where(toxic, -1, 1) * (inputs @ w)).sum()
            + penalty * np.sum((w - prior) ** 2) / 2
        )

    while True:
        probs = _sigmoid(inputs @ coefs)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (toxic - probs) - penalty * (coefs - prior)
        )
        while np.abs(step).max() > 1e-8 and loss(coefs + step) >= loss(coefs):
            step /= 2
        if np.abs(step).max() <= 1e-8:
            return max(float(coefs[0]), 0.0), float(coefs[1])
        coefs = coefs + step
