"""Toxic passage detection using maximal-scoring segments of token log-odds.

A few marker words score high and all others slightly below zero, so passages are detectable at any
document length. In clean text, the expected number of segments scoring above ``s`` follows
``K * tokens * exp(-decay * s)``, from extreme-value theory (Karlin and Altschul, 1990). A passage's
significance is the negative log of that number, and a document's evidence is the sum over its
significant passages.
"""

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stockmart.llm.scoring_segments import Segment, maximal_segments
from stockmart.llm.shingles import shingle_set
from stockmart.llm.tasks import LowFootprintStaging, map_partitions, ship_library, utf8

THRESHOLD = 0.7
MAX_LABELLED_ROWS = 40_000
MAX_MARKERS = 100_000
# E-value cutoff: a passage is significant if clean text of the same length is expected to contain
# fewer than this many segments scoring as high.
MAX_EXPECTED = 0.05

_WORD = re.compile(r"\w+")
_FOLDS = 5
# Mixture prior: nearly all words are neutral and occur in toxic text at the base rate.
# A marker's toxic/clean split follows a Dirichlet distribution with these weights.
_MARKER_ODDS = 1e-3
_MARKER_PRIOR = (4.0, 0.25)
# About 20x more frequent in toxic text. A lower cutoff admits words that correlate by chance.
_MIN_LOG_ODDS = 3.0


@dataclass(frozen=True)
class Lexicon:
    """Log-odds for each marker word, with a background value for all other words."""

    markers: dict[str, float] = field(default_factory=dict)
    background: float = -1.0

    def segments(self, words: Sequence[str]) -> list[Segment]:
        markers = self.markers
        if markers.keys().isdisjoint(words):
            return []
        marker_hits = [
            (pos, markers[word]) for pos, word in enumerate(words) if word in markers
        ]
        return maximal_segments(marker_hits, self.background)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its segment score distribution on clean text, and a logistic calibration."""

    lexicon: Lexicon
    decay: float = 1.0
    log_rate: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def significance(self, score: float, num_tokens: int) -> float:
        return self.decay * score - self.log_rate - math.log(num_tokens)

    def evidence(self, scores: Sequence[float], num_tokens: int) -> float:
        significant = [
            score for score in scores if self._is_significant(score, num_tokens)
        ]
        return math.log1p(
            sum(self.significance(score, num_tokens) for score in significant)
        )

    def _is_significant(self, score: float, num_tokens: int) -> bool:
        return self.significance(score, num_tokens) > -math.log(MAX_EXPECTED)

    def judge(self, text: str) -> tuple[float, list[dict]]:
        """Return the toxicity probability and the significant passages, with code point offsets."""
        words = _words(text)
        significant = [
            segment
            for segment in self.lexicon.segments(words)
            if self._is_significant(segment.score, len(words))
        ]
        spans = [match.span() for match in _WORD.finditer(text)] if significant else []
        passages = [
            {
                "start": spans[start][0],
                "end": spans[end - 1][1],
                "significance": self.significance(score, len(words)),
            }
            for start, end, score in significant
        ]
        evidence = self.evidence([segment.score for segment in significant], len(words))
        return float(_sigmoid(self.slope * evidence + self.intercept)), passages


def _words(text: str) -> list[str]:
    # Only the dotted capital I lowercases to two characters, which would shift the offsets.
    return _WORD.findall(text.replace("İ", "i").lower())


def _sigmoid(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_LABELLED_ROWS,
    id_column: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a model on the documents that have a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``max_rows`` ids are sampled by hash, and one text is kept per near-duplicate group.
    Null ids and labels are dropped, and an id with both labels counts as toxic. The score
    distribution and probability calibration are fitted on out-of-fold scores. If either class is
    missing, no passage is significant and every text gets the smoothed base rate.
    """
    label_sample = (
        labels.select(F.col(id_column).alias("id"), F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_column).alias("id"), utf8(text).alias("data"))
    with LowFootprintStaging(docs.sparkSession) as staging:
        examples = staging.stage(
            _distinct_examples(texts.join(F.broadcast(label_sample), "id"))
        )
        words, counts, totals = _word_counts(examples)
        fold_lexicons = [
            _fit_lexicon(
                words, counts.sum(1) - counts[:, fold], totals.sum(0) - totals[fold]
            )
            for fold in range(_FOLDS)
        ]
        oof_rows = (
            _score_out_of_fold(examples, fold_lexicons)
            .orderBy("family")
            .limit(max_rows)
            .collect()
        )
    return _calibrate_model(_fit_lexicon(words, counts.sum(1), totals.sum(0)), oof_rows)


def _distinct_examples(labelled_df: DataFrame) -> DataFrame:
    """Deduplicate by label and minimum shingle, so near duplicates cannot create false markers."""

    def extract_features(rows):
        for toxic, data in rows:
            if words := _words(data.decode(errors="replace")):
                yield int(shingle_set(data)[0]), toxic, len(words), " ".join(words)

    schema = "family bigint, toxic boolean, tokens bigint, words string"
    return (
        map_partitions(labelled_df.select("toxic", "data"), extract_features, schema)
        .groupBy("family", "toxic")
        .agg(F.min(F.struct("tokens", "words")).alias("example"))
        .select(
            "family",
            "toxic",
            "example.*",
            F.pmod("family", F.lit(_FOLDS)).alias("fold"),
        )
    )


def _word_counts(examples: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the words most associated with toxic text, their counts, and total token counts.

    Counts are by fold and label. Word counts are document frequencies, so repetition within a
    single text cannot create a marker.
    """
    totals = np.zeros((_FOLDS, 2))
    for fold, toxic, num_tokens in (
        examples.groupBy("fold", "toxic").agg(F.sum("tokens")).collect()
    ):
        totals[fold, int(toxic)] = num_tokens
    base_rate = (totals[:, 1].sum() + 1) / (totals.sum() + 2)

    bucket = F.col("fold") * 2 + F.col("toxic").cast("int")
    association = (F.count_if("toxic") - base_rate * F.count("*")) / F.sqrt(
        F.count("*")
    )
    rows = (
        examples.select(
            "fold", "toxic", F.explode(F.array_distinct(F.split("words", " ")))
        )
        .groupBy(F.col("col").alias("word"))
        .agg(
            F.array(
                *[F.count_if(bucket == index) for index in range(2 * _FOLDS)]
            ).alias("counts"),
            F.when(F.count_if("toxic") > 1, association).alias("leaning"),
        )
        .where("leaning > 0")
        .orderBy(F.desc("leaning"), "word")
        .limit(MAX_MARKERS)
        .collect()
    )
    counts = np.array([row.counts for row in rows], float).reshape(-1, _FOLDS, 2)
    return [row.word for row in rows], counts, totals


def _fit_lexicon(
    words: Sequence[str], counts: np.ndarray, totals: np.ndarray
) -> Lexicon:
    """Estimate posterior log-odds from clean and toxic counts, and keep the high-scoring words."""
    if not words or not totals.all():
        return Lexicon()
    base_rate = totals[1] / totals.sum()
    (clean, toxic), (a, b) = counts.T, _MARKER_PRIOR
    marker_loglik = _log_beta(toxic + a, clean + b) - _log_beta(a, b)
    neutral_loglik = toxic * math.log(base_rate) + clean * math.log(1 - base_rate)
    marker_prob = _sigmoid(marker_loglik - neutral_loglik + math.log(_MARKER_ODDS))
    toxic_rate = (
        marker_prob * (toxic + a) / (toxic + clean + a + b)
        + (1 - marker_prob) * base_rate
    )
    log_odds = np.log(toxic_rate / (1 - toxic_rate)) - math.log(
        base_rate / (1 - base_rate)
    )

    marker_indexes = np.flatnonzero(log_odds >= _MIN_LOG_ODDS)
    background_rates = (totals - counts[marker_indexes].sum(0) + 1) / (totals + 1)
    background = min(math.log(background_rates[1] / background_rates[0]), -1e-3)
    return Lexicon(
        {words[index]: float(log_odds[index]) for index in marker_indexes}, background
    )


@np.vectorize
def _log_beta(a: float, b: float) -> float:
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


def _score_out_of_fold(examples: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    """Compute each example's segment ``scores`` using the lexicon fitted without its fold."""

    def score_partition(rows):
        for min_shingle, toxic, num_tokens, words, fold in rows:
            segments = lexicons[fold].segments(words.split(" "))
            yield min_shingle, toxic, num_tokens, [
                segment.score for segment in segments
            ]

    schema = "family bigint, toxic boolean, tokens bigint, scores array<double>"
    return map_partitions(examples, score_partition, schema)


def _calibrate_model(lexicon: Lexicon, oof_rows: Sequence) -> ToxicityModel:
    clean_rows = [row for row in oof_rows if not row.toxic]
    excess_scores = [
        score - _MIN_LOG_ODDS for row in clean_rows for score in row.scores
    ]
    # One pseudo-observation shrinks the decay towards 1, its theoretical value for true log-odds.
    decay = (len(excess_scores) + 1) / (sum(excess_scores) + 1)
    rate = (len(excess_scores) + 1) / (sum(row.tokens for row in clean_rows) + 1)
    model = ToxicityModel(lexicon, decay, math.log(rate) + decay * _MIN_LOG_ODDS)

    features = [[model.evidence(row.scores, row.tokens), 1.0] for row in oof_rows]
    labels = np.array([row.toxic for row in oof_rows], float)
    slope, intercept = _fit_logistic(np.reshape(features, (-1, 2)), labels).tolist()
    return replace(model, slope=slope, intercept=intercept)


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float = 0.01
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + ridge * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probs) - ridge * weights
        )
    return weights


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the significant ``passages`` for each row.

    Each text is scanned in full in a single pass. Null and empty texts get the same score as any
    text with no passages. Null ids and duplicate rows are preserved, other columns are ignored,
    and empty input returns no rows.
    """
    result = _score_text(docs, model, text).alias("judged")
    return docs.select(F.col(id_column).alias("doc_id"), result).select(
        "doc_id", "judged.*"
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Keep rows whose ``score_toxicity`` score is below the threshold, preserving all columns."""
    return docs.where(_score_text(docs, model, text)["score"] < threshold)


def _score_text(docs: DataFrame, model: ToxicityModel, text_column: str) -> Column:
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    passages_ddl = "array<struct<start: bigint, end: bigint, significance: double>>"
    result_schema = StructType.fromDDL(f"score double, passages {passages_ddl}")
    arrow_type = to_arrow_type(result_schema)

    @F.arrow_udf(result_schema)
    def score_batch(texts: pa.Array) -> pa.Array:
        decoded = (data.as_py().decode(errors="replace") for data in texts)
        return pa.array(
            [broadcast_model.value.judge(text) for text in decoded], arrow_type
        )

    return score_batch(utf8(text_column))
