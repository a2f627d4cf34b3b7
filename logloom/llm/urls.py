"""Filter URLs by host and path rules, falling back to the likelihood ratio of two character language models.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs. Their per-character
log-likelihood ratio is converted to a probability by a logistic curve fitted on held-out URLs. The models are far
more confident about hosts seen in training, so unseen hosts are calibrated separately.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from logloom.llm.arrays import (
    chunks,
    find_in_sorted,
    segment_indices,
    sigmoid,
    segment_sums,
    to_bytes,
)
from logloom.llm.frames import (
    lower_ascii,
    packed,
    apply_text_udf,
    checkpoint_df,
    share,
    sanitize_text,
    with_struct_fields,
)
from logloom.llm.sampling import stratified_sample_by_hash

ALLOW, BLOCK = "allow", "block"

MAX_CONTEXT = 5
MIN_BLOCK_PROBABILITY = 0.9
MAX_TRAINING_URLS = 50_000
MAX_TRAINING_BYTES = 12 << 20

_CONTEXT_LENGTH_LIMIT = 6
_HOST_PATTERN = "[^/?#]*"
_ALPHABET_SIZE = 256
_BOUNDARY_SYMBOL = 0xFF  # Never occurs in UTF-8. It terminates each URL and so also marks the start of the next.
_CALIBRATION_FOLDS = 5
_MAX_LOG_RATIO = 20.0
_NEWTON_STEPS = 50


class UrlRule(NamedTuple):
    """A verdict for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


class MarkovModel:
    """A variable-order, byte-level Markov model with Witten-Bell smoothing.

    An n-gram is encoded as an integer: a 1 followed by its bytes. ``ngrams`` must be sorted and include the context
    of every n-gram. Counts of pruned n-grams go to the escape mass, with which a context backs off to a shorter one.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        self._grams = np.append(1, ngrams)
        self._counts = np.append(counts[ngrams >> 8 == 1].sum(), counts).astype(float)
        context_indices = find_in_sorted(self._grams, ngrams >> 8)
        distinct_successors = np.bincount(
            context_indices, minlength=len(self._grams)
        ).clip(min=1)
        self._totals = self._counts + distinct_successors
        self._escapes = self._totals - np.bincount(
            context_indices, counts, len(self._grams)
        )

    def log_probabilities(self, ngrams_by_length: Sequence[np.ndarray]) -> np.ndarray:
        """Return the natural log probability of each symbol, given the n-grams from `extract_url_ngrams`."""
        probability = np.full(len(ngrams_by_length[0]), 1 / _ALPHABET_SIZE)
        for ngrams in ngrams_by_length:
            context_indices = find_in_sorted(self._grams, ngrams >> 8)
            ngram_indices = find_in_sorted(self._grams, ngrams)
            mass = (
                np.where(ngram_indices >= 0, self._counts[ngram_indices], 0)
                + self._escapes[context_indices] * probability
            )
            probability = np.where(
                context_indices >= 0, mass / self._totals[context_indices], probability
            )
        return np.log(probability)


class CalibrationCurve(NamedTuple):
    """A logistic curve that maps the log-likelihood ratio to a probability."""

    slope: float = 0.0
    intercept: float = 0.0


@dataclass(frozen=True)
class UrlModel:
    """The two language models, their training ``hosts``, and the calibration curves for unseen and known hosts."""

    accepted: MarkovModel
    rejected: MarkovModel
    max_context: int
    hosts: pa.Array
    curves: tuple[CalibrationCurve, CalibrationCurve] = (
        CalibrationCurve(),
        CalibrationCurve(),
    )

    def score(self, urls: pa.Array) -> dict[str, np.ndarray]:
        """Return each URL's per-symbol log-likelihood ratio (rejected/accepted), known-host flag and block probability."""
        ngrams, offsets = extract_url_ngrams(urls, self.max_context)
        symbol_log_ratios = self.rejected.log_probabilities(
            ngrams
        ) - self.accepted.log_probabilities(ngrams)
        log_ratio = segment_sums(symbol_log_ratios, offsets) / np.diff(offsets)
        hosts = pc.struct_field(
            pc.extract_regex(pc.ascii_lower(urls), f"://(?P<host>{_HOST_PATTERN})"),
            "host",
        ).fill_null("")
        is_known = pc.is_in(hosts, self.hosts).to_numpy(zero_copy_only=False)
        slope, intercept = np.array(self.curves)[is_known.astype(int)].T
        return {
            "log_ratio": log_ratio,
            "is_known_host": is_known,
            "block_probability": sigmoid(slope * log_ratio + intercept),
        }


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    min_probability: float = MIN_BLOCK_PROBABILITY,
) -> DataFrame:
    """Add a ``verdict`` for each ``url`` in ``pages``, from the matching rule or, if there is none, from the model.

    Adds the columns of `apply_rules`, ``log_ratio``, ``is_known_host`` and ``block_probability``, overwriting any
    existing columns with those names.

    The model scores the full URL, treats null as empty, and blocks at ``min_probability`` or above. Duplicate rows
    are preserved, and empty input produces empty output. No shuffle is required.
    """
    scored = _score_urls(apply_rules(pages, rules), model)
    predicted_verdict = when(
        col("block_probability") >= min_probability, BLOCK
    ).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", predicted_verdict))


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and the longest matching ``rule`` with its ``verdict``.

    The last two are null if no rule matches; ties in length go to the first rule listed. The host follows the first
    ``://`` and is ASCII-lowercased. A URL that is null or lacks ``://`` has an empty host and path.
    """
    parsed = with_struct_fields(pages, _parts())

    def build_result(name: str | None, verdict: str | None) -> Column:
        return struct(
            lit(name).cast("string").alias("rule"),
            lit(verdict).cast("string").alias("verdict"),
        )

    def matches_rule(rule: UrlRule) -> Column:
        return concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)

    longest_first = sorted(rules, key=lambda rule: -len(str(rule)))
    rule_results = [
        when(matches_rule(rule), build_result(str(rule), rule.verdict))
        for rule in longest_first
    ]
    return with_struct_fields(parsed, coalesce(*rule_results, build_result(None, None)))


def fit_url_model(
    labelled_urls: DataFrame,
    max_context: int = MAX_CONTEXT,
    max_grams: int | None = None,
    max_urls: int = MAX_TRAINING_URLS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> UrlModel:
    """Train a model on the distinct (``url``, ``verdict``) pairs in which neither value is null.

    Samples at most ``max_urls`` untruncated URLs and ``max_bytes`` in total, by hash, half for each verdict. This
    bounds the size of the models, which keep every sampled n-gram unless ``max_grams`` limits each to its most
    frequent ones. The ratio is calibrated on a holdout of a fifth of the hosts and a fifth of the URLs, scored by
    models trained on the rest. If a curve's holdout lacks either verdict, or its fitted slope is not positive, that
    curve assigns every URL a probability of 0.5.
    """
    if not 0 <= max_context <= _CONTEXT_LENGTH_LIMIT:
        raise ValueError(f"a context can be at most {_CONTEXT_LENGTH_LIMIT} bytes long")
    labelled = (
        labelled_urls.select("url", (col("verdict") == BLOCK).alias("rejected"))
        .dropna()
        .distinct()
    )
    sampling_columns = {
        "url": sanitize_text("url"),
        "draw": xxhash64("url", "rejected"),
        "bytes": octet_length("url"),
    }
    labelled = checkpoint_df(labelled.withColumns(sampling_columns))
    strata = [
        labelled.filter(col("rejected") == is_rejected) for is_rejected in (False, True)
    ]
    sampled = labelled.join(
        stratified_sample_by_hash(strata, "draw", max_urls, max_bytes), "draw", "semi"
    )
    examples = packed(sampled.select("url", "rejected"))

    folds = (
        pmod(xxhash64(key), _CALIBRATION_FOLDS) for key in (_parts()["host"], "url")
    )
    is_holdout = least(*folds) == 0
    holdout = _score_urls(
        examples.filter(is_holdout),
        _fit_uncalibrated_model(examples.filter(~is_holdout), max_context, max_grams),
    )
    ratio_bin = F.round(
        greatest(least("log_ratio", lit(_MAX_LOG_RATIO)), lit(-_MAX_LOG_RATIO)), 2
    )
    bin_counts = (
        holdout.groupBy("is_known_host", ratio_bin, "rejected").count().toArrow()
    )
    is_known, *histogram = (column.to_numpy() for column in bin_counts.columns)
    curves = tuple(
        _fit_platt_scaling(*(column[mask] for column in histogram))
        for mask in (~is_known, is_known)
    )
    return replace(
        _fit_uncalibrated_model(examples, max_context, max_grams), curves=curves
    )


def extract_url_ngrams(
    urls: pa.Array, max_context: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram of each length ending at each symbol (0 if there is too little context), and the URL offsets."""
    data, offsets = to_bytes(pc.ascii_lower(urls))
    symbols = np.insert(data, offsets[1:], _BOUNDARY_SYMBOL).astype(np.int64)
    offsets = offsets + np.arange(len(offsets))
    position_in_url = np.arange(len(symbols)) - offsets[segment_indices(offsets)] + 1
    ngrams = [symbols | 1 << 8]
    for context_length in range(1, max_context + 1):
        ngrams.append(
            np.where(
                position_in_url >= context_length,
                np.roll(ngrams[-1], 1) << 8 | symbols,
                0,
            )
        )
    return ngrams, offsets


def _parts() -> Column:
    host, path = (
        regexp_extract(coalesce("url", lit("")), f"://({_HOST_PATTERN})([^?#]*)", group)
        for group in (1, 2)
    )
    return struct(lower_ascii(host).alias("host"), path.alias("path"))


def _fit_uncalibrated_model(
    examples: DataFrame, max_context: int, max_grams: int | None
) -> UrlModel:
    partial_counts = examples.mapInArrow(
        partial(_count_ngrams, max_context), "gram bigint, n bigint, rejected bigint"
    )
    class_sums = (
        F.sum(col("n") - col("rejected")).alias("accepted"),
        F.sum("rejected").alias("rejected"),
    )
    counts = checkpoint_df(partial_counts.groupBy("gram").agg(*class_sums))
    accepted, rejected = (
        _build_markov_model(counts, name, max_grams)
        for name in ("accepted", "rejected")
    )
    (hosts,) = examples.select(_parts()["host"]).distinct().toArrow().columns
    return UrlModel(accepted, rejected, max_context, hosts.combine_chunks())


def _build_markov_model(
    counts: DataFrame, count_column: str, max_grams: int | None
) -> MarkovModel:
    observed = counts.select("gram", count_column).filter(col(count_column) > 0)
    if max_grams is not None:
        # An n-gram's context is at least as frequent and encodes to a smaller integer, so it also survives pruning.
        observed = observed.orderBy(desc(count_column), "gram").limit(max_grams)
    return MarkovModel(
        *(values.to_numpy() for values in observed.toArrow().sort_by("gram").columns)
    )


def _score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    broadcast_model = share(pages.sparkSession, model)
    schema = "log_ratio double, is_known_host boolean, block_probability double"
    return with_struct_fields(
        pages,
        apply_text_udf(
            lambda urls: broadcast_model.value.score(urls), schema, sanitize_text("url")
        ),
    )


def _count_ngrams(
    max_context: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["url"]):
            ngrams_by_length, offsets = extract_url_ngrams(
                batch["url"][chunk], max_context
            )
            is_rejected = batch["rejected"][chunk].to_numpy(zero_copy_only=False)[
                segment_indices(offsets)
            ]
            for ngrams in ngrams_by_length:
                unique_ngrams, inverse, counts = np.unique(
                    ngrams[ngrams > 0], return_inverse=True, return_counts=True
                )
                rejected_counts = np.bincount(
                    inverse[is_rejected[ngrams > 0]], minlength=len(unique_ngrams)
                )
                yield pa.record_batch(
                    {"gram": unique_ngrams, "n": counts, "rejected": rejected_counts}
                )


def _fit_platt_scaling(
    log_ratios: np.ndarray, is_rejected: np.ndarray, counts: np.ndarray
) -> CalibrationCurve:
    """Fit a logistic slope and intercept to a histogram. Smoothed targets keep them finite (Platt, 1999)."""
    n_rejected = counts[is_rejected].sum()
    n_accepted = counts[~is_rejected].sum()
    if not n_rejected or not n_accepted:
        return CalibrationCurve()
    targets = np.where(
        is_rejected, (n_rejected + 1) / (n_rejected + 2), 1 / (n_accepted + 2)
    )
    features = np.column_stack([log_ratios, np.ones(len(log_ratios))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ coefficients)
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + np.eye(2) / 10
        coefficients -= np.linalg.solve(
            hessian, features.T @ (counts * (predicted - targets))
        )
    return (
        CalibrationCurve(*coefficients.tolist())
        if coefficients[0] > 0
        else CalibrationCurve()
    )
