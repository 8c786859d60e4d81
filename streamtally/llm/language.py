"""Language identification by minimum cross-entropy over per-language character models.

A text is rejected if its cross-entropy under the best model is well above what is typical for that
language. The threshold is calibrated on labelled texts held out from a preliminary set of models.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    make_valid_utf8,
    octet_length,
    percentile,
    sqrt,
)

from streamtally.functions.columns import named
from streamtally.llm.frames import broadcast_if_small, uniform
from streamtally.llm.kneser_ney import (
    CharNgramModel,
    CharNgrams,
    count_ngrams,
    fit_ngram_models,
    compute_surprisals,
)
from streamtally.llm.tasks import with_kernel_columns
from streamtally.session import stage

UNDETERMINED = "und"
# Texts vary by more than sampling noise, so cap the effective sample size at this many characters.
MAX_EFFECTIVE_LENGTH = 200


@dataclass(frozen=True)
class LanguageSettings:
    """Training and calibration settings for language identification.

    ``order`` is the n-gram order, and ``max_grams`` caps the total n-grams across all models.

    ``calibration_share`` of the labelled texts are held out to set the rejection threshold, so
    that the false rejection rate on similar texts is at most ``false_rejections``. A text within
    ``tolerance`` bits per character of its language's mean cross-entropy is never rejected.
    """

    order: int = 4
    max_grams: int = 1_000_000
    calibration_share: float = 0.1
    false_rejections: float = 0.001
    tolerance: float = 1.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier with calibrated rejection thresholds.

    ``typical`` holds each language's mean cross-entropy, which a text may exceed by ``spread``
    divided by the square root of its effective length. A language with no calibration texts has no
    rejection threshold.
    """

    settings: LanguageSettings
    models: dict[str, CharNgramModel]
    typical: dict[str, float]
    spread: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: LanguageSettings = LanguageSettings(),
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> LanguageIdentifier:
        """Train on the full text of every row with a non-null text and language."""
        labelled = docs.select(
            _to_valid_utf8(text_col), named(lang_col).cast("string")
        ).toDF("text", "lang")
        labelled = labelled.dropna()
        # Split by text hash so duplicates of a holdout text cannot leak into the training split.
        is_holdout = uniform("text") < settings.calibration_share
        train_counts, holdout_counts = (
            stage(
                count_ngrams(labelled.filter(condition), settings.order), "gram-counts"
            )
            for condition in (~is_holdout, is_holdout)
        )
        preliminary_models = fit_ngram_models(
            train_counts, settings.order, settings.max_grams
        )
        lang_means, spread = _calibrate(
            labelled.filter(is_holdout), preliminary_models, settings
        )
        counts = (
            train_counts.union(holdout_counts)
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
        )
        return cls(
            settings,
            fit_ngram_models(counts, settings.order, settings.max_grams),
            lang_means,
            spread,
        )

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``score``, ``cross_entropy`` (bits per character) and ``rejected``.

        Only the text column is used, without truncation. The score is the predicted language's
        posterior probability over all languages plus an "unknown" class. Rejected texts still
        report their closest language, with ties broken alphabetically.

        Null texts and texts without letters are labelled ``und``, score 0 and are rejected. If no
        models were fitted, all other texts are also ``und`` but are not rejected. Duplicate rows
        get identical results, and empty input produces empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = (
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        return with_kernel_columns(
            docs,
            lambda texts: broadcast_model.value._judge(texts),
            schema,
            _to_valid_utf8(text_col),
        )

    def _judge(self, texts: pa.Array) -> tuple:
        ngrams = CharNgrams(texts, self.settings.order)
        langs = list(self.models) or [UNDETERMINED]
        entropies = np.zeros((len(langs), len(texts)))
        for lang_idx, bits in enumerate(
            compute_surprisals(self.models.values(), ngrams.distinct)
        ):
            entropies[lang_idx] = ngrams.mean(bits)
        best_idx = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)

        n_effective = _effective_length(np.maximum(ngrams.lengths, 1))
        threshold = np.array([self.typical.get(lang, np.inf) for lang in langs])[
            best_idx
        ]
        threshold += np.maximum(
            self.settings.tolerance, self.spread / np.sqrt(n_effective)
        )
        neg_log_prob = np.logaddexp2.reduce(
            (min_entropy - np.vstack([entropies, threshold])) * n_effective
        )
        has_prediction = ngrams.has_letter & bool(self.models)
        return (
            np.where(has_prediction, np.array(langs, object)[best_idx], UNDETERMINED),
            np.where(has_prediction, np.exp2(-neg_log_prob), 0.0),
            pa.array(min_entropy, mask=~has_prediction),
            ~ngrams.has_letter | (min_entropy > threshold),
        )


def _to_valid_utf8(text_col: str) -> Column:
    return make_valid_utf8(named(text_col).cast("string"))


def _effective_length(length: Column | np.ndarray) -> Column | np.ndarray:
    return 1 / (1 / length + 1 / MAX_EFFECTIVE_LENGTH)


def _calibrate(
    holdout: DataFrame, models: dict[str, CharNgramModel], settings: LanguageSettings
) -> tuple[dict[str, float], float]:
    """Return each language's mean holdout cross-entropy and the allowed spread around it.

    The spread is the larger of the empirical quantile and a normal approximation based on the
    per-character variance, because a small sample cannot estimate a tail quantile reliably.
    """
    broadcast_models = holdout.sparkSession.sparkContext.broadcast(models)

    def score_texts(texts: pa.Array, langs: pa.Array) -> tuple:
        ngrams = CharNgrams(texts, settings.order)
        moments = np.zeros((2, len(texts)))
        surprisals = compute_surprisals(
            broadcast_models.value.values(), ngrams.distinct
        )
        for lang, bits in zip(broadcast_models.value, surprisals, strict=True):
            lang_mask = langs.to_numpy(zero_copy_only=False) == lang
            moments[:, lang_mask] = (
                ngrams.mean(bits)[lang_mask],
                ngrams.mean(bits**2)[lang_mask],
            )
        return ngrams.lengths, moments[0], np.maximum(moments[1] - moments[0] ** 2, 0)

    schema = "length long, bits double, variance double"
    length, bits = col("length"), col("bits")
    scored = with_kernel_columns(holdout, score_texts, schema, col("text"), col("lang"))
    scored = stage(scored.filter(bits > 0).drop("text"), "calibration")
    weighted_mean = F.round(F.sum(bits * length) / F.sum(length), 4)
    lang_means = stage(
        scored.groupBy("lang").agg(weighted_mean.alias("typical")), "typical"
    )

    residual = F.round((bits - col("typical")) * sqrt(_effective_length(length)), 2)
    quantile = 1 - settings.false_rejections
    normal_approx = NormalDist().inv_cdf(quantile) * sqrt(avg("variance"))
    joined = scored.join(
        broadcast_if_small(lang_means, octet_length("lang") + 32), "lang"
    )
    spread = joined.agg(
        F.round(greatest(percentile(residual, quantile), normal_approx), 2)
    ).first()[0]
    return dict(lang_means.collect()), spread or 0.0
