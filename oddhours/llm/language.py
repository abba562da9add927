"""Language identification: predict the language whose character model has the lowest cross-entropy.

A text in a language absent from the training data still has a best match. The prediction is rejected if its
cross-entropy is much higher than that of held-out texts in the predicted language.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count_if,
    expr,
    greatest,
    lit,
    pmod,
    sqrt,
    try_divide,
    xxhash64,
)

from oddhours.llm.arrays import distinct, chunk_by_bytes, segment_sums
from oddhours.llm.columns import expand_struct
from oddhours.llm.kneser_ney import (
    CharacterModel,
    build_models,
    extract_char_ngrams,
    count_ngrams,
)
from oddhours.sources.scratch import workspace

UNDETERMINED = "und"

_CHUNK_BYTES = 1 << 22
# One text in this many is held out for calibration.
_CALIBRATION_FOLDS = 10
# Beyond about this length, topic variation outweighs sampling noise and cross-entropy variance stops shrinking.
_PRECISION_SATURATION_SYMBOLS = 200
_MIN_CALIBRATION_TEXTS = 5
_MIN_STDDEV = 1.0


def _precision(lengths):
    """Return the precision (inverse variance) of cross-entropy by length in symbols. Accepts columns and arrays."""
    return (
        lengths
        * _PRECISION_SATURATION_SYMBOLS
        / (lengths + _PRECISION_SATURATION_SYMBOLS)
    )


@dataclass(frozen=True)
class LanguageProfile:
    """A language's model, with the mean and standard deviation of its cross-entropy on held-out texts.

    With too few held-out texts, both are infinite and nothing is rejected.
    """

    name: str
    model: CharacterModel
    usual_bits: float = math.inf
    spread: float = math.inf

    def typicality(
        self, bits: np.ndarray, lengths: np.ndarray, tolerance: float
    ) -> np.ndarray:
        """Score cross-entropy from 1 (typical) to 0, with 0.5 at `tolerance` standard deviations above the mean."""
        if math.isinf(self.spread):
            return np.ones(len(bits))
        return (
            1
            - np.tanh(
                (bits - self.usual_bits) * np.sqrt(_precision(lengths)) / self.spread
                - tolerance
            )
        ) / 2


def _cross_entropies(
    models: list[CharacterModel], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cross-entropy in bits per symbol for each model and text, and each text's length in symbols."""
    bits, lengths = [], []
    for chunk in chunk_by_bytes(texts, _CHUNK_BYTES):
        ngrams, offsets = extract_char_ngrams(chunk)
        unique_ngrams, inverse = distinct(ngrams)
        totals = [
            segment_sums(model.surprisal(unique_ngrams).take(inverse), offsets)
            for model in models
        ]
        lengths.append(np.diff(offsets))
        bits.append(
            np.reshape(totals, (len(models), len(chunk))) / np.maximum(lengths[-1], 1)
        )
    return np.concatenate(bits, axis=1), np.concatenate(lengths)


def _calibrate(
    held_out: DataFrame, models: dict[int, CharacterModel]
) -> dict[int, tuple[float, float]]:
    """Estimate the mean and standard deviation of cross-entropy for each `label` with enough held-out texts."""

    @arrow_udf("bits double, symbols long")
    def score_by_label(labels: pa.Array, texts: pa.Array) -> pa.Array:
        bits = np.zeros(len(texts))
        lengths = np.zeros(len(texts), np.int64)
        labels = labels.to_numpy()
        for label in models.keys() & set(labels.tolist()):
            label_mask = labels == label
            (bits[label_mask],), lengths[label_mask] = _cross_entropies(
                [models[label]], texts.filter(label_mask)
            )
        return pa.StructArray.from_arrays([bits, lengths], ["bits", "symbols"])

    weight = _precision(col("fit.symbols"))
    bits = col("fit.bits")
    mean = try_divide(F.sum(weight * bits), F.sum(weight))
    text_count = count_if(weight > 0)
    variance = try_divide(
        F.sum(weight * bits**2) - F.sum(weight) * mean**2, text_count - 1
    )
    moments = (
        held_out.select("label", score_by_label("label", "text").alias("fit"))
        .groupBy("label")
        .agg(
            mean.alias("mean"),
            sqrt(greatest(variance, lit(_MIN_STDDEV**2))).alias("spread"),
            text_count.alias("n"),
        )
        .filter(col("n") >= _MIN_CALIBRATION_TEXTS)
    )
    return {row.label: (row.mean, row.spread) for row in moments.collect()}


def train_language_models(
    docs: DataFrame, max_languages: int = 1000, max_ngrams: int = 2_000_000
) -> list[LanguageProfile]:
    """Train one model per non-null `lang` on the `text` column. Languages whose texts have no letters are skipped.

    N-grams are counted over all texts. The models keep at most `max_ngrams` n-grams in total, at up to 32 bytes
    each, which bounds the data sent to tasks. Raises ValueError if `lang` has more than `max_languages` values.
    """
    docs = docs.filter("lang IS NOT NULL")
    names = sorted(
        row.lang for row in docs.select("lang").distinct().take(max_languages + 1)
    )
    if len(names) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    if not names:
        return []
    # Texts of language n are labelled 2n, or 2n + 1 if held out for calibration. Duplicates land in the same split.
    lang_index = array_position(lit(names), col("lang")) - 1
    is_held_out = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    labelled = docs.select(
        (2 * lang_index + is_held_out.cast("long")).alias("label"), "text"
    )
    with workspace(docs.sparkSession) as save:
        # Model 2n trains on both splits; calibration model 2n + 1 excludes the held-out split.
        model_labels = expr(
            "explode(IF(label % 2 = 0, array(label, label + 1), array(label - 1)))"
        )
        counts = save(count_ngrams(labelled)).select(
            model_labels.alias("label"), "gram", "count"
        )
        counts = counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))
        models = build_models(save(counts), max_ngrams // len(names), save)
    calibration = _calibrate(
        labelled.filter("label % 2 = 1"),
        {label: models[label] for label in models if label % 2},
    )
    return [
        LanguageProfile(
            name, models[2 * lang_index], *calibration.get(2 * lang_index + 1, ())
        )
        for lang_index, name in enumerate(names)
        if 2 * lang_index in models
    ]


def _predict_language(
    text: Column, languages: list[LanguageProfile], tolerance: float
) -> Column:
    names = np.array([language.name for language in languages], object)

    @arrow_udf(
        "lang_pred string, score double, bits_per_symbol double, rejected boolean"
    )
    def predict(texts: pa.Array) -> pa.Array:
        bits, lengths = _cross_entropies(
            [language.model for language in languages], texts
        )
        best_index = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        posterior = 1 / np.exp2((min_bits - bits) * _precision(lengths)).sum(axis=0)
        typicality = np.array(
            [
                language.typicality(min_bits, lengths, tolerance)
                for language in languages
            ]
        )
        typicality = typicality[best_index, np.arange(len(texts))] * (lengths > 0)
        fields = {
            "lang_pred": pa.array(
                np.where(lengths > 0, names[best_index], UNDETERMINED), pa.string()
            ),
            "score": posterior * typicality,
            "bits_per_symbol": pa.array(min_bits, mask=lengths == 0),
            "rejected": typicality < 0.5,
        }
        return pa.record_batch(fields).to_struct_array()

    return predict(text)


def identify_languages(
    docs: DataFrame, languages: list[LanguageProfile], tolerance: float = 5.0
) -> DataFrame:
    """Add `lang_pred`, `score`, `bits_per_symbol` and `rejected` columns, based on each document's full text.

    `lang_pred` is the best match, even if `rejected` for a cross-entropy more than `tolerance` standard deviations
    above the mean. `score`, from 0 to 1, drops when another language fits nearly as well or the fit is atypical.
    Ties go to the first language. Null texts, texts without letters, and all texts if `languages` is empty are
    marked undetermined and rejected, with a score of 0.
    """
    if languages:
        return expand_struct(docs, _predict_language(col("text"), languages, tolerance))
    default_fields = f"'{UNDETERMINED}' AS lang_pred, 0D AS score, double(NULL) AS bits_per_symbol, true AS rejected"
    return expand_struct(docs, expr(f"struct({default_fields})"))
