"""Hierarchical language identification: predict the family, then the language within it.

Each stage uses one-vs-one linear SVMs over hashed character n-grams. A classifier for two closely
related languages therefore learns only the features that distinguish that pair, and the second
stage evaluates only the classifiers of the predicted family. Classifiers are trained in parallel,
one Spark group each, on a bounded sample. Prediction uses the full text and requires no shuffle.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import combinations
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.texts import text_or_empty
from spokewise.llm.workers import make_arrow_udf

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 1_000
MIN_SCORE = 0.55
MAX_LANGUAGES = 1_000
MAX_CLASSIFIERS = 4_096

# ISO 639-1 codes by family. A region, as in pt-BR, is ignored. Any other code is its own family.
LANGUAGE_FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
}

_NGRAM_HASH_BITS = 14
_NUM_NGRAM_BUCKETS = 2**_NGRAM_HASH_BITS
# All letters are below this code point. Each 256-code-point page is a feature, a proxy for script.
_NUM_CODE_POINTS = 0x40000
_NUM_UNICODE_PAGES = _NUM_CODE_POINTS // 256
_NUM_FEATURES = _NUM_NGRAM_BUCKETS + _NUM_UNICODE_PAGES
_MAX_NGRAM_LENGTH = 4
_CHUNK_CHARS = 2**18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SEPARATOR = ord(" ")

_SVM_COST = 4.0
_TOLERANCE = 0.02
# Sigmoid slope: a decision value of 1, the SVM's margin boundary, scores 0.98.
_SCORE_SLOPE = 4.0


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks.

    All other code points, including the last entry, map to the separator.
    """
    return np.array(
        [
            (
                ord(character.lower()[0])
                if unicodedata.category(character)[0] in "LM"
                else _SEPARATOR
            )
            for character in map(chr, range(_NUM_CODE_POINTS))
        ],
        np.uint32,
    )


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector as (indices, values), empty if the text has no letters.

    The values are the square roots of the relative feature frequencies.
    """
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.int64), np.empty(0, np.float32)
    counts = 0
    for start in range(0, len(text), _CHUNK_CHARS):
        chunk = f" {text[start : start + _CHUNK_CHARS]} ".encode("utf-32-le")
        codes = _build_case_fold_table().take(np.frombuffer(chunk, "<u4"), mode="clip")
        in_word = codes != _SEPARATOR
        codes = codes[np.concatenate([[True], in_word[1:] | in_word[:-1]])]
        ngram_hashes = [codes * _HASH_MULTIPLIER]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] ^ codes[offset:]) * _HASH_MULTIPLIER
            )
        feature_ids = [hashes >> (32 - _NGRAM_HASH_BITS) for hashes in ngram_hashes]
        feature_ids.append(_NUM_NGRAM_BUCKETS + (codes[codes != _SEPARATOR] >> 8))
        counts += np.bincount(np.concatenate(feature_ids), minlength=_NUM_FEATURES)
    indices = np.flatnonzero(counts > 0)
    frequencies = counts[indices].astype(np.float32)
    return indices, np.sqrt(frequencies / frequencies.sum())


def _sparse_features(texts: pa.Array) -> pa.Array:
    vectors = list(map(_extract_features, texts.to_pylist()))
    indices = pa.array(
        [indices.astype(np.int16) for indices, _ in vectors], pa.list_(pa.int16())
    )
    values = pa.array([values for _, values in vectors], pa.list_(pa.float32()))
    return pa.StructArray.from_arrays([indices, values], ["grams", "values"])


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Class weights are balanced, so both classes count equally regardless of size. The dual is
    strictly convex, so the solver always converges to the tolerance.
    """
    examples = examples.sort_by([("draw", "ascending"), ("language", "ascending")])
    labels = examples["side"].to_numpy()
    indices = [row.values.to_numpy().astype(np.intp) for row in examples["grams"]]
    values = [
        row.values.to_numpy() * y for row, y in zip(examples["values"], labels.tolist())
    ]
    class_fractions = np.where(labels > 0, (labels > 0).mean(), (labels < 0).mean())
    ridge_terms = (class_fractions / _SVM_COST).tolist()

    weights = np.zeros(_NUM_FEATURES)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    max_step = np.inf
    while max_step > _TOLERANCE:
        max_step = 0.0
        for i in rng.permutation(len(labels)).tolist():
            gradient = weights[indices[i]] @ values[i] - 1 + ridge_terms[i] * duals[i]
            if step := max(-gradient / (1 + ridge_terms[i]), -duals[i]):
                duals[i] += step
                weights[indices[i]] += step * values[i]
                max_step = max(max_step, abs(step))
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.astype(np.float32)]}
    )


@dataclass(frozen=True)
class _OneVsOneClassifier:
    """A one-vs-one classifier with alphabetically sorted classes and one weight row per pair."""

    classes: list[str]
    weights: np.ndarray

    def winner(self, indices: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and its minimum margin, which also breaks ties."""
        margins = {name: [np.inf] for name in self.classes}
        decision_values = (self.weights.take(indices, axis=1) @ values).tolist()
        for (positive, negative), margin in zip(
            combinations(self.classes, 2), decision_values
        ):
            margins[positive].append(margin)
            margins[negative].append(-margin)
        scores = {
            name: (sum(m > 0 for m in vals), min(vals))
            for name, vals in margins.items()
        }
        best_class = max(scores, key=scores.get)
        return best_class, scores[best_class][1]


@dataclass(frozen=True)
class LanguageModel:
    """The result of `fit_languages`: a family classifier and one language classifier per family."""

    families: _OneVsOneClassifier
    within: dict[str, _OneVsOneClassifier]

    @cached_property
    def _is_known_page(self) -> np.ndarray:
        classifiers = (self.families, *self.within.values())
        return np.vstack(
            [clf.weights[:, _NUM_NGRAM_BUCKETS:] for clf in classifiers]
        ).any(axis=0)

    def _familiar_share(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Return the fraction of a text's letters that belong to scripts seen in training."""
        pages = slice(np.searchsorted(indices, _NUM_NGRAM_BUCKETS), None)
        freqs = values[pages] ** 2
        return float(
            freqs[self._is_known_page[indices[pages] - _NUM_NGRAM_BUCKETS]].sum()
            / freqs.sum()
        )

    def predict(self, text: str) -> tuple[str, float]:
        indices, values = _extract_features(text)
        if not len(indices) or not self.within:
            return UNDETERMINED, 0.0
        family, family_margin = self.families.winner(indices, values)
        language, language_margin = self.within[family].winner(indices, values)
        margin = min(family_margin, language_margin)
        if margin < np.inf:
            margin *= self._familiar_share(indices, values)
        return language, 1 / (1 + exp(-_SCORE_SLOPE * margin))


def _fit_pairwise_weights(
    df: DataFrame,
    text_counts: dict[str, int],
    class_pairs: list[tuple],
    rows_per_language: int,
) -> np.ndarray:
    """Train a binary SVM for each class pair, given as two lists of languages."""
    weights = np.zeros((len(class_pairs), _NUM_FEATURES), np.float32)
    if not class_pairs:
        return weights
    spark = df.sparkSession
    # Pre-filter by hash, with headroom, so only texts that may be in the sample are shuffled.
    rates = [(1.25 * rows_per_language + 20) / count for count in text_counts.values()]
    rates = spark.createDataFrame(
        pa.table({"language": list(text_counts), "share": rates})
    )
    filtered = (
        df.join(F.broadcast(rates), "language").filter("draw < share").drop("share")
    )
    rank = F.row_number().over(Window.partitionBy("language").orderBy("draw"))
    sample = (
        filtered.distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= rows_per_language)
    )

    features_udf = make_arrow_udf(
        _sparse_features, "grams array<short>, values array<float>"
    )
    examples = sample.withColumn("features", features_udf("text"))
    labels = [
        {"language": language, "machine": classifier_id, "side": label}
        for classifier_id, pair in enumerate(class_pairs)
        for label, languages in zip((1, -1), pair)
        for language in languages
    ]
    labels = spark.createDataFrame(pa.Table.from_pylist(labels))
    train_df = examples.select("language", "draw", "features.*").join(
        F.broadcast(labels), "language"
    )
    by_classifier = train_df.groupBy("machine")
    weights_df = by_classifier.applyInArrow(
        _fit_svm, "machine long, weights array<float>"
    )
    for classifier_id, row in zip(*weights_df.toArrow().columns):
        weights[classifier_id.as_py()] = row.values.to_numpy()
    return weights


def fit_languages(
    labelled_df: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    families: Mapping[str, Iterable[str]] = LANGUAGE_FAMILIES,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model on at most `rows_per_language` distinct texts of each labelled language.

    Sampling uses a hash of the text, so it is independent of row order and duplicate texts count
    once. Rows with a null label or no letters are ignored. The model is broadcast, so a ValueError
    is raised if it would need more than `MAX_CLASSIFIERS` binary classifiers of 70 kB each.
    """
    text = text_or_empty(text_column)
    valid_df = labelled_df.select(
        F.col(label_column).cast("string").alias("language"),
        text.alias("text"),
        (F.xxhash64(text) / 2.0**64 + 0.5).alias("draw"),
    ).filter(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = valid_df.groupBy("language").agg(F.approx_count_distinct("draw"))
    text_counts = dict(counts.orderBy("language").limit(MAX_LANGUAGES + 1).collect())

    family_map = {
        language: name for name, languages in families.items() for language in languages
    }
    members = defaultdict(list)
    for language in text_counts:
        code = re.split("[-_]", language.lower())[0]
        members[family_map.get(language) or family_map.get(code, code)].append(language)
    names = sorted(members)
    class_groups = [[members[name] for name in names]]
    class_groups += [[[language] for language in members[name]] for name in names]
    class_pairs = [list(combinations(classes, 2)) for classes in class_groups]
    if len(text_counts) > MAX_LANGUAGES or sum(map(len, class_pairs)) > MAX_CLASSIFIERS:
        raise ValueError(
            "there are too many languages for one model; group more into families"
        )

    weights = _fit_pairwise_weights(
        valid_df, text_counts, sum(class_pairs, []), rows_per_language
    )
    family_weights, *lang_weights = np.split(
        weights, np.cumsum(list(map(len, class_pairs)))[:-1]
    )
    return LanguageModel(
        _OneVsOneClassifier(names, family_weights),
        {
            name: _OneVsOneClassifier(members[name], w)
            for name, w in zip(names, lang_weights)
        },
    )


def _predict_language(
    documents: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(broadcast_model.value.predict, texts.to_pylist())), result_type
        )

    predict_udf = make_arrow_udf(predict_language, "lang_pred string, score double")
    return predict_udf(text_or_empty(text_column))


def with_language(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, predicted from the full text alone, and a confidence `score` from 0 to 1.

    The score is a sigmoid of the prediction's minimum margin. A score of 0.5 means no confidence,
    e.g. for a script not seen in training. Exact ties are broken alphabetically. Null texts and
    texts without letters get 'und' and 0, as do all texts if the model has no languages. Duplicate
    rows are preserved, and empty input yields an empty result.
    """
    prediction = _predict_language(documents, model, text_column)
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose text has a letter and scores at least `min_score`.

    A model with no languages cannot score texts, so only texts without letters are dropped.
    """
    if not model.within:
        return documents.filter(text_or_empty(text_column).rlike(r"\p{L}"))
    score = _predict_language(documents, model, text_column)["score"]
    return documents.filter((score > 0) & (score >= min_score))
