"""Language identification by cross-parsing entropy.

A text is greedily parsed into the longest phrases that occur in each language's training sample.
Encoding a phrase costs about log2 of the sample length in bits, so the phrase count, scaled by that
cost and normalised by the text length, estimates the cross-entropy (Ziv and Merhav, "A measure of
relative entropy between individual sequences", 1993). The language with the lowest cross-entropy
is predicted.

Texts are lowercased and stripped of ASCII digits and punctuation. They are parsed in full, in
segments of ``SEGMENT_BYTES``, so that parsing can be vectorized across texts of different lengths.
Phrases never cross a segment boundary.
"""

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import arrays
from skyledger.llm.suffix_automaton import SuffixAutomaton
from skyledger.llm.words import LOWER_ALPHABETIC, Words

UNDETERMINED = "und"
SEGMENT_BYTES = 256
PASSAGE_CHARS = 256

# Maximum number of training passages across all languages. This bounds the broadcast size, as an
# automaton takes at most 24 bytes per byte of its sample.
MAX_PASSAGES = 8192

_PREDICTION_SCHEMA = "lang_pred string, score double"
_LETTER = r"\p{L}"
_LENGTH_BITS = np.log2(SEGMENT_BYTES)

# A text whose mean phrase length is below this is more likely to be in an unknown language.
_FOREIGN_PHRASE_BYTES = 1.25


@dataclass(frozen=True)
class LanguageModel:
    """A suffix automaton and a per-phrase cost in bits for each language, sorted by name."""

    languages: list[str]
    automata: list[SuffixAutomaton]
    phrase_bits: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred`` and ``score`` for each text."""
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            entropies, sizes = self.cross_entropies(texts.filter(has_letter))
            unknown_entropy = np.full(
                len(sizes), self.phrase_bits.min() / _FOREIGN_PHRASE_BYTES
            )
            all_entropies = np.vstack([entropies, unknown_entropy])
            # Weight the margin in bits per byte by the square root of the text length.
            odds = np.exp2((all_entropies.min(axis=0) - all_entropies) * np.sqrt(sizes))
            predictions[has_letter] = entropies.argmin(axis=0)
            scores[has_letter] = odds[:-1].max(axis=0) / odds.sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED])
        return arrays.to_struct(lang_pred=labels.take(predictions), score=scores)

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return cross-entropies in bits per byte by language and text, and each text's size.

        Every text must contain a letter.
        """
        words = _normalize_words(texts)
        sizes = np.diff(words.starts[words.bounds])
        padding = -sizes % SEGMENT_BYTES
        is_text = np.repeat(
            np.tile([True, False], len(texts)), np.ravel([sizes, padding], "F")
        )
        padded = np.zeros(len(is_text), np.uint8)
        padded[is_text] = np.frombuffer(words.data, np.uint8)
        segments = np.ascontiguousarray(padded.reshape(-1, SEGMENT_BYTES).T)
        offsets = arrays.sizes_to_offsets(sizes + padding)[:-1] // SEGMENT_BYTES
        counts = [
            np.add.reduceat(automaton.count_phrases(segments), offsets)
            for automaton in self.automata
        ]
        # Samples never contain a zero byte, so each padding byte was counted as one phrase.
        return (np.array(counts) - padding) * self.phrase_bits[:, None] / sizes, sizes


def train(labelled: DataFrame, passages_per_language: int = 256) -> LanguageModel:
    """Train a model from ``text`` and ``lang``, building each automaton on an executor.

    Texts are split into passages of ``PASSAGE_CHARS``, and each language is trained on a sample of
    at most ``passages_per_language``. Sampling is by passage hash, so it is unaffected by
    duplicates and row order. Rows with a null ``lang`` or no letters are not sampled.
    """
    labelled = labelled.filter(F.col("lang").isNotNull())
    n_languages = labelled.select("lang").distinct().count()
    if n_languages > MAX_PASSAGES:
        raise ValueError(
            f"lang has {n_languages} values, but a model holds {MAX_PASSAGES} at most"
        )
    n_slots = min(passages_per_language, MAX_PASSAGES // max(n_languages, 1))
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    passages = labelled.select(
        F.col("lang").cast("string"), F.explode(chunks).alias("passage")
    )
    hashed = passages.filter(F.col("passage").rlike(_LETTER)).withColumn(
        "h", F.xxhash64("passage")
    )
    by_slot = hashed.groupBy("lang", F.pmod("h", F.lit(n_slots)).alias("slot"))
    sample = by_slot.agg(F.min_by("passage", "h").alias("passage"))
    automata = sample.groupBy("lang").applyInArrow(
        _build_automaton, "lang string, size long, automaton binary"
    )
    rows = sorted(automata.collect())
    return LanguageModel(
        [row.lang for row in rows],
        [pickle.loads(row.automaton) for row in rows],
        np.log2([row.size for row in rows]) + _LENGTH_BITS,
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its confidence relative to other and unknown languages.

    Each row is scored independently on its full ``text``, so null and duplicate ids have no effect.
    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    has no languages. Ties go to the language name that sorts first. Empty input returns no rows.
    """
    prediction = _predict_language(docs.sparkSession, model).alias("guess")
    predicted = docs.drop("lang_pred", "score").select(
        F.struct("*").alias("row"), prediction
    )
    return predicted.select("row.*", "guess.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the documents that ``with_language`` identifies with at least ``min_score``, unchanged.

    A model with no languages cannot score texts, so it only drops those that have no letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER))
    score = _predict_language(docs.sparkSession, model)["score"].alias("score")
    scored = docs.select(F.struct("*").alias("row"), score)
    return scored.filter((F.col("score") > 0) & (F.col("score") >= min_score)).select(
        "row.*"
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    model_bc = spark.sparkContext.broadcast(model)
    return arrays.map_texts(
        lambda texts: model_bc.value.predict(texts), _PREDICTION_SCHEMA, "text"
    )


def _normalize_words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), LOWER_ALPHABETIC)


def _build_automaton(passages: pa.Table) -> pa.Table:
    sample = _normalize_words(passages.sort_by("slot")["passage"].combine_chunks()).data
    automaton = pickle.dumps(SuffixAutomaton.of(sample))
    return pa.table(
        {"lang": passages["lang"][:1], "size": [len(sample)], "automaton": [automaton]}
    )
