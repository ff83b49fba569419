"""Naming the language of a text with bit-sliced Bloom filters.

The n-grams that are common in each language go into one table of bit masks,
one bit per language.  The masks at the places of an n-gram, combined with
AND, tell at once all languages that have it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.text import flat_utf8, slices

UNKNOWN = "und"
_BYTES_AT_ONCE = 4 << 20
_SLOTS = 1 << 19
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def _letters(text: Column) -> Column:
    """Lower-case words of letters only, each between single spaces; null without a letter."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")
    return F.when(text.rlike(r"\p{L}"), F.concat(F.lit(" "), plain, F.lit(" ")))


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of four bytes within the texts, as integers, and the offsets of the texts."""
    if len(data) < 4:
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    wide = data.astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    inside = np.ones(len(data), bool)
    for back in (1, 2, 3):
        inside[np.maximum(offsets[1:] - back, 0)[offsets[1:] > 0]] = False
    ends = np.concatenate([[0], np.cumsum(inside)])[offsets]
    return grams[inside[:-3]], ends


def _places(grams: np.ndarray) -> list[np.ndarray]:
    """Places of each n-gram in the table of masks."""
    mixed = grams ^ grams >> np.uint32(15)
    return [(mixed * factor >> np.uint32(13)).astype(np.intp) for factor in _FACTORS]


@dataclass(frozen=True)
class LanguageFilters:
    """``masks[w, slot]`` holds bit b for language 64 * w + b; ``false_share`` is each language's share
    of false positives."""

    languages: list[str]
    masks: np.ndarray
    false_share: np.ndarray


def _count_grams(batches):
    for batch in batches:
        table = batch.to_pandas()
        for lang, rows in table.groupby("lang"):
            data, offsets = flat_utf8(pa.array(rows["letters"], pa.large_string()))
            for i, j in slices(offsets, _BYTES_AT_ONCE):
                grams, _ = _grams(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                grams, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_pandas(pd.DataFrame(
                    {"lang": lang, "gram": grams.astype(np.int64), "n": n.astype(np.int64)}), preserve_index=False)


def fit_languages(examples: DataFrame, min_share: float = 2e-5) -> LanguageFilters:
    """Filters learnt from all rows of (text, lang); rows with a null in either are left out.

    An n-gram belongs to a language if it is at least ``min_share`` of the
    language's n-grams.  This bounds the filter of a language to
    1 / ``min_share`` n-grams, however much text there is.
    """
    letters = examples.select("lang", _letters(F.col("text")).alias("letters")).dropna()
    counts = (letters.mapInArrow(_count_grams, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(totals, "lang").where(F.col("n") >= F.col("total") * min_share).select("lang", "gram").toPandas()
    languages = sorted(common["lang"].unique())
    masks = np.zeros((max(1, -(-len(languages) // 64)), _SLOTS), np.uint64)
    false_share = np.zeros(len(languages))
    for number, lang in enumerate(languages):
        grams = common["gram"][common["lang"] == lang].to_numpy(np.uint32)
        used = np.zeros(_SLOTS, bool)
        for places in _places(grams):
            used[places] = True
        masks[number // 64][used] |= np.uint64(1 << number % 64)
        false_share[number] = used.mean() ** len(_FACTORS)
    return LanguageFilters(languages, masks, false_share)


def _predict(filters: LanguageFilters, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the best language of each text and the score."""
    grams, ends = _grams(data, offsets)
    n = np.diff(ends)
    places = _places(grams)
    hits = np.zeros((len(filters.languages), len(n)))
    for word, masks in enumerate(filters.masks):
        found = masks[places[0]] & masks[places[1]] & masks[places[2]]
        for bit in range(min(64, len(filters.languages) - 64 * word)):
            upto = np.concatenate([[0], np.cumsum(found >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
            hits[64 * word + bit] = np.diff(upto[ends])
    # of n n-grams, false_share * (n - true ones) hit by chance
    wrong = filters.false_share[:, None]
    true = np.maximum(0, (hits - wrong * n) / (1 - wrong))
    best = true.argmax(axis=0)
    top = true.max(axis=0)
    second = np.sort(true, axis=0)[-2] if len(true) > 1 else np.zeros(len(n))
    return best, np.where(top > 0, top / np.maximum(top + second, 1e-9), 0.0)


def language(text: Column, filters: LanguageFilters) -> Column:
    """Language of ``text``: struct of ``lang`` and ``score`` (0 to 1).

    The language with the most n-grams in the text wins, the first by name if
    several do.  The score compares it with the second.  A null or empty text
    and one without a letter are ``und`` with score 0, and so is every text if
    no language was learnt.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        data, offsets = flat_utf8(texts)
        names, scores = [], []
        for i, j in slices(offsets, _BYTES_AT_ONCE):
            if not filters.languages:
                names += [UNKNOWN] * (j - i)
                scores += [0.0] * (j - i)
                continue
            best, score = _predict(filters, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            empty = np.diff(offsets[i:j + 1]) == 0
            names += [UNKNOWN if e else filters.languages[b] for e, b in zip(empty, best)]
            scores += np.where(empty, 0.0, score).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])

    return predict(_letters(text))
