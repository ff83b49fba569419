"""Scoring texts with a bigram model held in a log-frequency Bloom filter.

Counts of words and word pairs are rounded to levels that grow by a constant
factor.  The filter holds an n-gram once for each level up to its own, so that
asking for level 1, 2, ... until one is missing gives back its count.  N-grams
go to segments by their hash, and each segment has as many bits as its n-grams
need.  A small filter is sent to all tasks.  A larger one stays in segments, and
the n-grams of the texts are sent to them.

Now and then the filter knows a pair that no text has.  After a rare word, such
pairs would outweigh the true ones, so their expected number is part of what
the counts of pairs are divided by.  The shares of all words then add up to one.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.text import lower_ascii, slices, words
from linetally.session import ensure_dataframe_checkpoint_dir, new_run_folder

_LEVEL_FACTOR = 1.5
# bits that an n-gram sets for its first level and for each further one, where an error only
# makes a true count somewhat larger; half of all bits are then set
_PROBES, _FURTHER_PROBES = 12, 5
# training tokens for each segment
_SEGMENT_TOKENS = 1 << 20
# a filter of up to so many bytes is sent to all tasks
_SENT_BYTES = 1 << 27
# most frequent words, whose exact counts are sent to all tasks
_FREQUENT = 1 << 17
_TOKENS_AT_ONCE = 1 << 18
_LOWER = np.uint64(0xFFFFFFFF)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def token_hashes(text: Column) -> Column:
    """Hash of each word of ``text``, A-Z in lower case, and of the end of the text after them."""
    return F.concat(F.transform(words(lower_ascii(text)), lambda word: F.xxhash64(word)), F.array(F.xxhash64(F.lit(""))))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * _M1
    x = (x ^ x >> np.uint64(27)) * _M2
    return x ^ x >> np.uint64(31)


def _word_keys(hashes: np.ndarray) -> np.ndarray:
    """Keys of words are even, those of pairs odd."""
    return hashes.view(np.uint64) & ~np.uint64(1)


def _pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return _mix(before.view(np.uint64) * _M2 ^ after.view(np.uint64)) | np.uint64(1)


def _flat(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts and the offsets of the texts."""
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    ends = np.concatenate([[0], np.cumsum(np.asarray(rows.value_lengths()))]).astype(np.int64)
    return np.asarray(rows.flatten(), np.int64), ends


def _before(hashes: np.ndarray, ends: np.ndarray, end: np.int64) -> np.ndarray:
    """The token before each one; a text begins after an end."""
    before = np.roll(hashes, 1)
    before[ends[:-1]] = end
    return before


def _training_slices(batches) -> Iterator[np.ndarray]:
    """Token hashes of whole texts, many at once; each text ends with the hash of the end."""
    for batch in batches:
        hashes, ends = _flat(batch.column(0))
        for start, stop in slices(ends, 4 * _TOKENS_AT_ONCE):
            yield hashes[ends[start]:ends[stop]]


def _count_words(batches):
    for tokens in _training_slices(batches):
        keys, n = np.unique(_word_keys(tokens), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])


def _level_counts() -> tuple[np.ndarray, np.ndarray]:
    """Middle and highest of the counts of each level; 0 for level 0."""
    low = np.ceil(_LEVEL_FACTOR ** np.arange(80) - 1e-9)
    high = np.maximum(np.ceil(_LEVEL_FACTOR ** np.arange(1, 81) - 1e-9) - 1, low)
    return np.concatenate([[0], (low + high) / 2]), np.concatenate([[0], high])


def _segment(keys: np.ndarray, segments: int) -> np.ndarray:
    """Part of the filter that holds each key."""
    return ((keys >> np.uint64(33)) % np.uint64(segments)).astype(np.int64)


def _level_hashes(keys: np.ndarray, level: int) -> np.ndarray:
    """Hash of each key for a level.  A segment tells its keys apart by their lower half."""
    return _mix((keys & _LOWER) + np.full(1, level, np.uint64) * _M2)


def _probes(level: int) -> range:
    return range(_PROBES if level == 1 else _FURTHER_PROBES)


def _place(hashes: np.ndarray, probe: int, size: np.ndarray) -> np.ndarray:
    """Bit that a probe looks at, in segments of ``size`` bits."""
    at = hashes + np.uint64(probe) * (hashes >> np.uint64(32) | np.uint64(1))
    return ((at & _LOWER) * size >> np.uint64(32)).astype(np.int64)


def _filter_levels(bits: np.ndarray, keys: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Level of each key in the filter ``bits``, where its segment begins at bit ``start`` and has ``size`` bits."""
    levels = np.zeros(len(keys), np.uint8)
    left, level = np.arange(len(keys)), 0
    while left.size:
        level += 1
        hashes = _level_hashes(keys[left], level)
        for probe in _probes(level):
            at = start[left] + _place(hashes, probe, size[left])
            hit = bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1
            left, hashes = left[hit], hashes[hit]
        levels[left] = level
    return levels


@dataclass(frozen=True)
class LanguageModel:
    """``counts`` is the table (key, n) of all words and ``filter`` that of the filter (segment, bits).

    ``sent`` gives all tasks the bits of the whole filter and where each segment
    begins.  It is null if the filter is too large for that.  ``false_pairs`` is
    how many pairs that no text has the filter knows after each word.
    """

    sent: Broadcast | None
    segments: int
    frequent: np.ndarray
    frequent_n: np.ndarray
    tokens: int
    vocabulary: int
    false_pairs: float
    counts: DataFrame
    filter: DataFrame

    def __getstate__(self):
        return {**self.__dict__, "sent": None, "counts": None, "filter": None}


def _by_segment(keys: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys by segment and where each segment begins in it."""
    own = _segment(keys, segments)
    order = np.argsort(own, kind="stable")
    return order, np.searchsorted(own[order], np.arange(segments + 1))


def _packed(values: np.ndarray, cuts: np.ndarray, chosen: np.ndarray) -> pa.Array:
    """The chosen parts of ``values``, each as bytes."""
    return pa.array([values[cuts[i]:cuts[i + 1]].tobytes() for i in chosen], pa.binary())


def _pack_pairs(segments: int):
    """Function that counts the pairs of token hashes and sends them to their segments, many in a row."""

    def run(batches):
        for tokens in _training_slices(batches):
            before = np.roll(tokens, 1)  # the last token is an end, which also stands before the first text
            keys, n = np.unique(_pair_keys(before, tokens), return_counts=True)
            yield _packed_counts(keys, n, segments)

    return run


def _pack_words(segments: int):
    """As ``_pack_pairs``, for the rows (key, n) of the counted words."""

    def run(batches):
        for batch in batches:
            yield _packed_counts(np.asarray(batch.column(0)).view(np.uint64), np.asarray(batch.column(1)), segments)

    return run


def _packed_counts(keys: np.ndarray, n: np.ndarray, segments: int) -> pa.RecordBatch:
    order, cuts = _by_segment(keys, segments)
    full = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays(
        [pa.array(full, pa.int32()), _packed(keys[order].astype(np.uint32), cuts, full),
         _packed(n[order].astype(np.int64), cuts, full)], ["segment", "keys", "n"])


def _segment_bits(rows: pa.Table) -> pa.Table:
    """Adds up the counts of a segment and sets its bits."""
    keys, place = np.unique(np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint32), return_inverse=True)
    n = np.bincount(place, np.frombuffer(b"".join(rows["n"].to_pylist()), np.int64))
    keys, level = keys.astype(np.uint64), np.floor(np.log(n) / math.log(_LEVEL_FACTOR) + 1e-9).astype(np.int64) + 1
    set_bits = len(keys) * _PROBES + (level.sum() - len(keys)) * _FURTHER_PROBES
    size = 8 * math.ceil(set_bits / math.log(2) / 8)
    bits = np.zeros(size, bool)
    for below in range(1, int(level.max()) + 1):
        hashes = _level_hashes(keys[level >= below], below)
        for probe in _probes(below):
            bits[_place(hashes, probe, np.uint64(size))] = True
    return pa.table({"segment": rows["segment"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()]),
                     "false_hits": [float(bits.mean() ** _PROBES)]})


def _whole_filter(parts: DataFrame, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """All bits, as bytes, and the bit where each segment begins, with the end of the last one."""
    # a segment without n-grams has a byte without a set bit
    sizes = np.ones(segments + 1, np.int64)
    for row in parts.select("segment", F.length("bits").alias("size")).toLocalIterator():
        sizes[row["segment"] + 1] = row["size"]
    sizes[0] = 0
    starts = np.cumsum(sizes)
    bits = np.zeros(starts[-1], np.uint8)
    for row in parts.select("segment", "bits").toLocalIterator():
        bits[starts[row["segment"]]:starts[row["segment"] + 1]] = np.frombuffer(row["bits"], np.uint8)
    return bits, 8 * starts


def fit_language_model(text: DataFrame, sent_bytes: int = _SENT_BYTES) -> LanguageModel:
    """Model of all texts in the only column of ``text`` (null: empty).

    All words and pairs are counted and enter the filter.  A filter of more
    than ``sent_bytes`` bytes is not sent to all tasks.
    """
    spark = text.sparkSession
    tokens = text.select(token_hashes(F.col(text.columns[0])).alias("tokens"))
    folder = new_run_folder(spark, "word-counts")
    tokens.mapInArrow(_count_words, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).write.parquet(folder)
    counts = spark.read.schema("key bigint, n bigint").parquet(folder)
    of_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()

    segments = math.ceil((of_words["n"] + 1) / _SEGMENT_TOKENS)
    folder, packed = new_run_folder(spark, "ngram-filter"), "segment int, keys binary, n binary"
    (tokens.mapInArrow(_pack_pairs(segments), packed).unionAll(counts.mapInArrow(_pack_words(segments), packed))
     .groupBy("segment").applyInArrow(_segment_bits, "segment int, bits binary, false_hits double").write.parquet(folder))
    parts = spark.read.schema("segment int, bits binary, false_hits double").parquet(folder)
    built = parts.agg(F.coalesce(F.sum(F.length("bits")), F.lit(0)).alias("bytes"),
                      F.coalesce(F.avg("false_hits"), F.lit(0.0)).alias("false_hits")).first()
    sent = spark.sparkContext.broadcast(_whole_filter(parts, segments)) if built["bytes"] <= sent_bytes else None

    frequent = counts.orderBy(F.desc("n"), "key").limit(_FREQUENT).toPandas().sort_values("key")
    return LanguageModel(sent, segments, frequent["key"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64),
                         of_words["n"], of_words["words"], of_words["words"] * built["false_hits"], counts,
                         parts.select("segment", "bits"))


@dataclass(frozen=True)
class _Slice:
    """Some texts: distinct token hashes, the place of each token among them, and the offsets of the texts."""

    vocabulary: np.ndarray
    tokens: np.ndarray
    ends: np.ndarray

    def before(self) -> np.ndarray:
        # each text ends with the end, which also stands before its first word
        return _before(self.tokens, self.ends, self.tokens[-1])

    def ngrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the distinct words and then of the distinct pairs, and the place of each token's pair among these."""
        pairs, place = np.unique(self.before().astype(np.int64) * len(self.vocabulary) + self.tokens, return_inverse=True)
        before, after = np.divmod(pairs, len(self.vocabulary))
        return np.concatenate([_word_keys(self.vocabulary),
                               _pair_keys(self.vocabulary[before], self.vocabulary[after])]), place


def _slices(tokens: pa.Array) -> Iterator[tuple[int, int, _Slice]]:
    """The texts in slices of bounded size, each with its first row and the one after its last."""
    everything, ends = _flat(tokens)
    for start, stop in slices(ends, _TOKENS_AT_ONCE):
        vocabulary, place = np.unique(everything[ends[start]:ends[stop]], return_inverse=True)
        yield start, stop, _Slice(vocabulary, place.astype(np.int32), ends[start:stop + 1] - ends[start])


_SCORES = "n_tokens bigint,n_known bigint,base double,score double,rare array<bigint>"


def _exact_counts(model: LanguageModel, part: _Slice) -> np.ndarray:
    """Counts of the words of the slice, 0 for those that are not frequent."""
    keys = _word_keys(part.vocabulary).view(np.int64)
    if not len(model.frequent):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(model.frequent, keys), len(model.frequent) - 1)
    return np.where(model.frequent[at] == keys, model.frequent_n[at], 0)


def _shares(model: LanguageModel, part: _Slice, levels: np.ndarray, pair_place: np.ndarray, pair_share: float) -> np.ndarray:
    """Probability of each token after the one before it, from the levels of the n-grams of the slice."""
    exact, (middle, highest) = _exact_counts(model, part), _level_counts()
    words, pair = levels[:len(exact)], middle[levels[len(exact):]][pair_place]
    alone = (np.where(exact > 0, exact, middle[words]) + 1) / float(model.tokens + model.vocabulary + 1)
    n_before = np.where(exact > 0, exact, highest[words])[part.before()]
    answered = np.maximum(n_before + model.false_pairs, 1)
    trust = pair_share * n_before / answered
    return (1 - trust) * alone[part.tokens] + trust * np.minimum(pair / answered, 1)


def _scores(model: LanguageModel, part: _Slice, shares: np.ndarray) -> pa.StructArray:
    """Sums of each text.  Exact counts of frequent words are at hand; the other words are given as ``rare``."""
    own, tokens, exact = part.ends, part.tokens, _exact_counts(model, part)
    is_rare = (exact == 0)[tokens]
    rare = _word_keys(part.vocabulary).view(np.int64)[tokens[is_rare]]
    cuts = np.concatenate([[0], np.cumsum(is_rare)])[own]
    n_tokens = np.diff(own)
    return pa.StructArray.from_arrays(
        [pa.array(n_tokens, pa.int64()), pa.array(n_tokens - np.diff(cuts), pa.int64()),
         pa.array(np.add.reduceat(np.log10(exact + 1.0)[tokens], own[:-1])),
         pa.array(np.add.reduceat(np.log10(shares), own[:-1])),
         pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(rare))],
        ["n_tokens", "n_known", "base", "score", "rare"])


def _shares_at_hand(model: LanguageModel, sent: Broadcast, part: _Slice, pair_share: float) -> np.ndarray:
    bits, starts = sent.value
    keys, pair_place = part.ngrams()
    own = _segment(keys, model.segments)
    levels = _filter_levels(bits, keys, starts[own], (starts[own + 1] - starts[own]).astype(np.uint64))
    return _shares(model, part, levels, pair_place, pair_share)


def _scored_at_hand(docs: DataFrame, model: LanguageModel, pair_share: float) -> DataFrame:
    """(doc_id, s) with the sums of each text, by the filter that all tasks have."""
    sent = model.sent

    @F.arrow_udf(f"struct<{_SCORES}>")
    def score(tokens: pa.Array) -> pa.Array:
        return pa.concat_arrays([_scores(model, part, _shares_at_hand(model, sent, part, pair_share))
                                 for _, _, part in _slices(tokens)])

    # declared nondeterministic because Spark would run it once for each use of its fields
    return docs.select("doc_id", score.asNondeterministic()(token_hashes(F.col("text"))).alias("s"))


def _scored_by_segment(docs: DataFrame, model: LanguageModel, pair_share: float) -> DataFrame:
    """As ``_scored_at_hand``, but the n-grams of each slice of texts go to the segments and their levels come back."""
    segments = model.segments
    id_type = docs.schema["doc_id"].dataType.simpleString()
    slice_row = f"slice bigint, ids array<{id_type}>, ends array<bigint>, vocabulary array<bigint>, tokens array<int>"

    def cut(batches):
        for batch in batches:
            for start, stop, part in _slices(batch.column(1)):
                ids = batch.column(0).slice(start, stop - start)
                lists = [ids, *(pa.array(values) for values in (part.ends, part.vocabulary, part.tokens))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().int >> 65], pa.int64()),
                     *(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in lists)],
                    ["slice", "ids", "ends", "vocabulary", "tokens"])

    def part_of(table: pa.Table) -> _Slice:
        return _Slice(*(np.asarray(table[name][0].values) for name in ("vocabulary", "tokens", "ends")))

    def ask(table: pa.Table) -> pa.Table:
        keys, _ = part_of(table).ngrams()
        order, cuts = _by_segment(keys, segments)
        asked = np.flatnonzero(np.diff(cuts))
        return pa.table({"segment": pa.array(asked, pa.int32()), "slice": np.full(len(asked), table["slice"][0].as_py()),
                         "keys": _packed(keys[order].astype(np.uint32), cuts, asked)})

    def answer(asked: pa.Table, parts: pa.Table) -> pa.Table:
        # a segment without n-grams has no row
        bits = np.frombuffer(parts["bits"][0].as_py() if len(parts) else bytes(1), np.uint8)
        asked_keys = [np.frombuffer(keys, np.uint32) for keys in asked["keys"].to_pylist()]
        keys = np.concatenate(asked_keys or [np.zeros(0, np.uint32)]).astype(np.uint64)
        levels = _filter_levels(bits, keys, np.zeros(len(keys), np.int64), np.full(len(keys), 8 * len(bits), np.uint64))
        cuts = np.cumsum([0, *map(len, asked_keys)])
        return pa.table({"slice": asked["slice"], "segment": asked["segment"],
                         "levels": _packed(levels, cuts, np.arange(len(asked_keys)))})

    def finish(parts: pa.Table, answers: pa.Table) -> pa.Table:
        part = part_of(parts)
        keys, pair_place = part.ngrams()
        levels = np.zeros(len(keys), np.uint8)
        answers = answers.sort_by("segment")
        levels[_by_segment(keys, segments)[0]] = np.frombuffer(b"".join(answers["levels"].to_pylist()), np.uint8)
        shares = _shares(model, part, levels, pair_place, pair_share)
        return pa.table({"doc_id": parts["ids"][0].values, "s": _scores(model, part, shares)})

    # A slice is a row of about a megabyte.  Checkpoints and groups hand over a few of them at a time, whereas
    # columnar files and Arrow batches would hold thousands in memory.
    ensure_dataframe_checkpoint_dir(docs.sparkSession)
    parts = docs.select("doc_id", token_hashes(F.col("text")).alias("tokens")).mapInArrow(cut, slice_row).checkpoint()
    asked = parts.groupBy("slice").applyInArrow(ask, "segment int, slice bigint, keys binary")
    answers = (asked.groupBy("segment").cogroup(model.filter.groupBy("segment"))
               .applyInArrow(answer, "slice bigint, segment int, levels binary"))
    scored = (parts.groupBy("slice").cogroup(answers.groupBy("slice"))
              .applyInArrow(finish, f"doc_id {id_type}, s struct<{_SCORES}>"))
    folder = new_run_folder(docs.sparkSession, "text-scores")
    scored.write.parquet(folder)
    return docs.sparkSession.read.schema(scored.schema).parquet(folder)


def score_texts(docs: DataFrame, model: LanguageModel, pair_share: float = 0.4) -> DataFrame:
    """Log10 probabilities of the rows (doc_id, text): one row per document.

    ``n_tokens`` counts the words and the end.  ``n_known`` of them are in the
    training texts.  ``base_score`` is that of the exact word counts with one
    added to each.  ``score`` is that of the filter: the share of a word alone,
    mixed with its share after the word before it.  The latter has the weight
    ``pair_share``, or less after words so rare that the filter's errors count.
    A null or empty text has only its end.  Equal rows are one document.
    """
    all_words = float(model.tokens + model.vocabulary + 1)
    scored = (_scored_by_segment if model.sent is None else _scored_at_hand)(docs, model, pair_share)
    # the sums of a document travel with its first rare word only
    words_left = scored.select("doc_id", F.when(F.size("s.rare") > 0, F.col("s.rare")).otherwise(
        F.array(F.lit(None).cast("bigint"))).alias("rare"), F.col("s").dropFields("rare").alias("s"))
    words_left = words_left.select("doc_id", "s", F.posexplode("rare").alias("at", "key")).select(
        "doc_id", "key", F.when(F.col("at") == 0, F.col("s")).alias("s"))
    joined = words_left.join(model.counts, "key", "left")
    copies = F.count("s")
    return joined.groupBy("doc_id").agg(
        F.max("s.n_tokens").alias("n_tokens"),
        ((F.sum("s.n_known") + F.count("n")) / copies).cast("bigint").alias("n_known"),
        ((F.sum("s.base") + F.coalesce(F.sum(F.log10(F.col("n") + 1)), F.lit(0.0))) / copies
         - F.max("s.n_tokens") * math.log10(all_words)).alias("base_score"),
        F.max("s.score").alias("score"))
