"""Fingerprints of texts from the words that follow very common words.

Each common word (anchor) and the next two content words after it form a
signature.  Such spots stay the same when navigation, headings or other short
fragments around a text change, since those have few common words.  One in
eight of the other words, chosen by hash, is an anchor too, so that lists and
texts in further languages have a fingerprint.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections import defaultdict

import numpy as np

# Anchors: very common function words of English, German, French and Spanish.
ANCHORS = frozenset("""
a an and are as at be been but by for from had has have he her his in is it its not of on or she that the their
there they this to was we were which will with would you
als auch auf aus bei das dem den der des die ein eine einem einen einer er es für hat im ist mit nach nicht sich sie
sind über um und von war wie zu zum zur
au aux avec ce ces cette dans de du elle en est et il ils la le les leur ne ou où par pas plus pour qu que qui sa se
ses son sont sur un une
al como con del el ella ellos era esta este ha las lo los más no o para pero por se si sin su sus una y
""".split())
_WORDS = re.compile(r"[^\W_]+")
_CHAIN = 2
_MIX = np.uint64(0x9E3779B97F4A7C15)


def spot_signatures(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct signatures of each text (32-bit hashes).

    A text with words but without a complete chain has one signature, that of
    all its words.  A text without words has none.
    """
    numbers: dict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    rows = [np.array(list(map(numbers.__getitem__, _WORDS.findall(text.lower()))), np.int64) for text in texts]
    names = list(numbers)
    codes = np.array([zlib.crc32(name.encode()) for name in names], np.uint64)
    common = np.array([name in ANCHORS for name in names], bool)
    chosen = common | (codes % np.uint64(8) == 0)

    ends = np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int64)
    words = np.concatenate([np.zeros(0, np.int64), *rows])
    is_anchor = common[words] if len(names) else np.zeros(0, bool)
    content = np.flatnonzero(~is_anchor)
    anchors = np.flatnonzero(chosen[words]) if len(names) else content
    text_end = np.repeat(ends[1:], np.diff(ends))
    first = np.searchsorted(content, anchors, "right")
    whole = first + _CHAIN <= len(content)
    anchors, first = anchors[whole], first[whole]
    whole = content[first + _CHAIN - 1] < text_end[anchors]
    anchors, first = anchors[whole], first[whole]
    mixed = codes[words[anchors]]
    for step in range(_CHAIN):
        mixed = (mixed ^ mixed >> np.uint64(29)) * _MIX + codes[words[content[first + step]]]
    signatures = ((mixed ^ mixed >> np.uint64(32)) * _MIX >> np.uint64(32)).astype(np.uint32)

    found = []
    cuts = np.searchsorted(anchors, ends)
    for row, (start, stop) in enumerate(zip(cuts[:-1], cuts[1:])):
        own = np.unique(signatures[start:stop])
        if not len(own) and len(rows[row]):
            own = np.array([zlib.crc32(" ".join(names[w] for w in rows[row]).encode())], np.uint32)
        found.append(own)
    return found


def pack(signatures: np.ndarray) -> str:
    """A signature set as text: the fingerprint.  Empty for an empty set."""
    return base64.b64encode(signatures.astype("<u4").tobytes()).decode()


def likeness(one: np.ndarray, other: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 1 if both are empty.

    0 if it is below ``least``.  Sets whose sizes alone rule ``least`` out are
    not compared.
    """
    small, large = sorted((len(one), len(other)))
    if not large:
        return 1.0
    if small < least * large:
        return 0.0
    shared = len(np.intersect1d(one, other, assume_unique=True))
    value = shared / (small + large - shared)
    return value if value >= least else 0.0
