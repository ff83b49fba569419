"""Overlapping substrings (k-mers) of a line, in linear time.

``regexp_extract_all`` with a lookahead captures the k characters that start
at each position.  Every match also consumes exactly one code point, so the
scan moves from one code point to the next and never starts inside a
surrogate pair: a line of n code points yields its n - k + 1 k-mers.
(Building them with ``substring`` over ``sequence`` would be quadratic,
because each ``substring`` walks the UTF-8 bytes from the start.)
"""

from __future__ import annotations

import numbers
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def _check_ks(ks: Iterable[int]) -> tuple[int, ...]:
    out = tuple(sorted(set(ks)))
    if not out or any(isinstance(k, bool) or not isinstance(k, numbers.Integral) or k < 1 for k in out):
        raise ValueError(f"k-mer lengths must be positive integers, got {ks!r}")
    return tuple(int(k) for k in out)


def _any_kmer_pattern(k: int) -> str:
    # lookahead capture of k code points, then consume one code point
    return "(?s)(?=(.{%d}))." % k


def _acgt_kmer_pattern(k: int) -> str:
    # lookahead capture of k bases from A, C, G, T, then consume one character
    return "(?=([ACGT]{%d}))." % k


def kmer_array(line: Column, k: int) -> Column:
    """All overlapping substrings of ``k`` code points of ``line``, as they are."""
    (k,) = _check_ks([k])
    return F.regexp_extract_all(line, F.lit(_any_kmer_pattern(k)), 1)


def kmers_of_lengths(line: Column, ks: Iterable[int]) -> Column:
    """One array holding the k-mers of every length in ``ks`` (one scan per k)."""
    arrays = [kmer_array(line, k) for k in _check_ks(ks)]
    return arrays[0] if len(arrays) == 1 else F.concat(*arrays)


def acgt_kmer_array(line: Column, k: int) -> Column:
    """Overlapping substrings of length ``k`` made only of A, C, G and T."""
    (k,) = _check_ks([k])
    return F.regexp_extract_all(line, F.lit(_acgt_kmer_pattern(k)), 1)


def acgt_kmers_of_lengths(line: Column, ks: Iterable[int]) -> Column:
    """One array holding the A/C/G/T-only k-mers of every length in ``ks``."""
    arrays = [acgt_kmer_array(line, k) for k in _check_ks(ks)]
    return arrays[0] if len(arrays) == 1 else F.concat(*arrays)


# a k-mer of up to so many bases fits a 64-bit number, at two bits a base
LONGEST_NUMBERED = 31
_BASES = np.full(256, 4, np.uint8)
_BASES[list(b"ACGT")] = range(4)


def canonical_kmer_numbers(lines: Iterable[str], k: int) -> np.ndarray:
    """All A/C/G/T-only k-mers of ``lines`` as numbers, each the smaller of its own and its reverse complement's."""
    bases = _BASES[np.frombuffer("\n".join(lines).encode(), np.uint8)]
    others = np.concatenate([[0], np.cumsum(bases > 3)])
    base = (bases & 3).astype(np.int64)
    complement = 3 - base
    # numbers of ``length`` bases from each place on, which doubles or grows by one
    ahead, back, length = base, complement, 1
    for bit in bin(k)[3:]:
        ahead = ahead[:-length] << 2 * length | ahead[length:]
        back = back[:-length] | back[length:] << 2 * length
        length *= 2
        if bit == "1":
            ahead, back = ahead[:-1] << 2 | base[length:], back[:-1] | complement[length:] << 2 * length
            length += 1
    return np.minimum(ahead, back)[others[k:] == others[:-k]]
