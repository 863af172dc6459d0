"""The two per-slot hash families that drive the sampling.

Both give, for slot ``j`` and element ``i``, a value ``h_j(i)`` in (0, 1]; the
sampling score of a cell is ``-ln(h_j(i)) / weight``.

``lcg1024``  The classic linear hash.  Slot ``j`` uses multiplier
             ``103244 + j`` and increment ``53485543 + j``; the product is
             wrapped to a signed 32-bit value, reduced modulo 1024 keeping the
             dividend's sign, and a zero becomes one.  ``h = t / 1024``.  Values
             repeat every 1024 elements, and large elements wrap negative: a
             numerator ``t <= 0`` scores +infinity, so such an element only wins
             a slot when every candidate has it.
``md5``      A wide hash: ``x`` is the first 13 hex digits (52 bits) of the MD5
             of the text ``"seed:slot:element"`` and ``h = (x + 0.5) / 2**52``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

LCG1024 = "lcg1024"
MD5 = "md5"
HASH_KINDS = (LCG1024, MD5)
DEFAULT_SEED = 42

# Coefficients of the linear hash: slot j multiplies by 103244 + j and adds 53485543 + j.
LCG_MULTIPLIER = 103244
LCG_INCREMENT = 53485543
LCG_MODULUS = 1024

_TWO_32 = 2**32
_TWO_31 = 2**31
_TWO_52 = float(2**52)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lcg1024_numerator(element: Column | str, slot: int | Column) -> Column:
    """The numerator ``t`` of the linear hash, after the zero-to-one rule.

    BIGINT arithmetic on ``element mod 2**32`` never overflows, and wrapping the
    sum to 32 bits reproduces 32-bit integer arithmetic exactly.
    """
    element = _col(element)
    if isinstance(slot, int):
        a, b = F.lit(LCG_MULTIPLIER + slot).cast("bigint"), F.lit(LCG_INCREMENT + slot).cast("bigint")
    else:
        a, b = F.lit(LCG_MULTIPLIER).cast("bigint") + slot, F.lit(LCG_INCREMENT).cast("bigint") + slot
    x = a * F.pmod(element.cast("bigint"), F.lit(_TWO_32)) + b
    wrapped = F.pmod(x + F.lit(_TWO_31), F.lit(_TWO_32)) - F.lit(_TWO_31)
    t = wrapped % F.lit(LCG_MODULUS)
    return F.when(t == 0, F.lit(1).cast("bigint")).otherwise(t)


def lcg1024_unit(element: Column | str, slot: int | Column) -> Column:
    """``h = t / 1024`` of the linear hash (negative when the sum wrapped)."""
    return lcg1024_numerator(element, slot).cast("double") / F.lit(float(LCG_MODULUS))


def md5_unit(element: Column | str, slot: int | Column, seed: int = DEFAULT_SEED) -> Column:
    """``h = (x + 0.5) / 2**52`` with ``x`` the top 52 bits of md5("seed:slot:element")."""
    element = _col(element)
    slot_text = F.lit(str(slot)) if isinstance(slot, int) else slot.cast("string")
    text = F.concat_ws(":", F.lit(str(int(seed))), slot_text, element.cast("string"))
    x = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")
    return (x.cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def unit_hash(kind: str, element: Column | str, slot: int | Column, seed: int | None = None) -> Column:
    """``h_j(i)`` of either family."""
    if kind == LCG1024:
        return lcg1024_unit(element, slot)
    if kind == MD5:
        return md5_unit(element, slot, DEFAULT_SEED if seed is None else seed)
    raise ValueError(f"unknown hash kind {kind!r}; expected one of {HASH_KINDS}")


def score(h: Column, weight: Column | str) -> Column:
    """Sampling score ``-ln(h) / weight``; a hash that is not positive scores +infinity."""
    return F.when(h > 0, -F.log(h) / _col(weight)).otherwise(F.lit(float("inf")))


_LCG_ENERGY = np.array([math.inf] + [-math.log(t / LCG_MODULUS) for t in range(1, LCG_MODULUS)])


def _lcg1024_energies(elements: np.ndarray, slot: int) -> np.ndarray:
    x = (LCG_MULTIPLIER + slot) * (elements % _TWO_32) + LCG_INCREMENT + slot
    t = np.fmod((x + _TWO_31) % _TWO_32 - _TWO_31, LCG_MODULUS)
    return _LCG_ENERGY[np.where(t == 0, 1, np.maximum(t, 0))]


# The additive constants, shifts and starting state of MD5 (RFC 1321).
_MD5_SINES = np.array([int(abs(math.sin(i + 1)) * _TWO_32) for i in range(64)], dtype=np.uint32)
_MD5_SHIFTS = [s for four in ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)) for s in four * 4]
_MD5_START = np.array([0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476], dtype=np.uint32)
# Texts hashed at once: their words stay in the processor's cache.
_MD5_TEXTS = 1 << 14


def _md5_top_bits(words: np.ndarray) -> np.ndarray:
    """The first 52 bits of the MD5 of many one-block messages; ``words`` holds their 16 words, a row each."""
    a, b, c, d = (np.full(words.shape[1], s, dtype=np.uint32) for s in _MD5_START)
    for i, (sine, shift) in enumerate(zip(_MD5_SINES, _MD5_SHIFTS, strict=True)):
        if i < 16:
            f, word = d ^ (b & (c ^ d)), i
        elif i < 32:
            f, word = c ^ (d & (b ^ c)), (5 * i + 1) % 16
        elif i < 48:
            f, word = b ^ c ^ d, (3 * i + 5) % 16
        else:
            f, word = c ^ (b | ~d), 7 * i % 16
        f += a
        f += sine
        f += words[word]
        a, d, c, b = d, c, b, b + ((f << np.uint32(shift)) | (f >> np.uint32(32 - shift)))
    first, second = ((x + s).byteswap().astype(np.int64) for x, s in zip((a, b), _MD5_START, strict=False))
    return (first << 20) | (second >> 12)


def _md5_energies(texts: np.ndarray, slot: int, seed: int) -> np.ndarray:
    """:meth:`SlotHash.energies` in one slot of elements given as decimal texts of up to 20 bytes."""
    found, prefix = np.empty(len(texts)), np.frombuffer(f"{seed}:{slot}:".encode(), dtype=np.uint8)
    for at in range(0, len(texts), _MD5_TEXTS):
        some = texts[at:at + _MD5_TEXTS]
        ends = len(prefix) + np.char.str_len(some)
        block = np.zeros((len(some), 64), dtype=np.uint8)
        block[:, :len(prefix)] = prefix
        block[:, len(prefix):len(prefix) + 20] = some.view(np.uint8).reshape(-1, 20)
        block[np.arange(len(some)), ends] = 0x80
        words = np.ascontiguousarray(block.view("<u4").T)
        words[14] = 8 * ends
        found[at:at + _MD5_TEXTS] = -np.log((_md5_top_bits(words) + 0.5) / _TWO_52)
    return found


class SlotHash:
    """One hash family with its seed."""

    def __init__(self, kind: str = MD5, seed: int | None = None):
        kind = kind.strip().lower()
        if kind not in HASH_KINDS:
            raise ValueError(f"unknown hash kind {kind!r}; expected one of {HASH_KINDS}")
        self.kind = kind
        self.seed = (DEFAULT_SEED if seed is None else int(seed)) if kind == MD5 else None

    @property
    def inline(self) -> bool:
        return self.kind == LCG1024

    def element_table(self, elements: DataFrame, dim: int, element: str = "element") -> DataFrame:
        """Distinct elements of ``elements`` with their ``dim`` hash values."""
        distinct = elements.select(F.col(element).alias("_hash_element")).distinct()
        hs = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                         lambda j: unit_hash(self.kind, "_hash_element", j, self.seed))
        return distinct.select("_hash_element", hs.alias("_hash_values"))

    def energies(self, elements: np.ndarray, dim: int) -> Iterator[np.ndarray]:
        """Per slot ``-ln(h(i))`` of many elements, infinite where h is not positive: their scores at weight 1."""
        if self.inline:
            return (_lcg1024_energies(elements, slot) for slot in range(dim))
        texts = elements.astype("S20")
        return (_md5_energies(texts, slot, self.seed) for slot in range(dim))

    def __repr__(self) -> str:
        return f"SlotHash({self.kind!r}, seed={self.seed})"
