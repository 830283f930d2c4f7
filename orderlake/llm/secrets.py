"""Secrets in whole texts: credential patterns, plus strings that pass a battery of randomness tests.

Every run of 20 or more letters, digits and ``+/_=-`` is a candidate.  Its encoding is
inferred from its characters: hexadecimal, base 32, letters and digits, or base 64.  Three tests look
at it in that alphabet: chi-squared distance from equal frequencies, runs above and below the middle of
the alphabet, and correlation of each character with the next.  None of them may
reject randomness.  Then the string is held against written text, which seldom changes
between small letters, capitals and digits, and whose letters follow each other in familiar pairs.  The p-value is the most
that the chance of text to look so random can be.  It falls steeply with every character, so that 20 are enough.
Benjamini-Hochberg control over all candidates of a
text then keeps the share of false discoveries below ``FALSE_SHARE``, whatever the text's length.

A null text counts as empty and has no spans.  An empty table gives no rows.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import spans
from orderlake.llm.corpus import read_corpus

KINDS = ["assign", "access", "hex", "random"]
FALSE_SHARE = 0.01
LEAST_P = 0.01

#: Kind: pattern, group whose length counts, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Alphabets of common encodings, the narrowest first.
ALPHABETS = [_DIGITS + "abcdef", _DIGITS + "ABCDEF", _UPPER + "234567", _UPPER + _DIGITS, _LOWER + _DIGITS,
             _UPPER + _LOWER + _DIGITS, _UPPER + _LOWER + _DIGITS + "+/", _UPPER + _LOWER + _DIGITS + "-_",
             _UPPER + _LOWER + _DIGITS + "+/-_"]
#: For each letter from a to z, the letters that follow it in text, the commonest first.
_FOLLOWERS = (
    "nrtlsmicbvudygpkzxafjqhwoe eljuiaboryscpdtmnfghkqvwxz teohaliukrcspymdnqbfgjvwxz eiaousdrlynbtcvjmwxfghkpqz "
    "rsndtmlcixfpaevgyqubzwkhjo ouiaretflypksbdmcghjnqvwxz euliynashrogtmbcpfvdjkqwxz eaoiurvtnymhjlsbcdfgkpqwxz "
    "notslecmdvagrbkfhipzjxyquw eoaudnrcbfghijklmpqstvwxyz eaiskouvjprwbgnclfhtdmqxyz elaioytusdfcbkvgwhpnjrmqxz "
    "eoaipmubstydrnlkfcghjqvwxz tedgosaciunlyhvkmfbprwzjxq nrsutmdlbpiwcvkogeafyhzxjq eraltopiydsuhnkcfmwzbgjqvx "
    "uabcdefghijklmnopqrstvwxyz eaiostnrmdgyucpwflbkvhjqxz tesiouaphcylzknmjfdqwgrbvx heiarutsoylwcmkdpnvfzbxgjq "
    "nestrlvmiabpcogydfkuxwhjqz eaiorudmbcfghjklnpqstvwxyz iheaonsrlwdzbcfgjkmpqtuvxy cpetaixosyhdwmbfgjklnqruvz "
    "potaesniwkclmrbvdfghjquxyz eoituawzyfbcdghjklmnpqrsvx "
).split()
#: Chance that text goes on with the same kind of character: small letter, capital, digit or symbol.
_TEXT_STAYS = 0.9


def _text_pairs() -> dict[str, float]:
    """Logarithm of the chance that the second character of a pair follows the first in text."""
    symbols = "+/_=-"
    kinds = [_LOWER, _UPPER, _DIGITS, symbols]
    fall = 1 / (np.arange(26) + 3.0) ** 2
    fall /= fall.sum()
    pairs = {}
    for kind in kinds:
        for first in kind:
            for other in kinds:
                step = _TEXT_STAYS if other is kind else (1 - _TEXT_STAYS) / 3
                # A word may go on in small letters after its capital.
                if kind is _UPPER and other in (_UPPER, _LOWER):
                    step = _TEXT_STAYS / 2
                for second in other:
                    own = 1 / len(other)
                    if first.isalpha() and second.isalpha() and not (kind is _LOWER and other is _UPPER):
                        own = fall[_FOLLOWERS[_LOWER.index(first.lower())].index(second.lower())]
                    pairs[first + second] = math.log(step * own)
    return pairs


_TEXT_PAIRS = _text_pairs()


def _upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def randomness(candidate: str) -> float:
    """Bound on the chance that written text looks as random as this; 1 if the battery rejects randomness."""
    body = candidate.rstrip("=")
    alphabet = next((a for a in ALPHABETS if set(body) <= set(a)), None)
    if alphabet is None or not any(map(str.isdigit, body)) or len(body) < 16:
        return 1.0
    values = np.array([alphabet.index(c) for c in body])
    n, k = len(values), len(alphabet)
    above = values * 2 >= k
    ups = int(above.sum())
    runs = 1 + int((above[1:] != above[:-1]).sum())
    expected = 1 + 2 * ups * (n - ups) / n
    spread = math.sqrt(max(1e-9, (expected - 1) * (expected - 2) / (n - 1)))
    if 2 * _upper_tail(abs(runs - expected) / spread) < LEAST_P:
        return 1.0
    centred = values - values.mean()
    power = float(centred @ centred)
    if not power or 2 * _upper_tail(abs(float(centred[1:] @ centred[:-1]) / power) * math.sqrt(n)) < LEAST_P:
        return 1.0
    counts = np.bincount(values, minlength=k)
    evenness = float(((counts - n / k) ** 2).sum() * k / n)
    if evenness > k - 1 + 3 * math.sqrt(2 * (k - 1)):
        return 1.0
    # Text reaches a likelihood ratio of r or more with a chance of 1 / r at most.
    text = sum(_TEXT_PAIRS[a + b] for a, b in zip(body, body[1:]))
    return math.exp(min(0.0, text + (n - 1) * math.log(k)))


def discoveries(chances: list[float], false_share: float = FALSE_SHARE) -> list[int]:
    """Benjamini-Hochberg: places of the p-values that count as discoveries."""
    order = sorted(range(len(chances)), key=chances.__getitem__)
    last = max((k for k, at in enumerate(order, 1) if chances[at] <= false_share * k / len(order)), default=0)
    return sorted(order[:last])


def find(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret.  Random strings inside a pattern's span are not repeated."""
    if not text:
        return []
    found = []
    for kind_no, (pattern, group, least) in enumerate(PATTERNS.values()):
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                found.append((match.start(), kind_no, match.end()))
    found.sort()
    starts = [start for start, _, _ in found]
    #: How far the spans up to each one reach.
    reached = list(accumulate((end for _, _, end in found), max))
    candidates = list(_CANDIDATE.finditer(text))
    for at in discoveries([randomness(c[0]) for c in candidates]) if candidates else []:
        start, end = candidates[at].span()
        earlier = bisect_left(starts, end)
        if not earlier or reached[earlier - 1] <= start:
            found.append((start, len(PATTERNS), end))
    return found


def secret_spans(text: Column) -> Column:
    """Array of spans (``start``, ``kind_no`` in ``KINDS``, ``end``) for a text column."""
    fields = pa.struct([("start", pa.int32()), ("kind_no", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf(f"array<{spans.SPAN}>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("start", "kind_no", "end"), s)) for s in find(t)] for t in texts.to_pylist()],
                        pa.list_(fields))

    return run(text.cast("string"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of secrets in every document of the folder."""
    found = read_corpus(spark, folder).select("doc_id", secret_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind_no"] < len(PATTERNS))
    return found.select(
        "doc_id", *[spans.number_of(F.col("found"), k).alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)],
        spans.digest(spans.joined(base, KINDS)).alias("base_sha256"),
        spans.joined(F.col("found"), KINDS).alias("spans"), spans.number_of(F.col("found"), 3).alias("n_random"))
