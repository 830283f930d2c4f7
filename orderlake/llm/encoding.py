"""Token ids of whole texts under a byte-level BPE vocabulary, each distinct word encoded once.

A vocabulary is a ``tokenizers`` JSON file.  No token of such a vocabulary
crosses a space that stands alone between two words, so a text is cut there and
the ids of its words are looked up in a cache that lives as long as the Python
worker.  All words not seen before are merged by one call of ``tiktoken`` over the file's own
vocabulary, or, where their treatment depends on Unicode rules, by the
``tokenizers`` library itself; texts with other white space between words are
handled whole.  The ids are those of ``tokenizers`` without special tokens added.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words kept before the cache starts anew; about 150 bytes each.
CACHED_WORDS = 600_000

#: Ends every word that ``tiktoken`` gets under a vocabulary without end-of-word mark, and every piece of one under the
#: others, as their mark.  Texts that hold it are encoded by ``tokenizers``.
END = "\0"

#: Split patterns of the two pre-tokenisers, the second for lower-cased words of Latin-1 characters only.
SPACED_PATTERN = r"""\x00|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\x00]+|\s+(?!\S)|\s+"""
LATIN_WORD_PATTERN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|[^\sa-zªµºß-öø-ÿ0-9²³¹¼-¾]+")
#: What such words do not hold.
BEYOND_LATIN = re.compile("[^\x01-ÿ]")
#: Finds these words' pieces again, each with its end mark, and the spaces between words.
MARKED_PATTERN = r"[^ \x00]+\x00| "


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write bytes as characters: printable ones as themselves, the rest from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def _merge_ranks(model: dict, special: set[str]) -> dict[bytes, int]:
    """The vocabulary as byte strings; ids rise in merge order, so they serve as ranks."""
    byte, suffix, ranks = _byte_of_char(), model.get("end_of_word_suffix") or "", {}
    for token, rank in model["vocab"].items():
        if token in special:
            continue
        ends = bool(suffix) and token.endswith(suffix)
        body = token[:-len(suffix)] if ends else token
        ranks[bytes(byte[c] for c in body) + END.encode() * ends] = rank
    free = max(ranks.values()) + len(special) + 1
    if suffix:
        ranks[END.encode()] = free
    # These two part the words of one call.
    ranks.setdefault(b" " if suffix else END.encode(), free + 1)
    return ranks


class _Codes(dict):
    """Word to its number; unseen words get the next number and are noted."""

    def __init__(self):
        self.unseen: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.unseen.append(word)
        return number


class CachedEncoder:
    """Encodes batches of texts with one vocabulary file."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._special = [t["content"] for t in spec.get("added_tokens", [])]
        #: Vocabularies with an end-of-word mark drop white space; the others put a space before its word.
        self._drops_space = bool(spec["model"].get("end_of_word_suffix"))
        self._merges = tiktoken.Encoding(
            "words", pat_str=MARKED_PATTERN if self._drops_space else SPACED_PATTERN, special_tokens={},
            mergeable_ranks=_merge_ranks(spec["model"], set(self._special)))
        #: Tells keys that are encoded alone.
        self._unusual = BEYOND_LATIN if self._drops_space else re.compile(END)
        self._parting = self._merges.encode_single_token(b" " if self._drops_space else END.encode())
        self._start_anew()

    def _start_anew(self) -> None:
        self._codes = _Codes()
        self._ids = np.zeros(0, np.uint32)
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)

    def _words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Keys whose ids, one after the other, are the texts', and their number per text.

        A key with a leading NUL is encoded as it stands.
        """
        if self._drops_space and not any(map(self._is_whole, texts)):
            words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pa.array(texts, pa.large_string())))
            return words.flatten(), words.value_lengths().to_numpy().astype(np.int64)
        own = [[END + text] if self._is_whole(text) else self._spaced_words(text) for text in texts]
        return pa.array([w for words in own for w in words], pa.large_string()), np.fromiter(map(len, own), np.int64, len(own))

    def _is_whole(self, text: str) -> bool:
        """The text holds something that only the ``tokenizers`` library knows how to treat."""
        # The last four count as white space between words but are symbols to vocabularies that drop it.
        return END in text or any(s in text for s in self._special) or self._drops_space and any(
            c in text for c in "\x1c\x1d\x1e\x1f")

    def _spaced_words(self, text: str) -> list[str]:
        words = text.split()
        if self._drops_space or not text:
            return words
        gaps = text.count(" ") + text.count("\n")
        if len(words) != gaps + 1 or len("".join(words)) + gaps != len(text):
            return [END + text]
        words = text.split(" ")
        words[0] = END + words[0]
        return words

    def _encode_alone(self, text: str) -> list[int]:
        if self._drops_space or END in text or any(s in text for s in self._special):
            return self._whole.encode(text, add_special_tokens=False).ids
        return self._merges.encode_ordinary(text)

    def _encode_words(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, key after key, and the number of ids of each key."""
        odd = {k: self._encode_alone(key.removeprefix(END)) for k, key in enumerate(keys) if self._unusual.search(key)
               } if self._unusual.search("".join(keys)) else {}
        plain = [key for k, key in enumerate(keys) if k not in odd] if odd else keys
        if self._drops_space:
            joined = LATIN_WORD_PATTERN.sub(r"\g<0>" + END, " ".join(plain).lower()) + " "
        else:
            joined = " " + (END + " ").join(plain) + END
        ids = self._merges.encode_to_numpy(joined if plain else "").astype(np.uint32)
        parting = ids == self._parting
        lengths = np.diff(np.flatnonzero(parting), prepend=-1) - 1
        ids = ids[~parting]
        if odd:
            at = np.array(list(odd))
            all_lengths = np.zeros(len(keys), np.int64)
            all_lengths[at] = [len(own) for own in odd.values()]
            is_odd = np.zeros(len(keys), bool)
            is_odd[at] = True
            all_lengths[~is_odd] = lengths
            from_odd = np.repeat(is_odd, all_lengths)
            all_ids = np.empty(len(from_odd), np.uint32)
            all_ids[from_odd] = [i for own in odd.values() for i in own]
            all_ids[~from_odd] = ids
            return all_ids, all_lengths
        return ids, lengths

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text (uint32), and the number of ids of each text; a null text has none."""
        if len(self._codes) > CACHED_WORDS or len(self._ids) > 8 * CACHED_WORDS:
            self._start_anew()
        words, counts = self._words([text or "" for text in texts])
        distinct = words.dictionary_encode()
        codes = np.fromiter(map(self._codes.__getitem__, distinct.dictionary.to_numpy(zero_copy_only=False)), np.int64,
                            len(distinct.dictionary))[distinct.indices.to_numpy()]
        if unseen := self._codes.unseen:
            ids, lengths = self._encode_words(unseen)
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
            self._lengths = np.concatenate([self._lengths, lengths])
            self._ids = np.concatenate([self._ids, ids])
            self._codes.unseen = []
        lengths = self._lengths[codes]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        places = np.repeat(self._starts[codes] - ends + lengths, lengths) + np.arange(total)
        word_ends = np.concatenate([[0], np.cumsum(counts)])
        id_ends = np.concatenate([[0], ends])[word_ends]
        return self._ids[places], np.diff(id_ends)

    def encode_ended(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with ``end_id`` after the ids of every text."""
        ids, counts = self.encode(texts)
        ends = np.cumsum(counts + 1)
        out = np.empty(len(ids) + len(texts), np.uint32)
        is_end = np.zeros(len(out), bool)
        is_end[ends - 1] = True
        out[is_end] = end_id
        out[~is_end] = ids
        return out, counts + 1


@lru_cache(maxsize=2)
def encoder(path: str) -> CachedEncoder:
    """This Python process's encoder for a vocabulary file."""
    return CachedEncoder(path)


def text_slices(sizes: list[int | None], most_chars: int = 4_000_000):
    """Ranges of a batch whose texts, of these lengths, hold about ``most_chars`` together; one longer text stands alone."""
    start, held = 0, 0
    for k, size in enumerate(sizes):
        size = (size or 0) + 1
        if k > start and held + size > most_chars:
            yield start, k
            start, held = k, 0
        held += size
    if sizes:
        yield start, len(sizes)
