"""Token ids of many texts from a ``tokenizers`` file, in two ways that give the same ids.

``MergeEncoder`` hands whole texts to ``tiktoken``, which applies the file's merges fastest.
``TokenEncoder`` uses the ``tokenizers`` library alone, and encodes each distinct word once.

For the latter, byte-level BPE splits a text before the last space of a run, so a text may be cut
at every space that something visible follows.  The words between the cuts
repeat a lot; encoding each once is several times faster than encoding texts.
New words are split into runs of letters, digits and signs here, which takes the
library most of its time, and the library's model merges each new run.
"""

from __future__ import annotations

import re
import sys
from types import ModuleType

import numpy as np
import regex

_cut = re.compile(r" (?=\S)").split
_has_wide_gap = re.compile(r" (?:\s|$)").search
# How byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_runs = regex.compile(SPLIT).findall
# Characters whose class is the same for every library.
_is_plain = re.compile(r"[\t\n\r\x20-\x7e\xa1-ɏ]*").fullmatch


def _byte_signs() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    hidden = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
    return {byte: chr(256 + n) for n, byte in enumerate(hidden)}


class _Known(dict):
    """Results by key; a missing one is worked out and kept."""

    def __init__(self, work_out):
        self.work_out = work_out

    def __missing__(self, key: str) -> bytes:
        found = self[key] = self.work_out(key)
        return found


class TokenEncoder:
    """Encode texts without special tokens; ids equal those of encoding each text in one go.

    ``path`` names a byte-level BPE file.  Ids come as little-endian unsigned
    numbers of type ``dtype``: 16 bits if all ids of the file fit, else 32.  About
    ``max_words`` encoded words are held between calls at most.
    """

    def __init__(self, path: str, max_words: int = 250_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.max_words = Tokenizer.from_file(path), max_words
        self.dtype = np.dtype("<u2" if max(self.tokenizer.get_vocab().values()) < 1 << 16 else "<u4")
        self.signs, self.model = _byte_signs(), self.tokenizer.model
        self.runs, self.words = _Known(self._merged), _Known(self._word)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype).tobytes()

    def _merged(self, run: str) -> bytes:
        plain = run.isascii() and run.isprintable()
        spelled = run.replace(" ", self.signs[32]) if plain else run.encode().decode("latin-1").translate(self.signs)
        return b"".join(token.id.to_bytes(self.dtype.itemsize, "little") for token in self.model.tokenize(spelled))

    def _word(self, word: str) -> bytes:
        """Ids of a word and the space before it."""
        if word.isascii() and word.isalpha():
            return self.runs[" " + word]
        return b"".join(map(self.runs.__getitem__, _runs(" " + word))) if _is_plain(word) else self._ids(" " + word)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; none for null or empty text."""
        for known in (self.runs, self.words):
            if len(known) > self.max_words:
                known.clear()
        found = []
        for text in texts:
            if not text or "<|" in text:  # may spell a special token
                found.append(self._ids(text or ""))
                continue
            first, *words = _cut(text) if _has_wide_gap(text) else text.split(" ")
            found.append(self._ids(first) + b"".join(map(self.words.__getitem__, words)))
        return found


class MergeEncoder:
    """Encode whole texts without special tokens; ids and ``dtype`` equal those of ``TokenEncoder``.

    ``path`` names a byte-level BPE file whose ids are in order of its merges.  Nothing is
    held between calls.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary, bytes_of = self.tokenizer.get_vocab(), {chr(b): b for b in range(256)}
        hidden = _byte_signs()
        bytes_of = {sign: b for sign, b in bytes_of.items() if b not in hidden} | {sign: b for b, sign in hidden.items()}
        added = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(map(bytes_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in added}
        self.merger = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; none for null or empty text."""
        return [self._ids(text or "").astype(self.dtype).tobytes() for text in texts]

    def _ids(self, text: str) -> np.ndarray:
        if "<|" in text or not _is_plain(text):  # may spell a special token, or be split in another way
            return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        return self.merger.encode_to_numpy(text, disallowed_special=())


def shared_encoder(kind: type, path: str):
    """This Python process's encoder of a kind for a file, so that tasks which follow one another share it."""
    # A registered module outlives a task, unlike anything that is sent with one.
    kept = vars(sys.modules.setdefault("shared_token_encoders", ModuleType("shared_token_encoders")))
    key = f"{kind.__name__} {path}"
    if key not in kept:
        kept[key] = kind(path)
    return kept[key]
