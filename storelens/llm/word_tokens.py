"""Token ids of many texts, encoding each distinct word once.

Sub-word tokenizers never merge across the white space between two words, so
the ids of a text are those of its words in turn. Arrow finds the distinct
words of a batch, the tokenizer encodes those it has not met before, and Arrow
strings their ids together again.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words remembered by a worker; beyond it the memory is emptied and refilled.
REMEMBERED_WORDS = 600_000
#: The characters that byte-level vocabularies write for the bytes 0 to 255:
#: printable Latin-1 stands for itself, the others follow from U+0100 on.
_printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: b for b in _printable} | {
    b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _printable)}
#: Marks that both kinds of vocabulary keep together when they follow a word.
MARKS = ".,;:!?$%&*#)"
_lone_space = re.compile(r"(?<=\S) (?=\S)")


def load_tokenizer(path: str):
    """The tokenizer of a file, on one thread: Spark already uses every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordEncoder:
    """Encodes texts through a memory of their words.

    ``keeps_spaces``: the tokenizer makes white space part of its tokens. A
    word then takes the single space before it along, and texts are only cut
    at single spaces between two words.
    """

    def __init__(self, tokenizer, keeps_spaces: bool):
        self.tokenizer, self.keeps_spaces = tokenizer, keeps_spaces
        self.known: dict[str, bytes] = {}

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Words of all texts, and where each text's words begin."""
        if not self.keeps_spaces:
            if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens heed case
                texts = pc.ascii_lower(texts)
            parts = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
            return parts.values, np.asarray(parts.offsets)
        odd = pc.match_substring_regex(texts, r"[\s\pZ\x0b\x1c-\x1f\x85] |^ | $| [\s\pZ\x0b\x1c-\x1f\x85]")
        if not pc.any(odd).as_py():
            parts = pc.split_pattern(texts, " ")
            words, bounds = parts.values, np.asarray(parts.offsets)
        else:
            split = [_lone_space.split(t) if o else t.split(" ")
                     for t, o in zip(texts.to_pylist(), odd.to_pylist())]
            words = pa.array([w for x in split for w in x], pa.string())
            bounds = np.cumsum([0, *map(len, split)])
        first = np.zeros(len(words), dtype=bool)
        first[bounds[:-1]] = True
        return pc.binary_join_element_wise(
            pc.if_else(pa.array(first), "", " "), words, ""), bounds

    def _plain(self, word: str) -> bytes | None:
        """Ids of Latin letters and perhaps marks after them, which are a piece of their own.

        Those need no normalising and no pattern to split them, so the
        vocabulary's merges apply at once. Other words give None.
        """
        stem = word.rstrip(MARKS)
        letters = stem.removeprefix(" ") if self.keeps_spaces else stem
        if not letters.isalpha() or max(letters) > "\u024f":
            return None
        if not self.keeps_spaces and not letters.islower():
            if "\u0130" in letters:  # its lower case is two characters
                return None
            stem, word = stem.lower(), word.lower()
        ids = self.known.get(stem) or self._merged(stem)
        if stem == word:
            return ids
        marks = word[len(stem):]
        if marks not in self.known:
            self.known[marks] = self._merged(marks)
        return ids + self.known[marks]

    def _merged(self, piece: str) -> bytes:
        if not piece.isascii() or self.keeps_spaces:
            piece = piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(piece)]).tobytes()

    def _ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known, rest = self.known, []
        for w in words:
            if w not in known:
                ids = self._plain(w)
                if ids is None:
                    rest.append(w)
                else:
                    known[w] = ids
        for i in range(0, len(rest), 10_000):
            part = rest[i:i + 10_000]
            for w, e in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                known[w] = array("I", e.ids).tobytes()
        return [known[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids begin (one entry more than texts)."""
        words, bounds = self._words(texts)
        coded = words.dictionary_encode()
        ids = pa.array(self._ids(coded.dictionary.to_pylist()), pa.binary())
        joined = pa.DictionaryArray.from_arrays(coded.indices, ids).dictionary_decode()
        ends = np.frombuffer(joined.buffers()[1], dtype=np.int32)[:len(joined) + 1] // 4
        data = joined.buffers()[2]
        flat = np.frombuffer(data, dtype="<u4")[:ends[-1]] if data is not None and len(ends) else np.zeros(0, "<u4")
        return flat, ends[bounds]
