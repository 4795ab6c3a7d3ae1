"""Fast exact token ids for whole text columns with a byte-level BPE tokenizer."""

from __future__ import annotations

import os
from codecs import charmap_decode
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa

from cairn.llm.words import IS_SPACE, text_bytes

VOCABULARY = "byte_bpe_50k.json"
BLOCK = 1 << 20
REMEMBERED = 250_000

BYTES = np.arange(256)
IS_LETTER = ((BYTES >= 65) & (BYTES <= 90)) | ((BYTES >= 97) & (BYTES <= 122))
#: White space and the separators that Unicode counts as white space.
IS_BLANK = IS_SPACE | ((BYTES >= 0x1C) & (BYTES <= 0x1F))
IS_MARK = (BYTES > 0x20) & (BYTES < 0x7F) & ~IS_LETTER & ~((BYTES >= 48) & (BYTES <= 57))


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def cut_pieces(data: np.ndarray, offsets: np.ndarray, special: Sequence[bytes] = ()) -> np.ndarray:
    """Starts of the pieces that the tokenizer encodes independently.

    Its tokens are runs of letters, digits or marks with at most one space in front,
    or white space. So a text may be cut before a space that follows a visible
    character, before a mark that follows a letter, and before a letter that
    follows a single newline. After characters that may be Unicode white space nothing is
    cut. Each ``special`` token is a piece of its own.
    """
    cut = np.zeros(len(data), bool)
    before, here = data[:-1], data[1:]
    cut[1:] = (here == 0x20) & ~IS_BLANK[before]
    wide = np.zeros(len(data), bool)
    wide[2:] = data[:-2] == 0xC2
    wide[3:] |= (data[:-3] >= 0xE1) & (data[:-3] <= 0xE3)
    wide[1:] &= before >= 0x80
    cut &= ~wide
    cut[1:] |= IS_MARK[here] & IS_LETTER[before]
    cut[2:] |= IS_LETTER[data[2:]] & (data[1:-1] == 0x0A) & ~IS_BLANK[data[:-2]] & (data[:-2] < 0x80)
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    keep_whole(cut, data, offsets, special)
    return np.flatnonzero(cut)


def keep_whole(cut: np.ndarray, data: np.ndarray, offsets: np.ndarray, tokens: Sequence[bytes]) -> None:
    """Cut before and after each of the given tokens, but not inside."""
    text = data.tobytes()
    for token in tokens:
        start = text.find(token)
        while start >= 0:
            end = start + len(token)
            if np.searchsorted(offsets, start, side="right") == np.searchsorted(offsets, end):  # within one text
                cut[start + 1:end] = False
                cut[start] = True
                cut[end:end + 1] = True
            start = text.find(token, end)


def gather(starts: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values[start:start + length]`` of every pair, end to end."""
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0)
    return values[at + np.repeat(starts - ends + lengths, lengths)]


def byte_characters() -> str:
    """The visible character by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in shown else next(hidden)) for b in range(256))


class PieceEncoder:
    """A tokenizer that remembers the ids of the pieces it has met.

    A piece that is one word goes straight to
    the tokenizer's model; any other goes through its splitting pattern too.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.characters = byte_characters()
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.lengths = np.zeros(0, np.int64)

    def encode_piece(self, piece: str) -> list[int]:
        if piece.isalpha() or piece[:1] == " " and piece[1:].isalpha():
            written = charmap_decode(piece.encode(), "strict", self.characters)[0]
            return [t.id for t in self.model.tokenize(written)]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def look_up(self, pieces: list[str]) -> np.ndarray:
        """The place of each piece in ``lengths``; new ones are encoded first."""
        if len(self.known) > REMEMBERED:
            self.forget()
        new = [p for p in pieces if p not in self.known]
        ids, lengths = [self.ids], [self.lengths]
        for low in range(0, len(new), 4096):
            found = [self.encode_piece(p) for p in new[low:low + 4096]]
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))


load_encoder = cache(PieceEncoder)


def encode(column: pa.Array | pa.ChunkedArray, tokenizer_path: str,
           end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids (unsigned 32-bit) of all texts end to end, and the n + 1 offsets of the texts.

    ``end_id`` closes every text. Null counts as empty. Each distinct piece of the
    texts goes through the tokenizer once.
    """
    encoder = load_encoder(tokenizer_path)
    data, offsets = text_bytes(column)
    starts = cut_pieces(data, offsets, encoder.special)
    bounds = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
    coded = pieces.dictionary_encode()
    found = encoder.look_up(coded.dictionary.to_pylist())
    # one more entry, the end id, stands for the end of each text
    known = np.append(encoder.ids, np.uint32(end_id))
    lengths = np.append(encoder.lengths[found], 1)
    places = np.append((np.cumsum(encoder.lengths) - encoder.lengths)[found], len(known) - 1)
    upto = np.searchsorted(starts, offsets[1:])
    codes = np.insert(coded.indices.to_numpy(), upto, len(lengths) - 1)
    total = np.concatenate([[0], np.cumsum(lengths[codes])])
    ids = np.empty(total[-1], np.uint32)
    for low in range(0, len(codes), BLOCK):
        part = codes[low:low + BLOCK]
        ids[total[low]:total[low + len(part)]] = gather(places[part], lengths[part], known)
    return ids, np.concatenate([[0], total[upto + np.arange(1, len(offsets))]])


def encode_slices(column: pa.Array, tokenizer_path: str, end_id: int,
                  most_bytes: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``encode`` for two megabytes of text at a time, after the row where each slice begins."""
    offsets = text_bytes(column)[1]
    row = 0
    while row < len(column):
        upto = int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1
        upto = min(max(upto, row + 1), len(column))
        yield row, *encode(column.slice(row, upto - row), tokenizer_path, end_id)
        row = upto
