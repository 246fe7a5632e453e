"""Parse a SentencePiece model's normalization settings and normalize text while tracking source offsets.

The model file is a protobuf message. Its *precompiled character map* is a double-array trie that maps source
strings to their replacements. At each position in a text, the longest matching source string is replaced.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Field numbers and a piece type from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_DUMMY_SPACE = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

_SPACE = ord(" ")
_ESCAPED_SPACE = "\N{LOWER ONE EIGHTH BLOCK}".encode()


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            length, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        yield tag >> 3, value


def without_normalizer(model: bytes) -> bytes:
    """Return the model with normalization disabled. Appended protobuf fields override earlier values."""
    settings = bytes(
        [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_SPACE << 3, 0, _SQUEEZE_SPACES << 3, 0]
    )
    return model + bytes([_NORMALIZER << 3 | 2, len(settings)]) + settings


@dataclass(frozen=True)
class Normalizer:
    """A model's character map, the symbols that are exempt from it, and its treatment of spaces."""

    trie: np.ndarray
    replacements: bytes
    symbols: list[bytes]
    dummy_space: bool
    space_as_suffix: bool
    squeeze_spaces: bool
    space: bytes

    @classmethod
    def of(cls, model: bytes) -> "Normalizer":
        """Parse the normalization settings from a serialized model."""
        messages: dict[int, list[bytes]] = {_PIECES: [], _TRAINER: [], _NORMALIZER: []}
        for field_num, value in _fields(model):
            messages.get(field_num, []).append(value)
        trainer, settings = (
            dict(_fields(b"".join(messages[field_num])))
            for field_num in (_TRAINER, _NORMALIZER)
        )
        pieces = (dict(_fields(piece)) for piece in messages[_PIECES])
        symbols = [
            piece[_PIECE_TEXT]
            for piece in pieces
            if piece.get(_PIECE_TYPE) == _USER_DEFINED
        ]
        char_map = settings.get(_CHARACTER_MAP, b"")
        trie_end = 4 + int.from_bytes(char_map[:4], "little")
        return cls(
            trie=np.frombuffer(char_map[4:trie_end], "<u4").astype(np.int64),
            replacements=char_map[trie_end:],
            symbols=sorted(symbols, key=len, reverse=True),
            dummy_space=bool(settings.get(_DUMMY_SPACE, True)),
            space_as_suffix=bool(trainer.get(_SPACE_AS_SUFFIX, False)),
            squeeze_spaces=bool(settings.get(_SQUEEZE_SPACES, True)),
            space=_ESCAPED_SPACE if settings.get(_ESCAPE_SPACES, True) else b" ",
        )

    def _longest_matches(self, text: bytes) -> dict[int, tuple[int, bytes]]:
        """Map each offset where a rule matches to the end offset and replacement of its longest match.

        The trie traversal is vectorized over all start offsets. Each trie unit stores its label in bits 0-7 and 31,
        an end-of-string flag in bit 8, and the offset to its children in the remaining bits.
        """

        def get_child_base(nodes: np.ndarray) -> np.ndarray:
            units = self.trie[nodes]
            return nodes ^ (units >> 10) << ((units & 0x200) >> 6)

        matches = {}
        if len(self.trie):
            data = np.frombuffer(text, np.uint8)
            starts = np.arange(len(data))
            nodes, depth = np.zeros_like(starts), 0
            while len(starts := starts[: np.searchsorted(starts, len(data) - depth)]):
                labels = data[starts + depth]
                nodes = get_child_base(nodes[: len(starts)]) ^ labels
                is_match = (self.trie[nodes] & 0x800000FF == labels) & (labels > 0)
                starts, nodes, depth = starts[is_match], nodes[is_match], depth + 1
                is_terminal = self.trie[nodes] & 0x100 > 0
                replacement_offsets = (
                    self.trie[get_child_base(nodes[is_terminal])] & 0x7FFFFFFF
                )
                for start, offset in zip(
                    starts[is_terminal].tolist(),
                    replacement_offsets.tolist(),
                    strict=True,
                ):
                    matches[start] = (
                        start + depth,
                        self.replacements[offset : self.replacements.index(0, offset)],
                    )
        if self.symbols:
            for match in re.finditer(
                b"(?=(%s))" % b"|".join(map(re.escape, self.symbols)), text
            ):
                matches[match.start()] = match.end(1), match[1]
        return matches

    @staticmethod
    def _replace(
        text: bytes, matches: dict[int, tuple[int, bytes]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply matches left to right. Return the output bytes and the offset of each one's source char or match."""
        is_lead_byte = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
        char_starts = np.maximum.accumulate(
            np.arange(len(text), dtype=np.int32) * is_lead_byte
        )
        parts, offsets, pos = [], [], 0
        for start, (end, replacement) in sorted(matches.items()):
            if start >= pos:
                parts += [text[pos:start], replacement]
                offsets += [
                    char_starts[pos:start],
                    np.full(len(replacement), start, np.int32),
                ]
                pos = end
        return np.frombuffer(b"".join([*parts, text[pos:]]), np.uint8), np.concatenate(
            [*offsets, char_starts[pos:]]
        )

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized UTF-8 text and the source offset of each output byte, plus a final end offset."""
        matches = self._longest_matches(text)
        data, offsets = self._replace(text, matches)
        start, end = 0, len(text)
        if self.squeeze_spaces:
            while (match := matches.get(start, (start + 1, text[start : start + 1])))[
                1
            ] == b" ":
                start = match[0]
            keep_mask = (data != _SPACE) | (np.append(_SPACE, data)[:-1] != _SPACE)
            data = data[keep_mask]
            offsets = offsets[keep_mask]
        if start == end:
            return b"", np.zeros(1, np.int32)

        dummy = self.space * self.dummy_space
        prefix, suffix = (b"", dummy) if self.space_as_suffix else (dummy, b"")
        normalized = prefix + data.tobytes().replace(b" ", self.space)
        offsets = np.repeat(offsets, np.where(data == _SPACE, len(self.space), 1))
        offsets = np.concatenate([np.full(len(prefix), start, np.int32), offsets])
        size = len(normalized)
        while self.squeeze_spaces and normalized.endswith(self.space, 0, size):
            size -= len(self.space)
            end = offsets[size]
        return normalized[:size] + suffix, np.concatenate(
            [offsets[:size], np.full(len(suffix) + 1, end, np.int32)]
        )
