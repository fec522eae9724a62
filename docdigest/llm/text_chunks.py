r"""Cutting texts where byte-level BPE tokenizers cut them too, so each chunk is encoded once and reused.

These tokenizers first split a text by a pattern whose tokens never go on from
a visible character to white space.  A text can therefore be cut in front of
any run of white space, and each chunk be encoded by itself.
"""

from __future__ import annotations

import re
import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Unicode's white space, which ``\s`` means in the split patterns.
SPACE = "\t-\r \x85\xa0  -     　"
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: A blank or line feed inside a run of white space, where the text must not be cut.
INNER_BLANK = re.compile(f"[{SPACE}][ \n](?:[{SPACE}]|\\Z)")

# Chunks after which a worker starts to forget those not seen lately, and the
# longest chunk worth remembering.
MEMO_CHUNKS = 250_000
MEMO_LENGTH = 48


def chunks(text: str) -> list[str]:
    """``text`` cut in front of its blanks and line feeds, or in front of its runs of white space."""
    if "\0" in text or INNER_BLANK.search(text):
        return CHUNK.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


class ChunkMemo(dict):
    """Encoded chunks by text.  ``encode`` is called for chunks that are not known.

    When it is full, all chunks become old; old ones that are seen again are
    taken over and the others go when it is full the next time.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode, self.old = encode, {}

    def __missing__(self, chunk: str) -> bytes:
        out = self.old.get(chunk)
        if out is None:
            out = self.encode(chunk)
        self.keep(chunk, out)
        return out

    def keep(self, chunk: str, out: bytes) -> None:
        """Remember an encoded chunk, unless it is long."""
        if len(chunk) <= MEMO_LENGTH:
            self.keep_all({chunk: out})

    def keep_all(self, encoded: dict[str, bytes]) -> None:
        """Remember several chunks, none of them long."""
        if len(self) >= MEMO_CHUNKS:
            self.old = dict(self)
            self.clear()
        self.update(encoded)

    def encoded(self, text: str) -> bytes:
        """All chunks of ``text``, encoded and joined."""
        return b"".join(map(self.__getitem__, chunks(text)))
