"""Reading the records of one XML file piece by piece.

Names are taken as they are written.  A prefix that no attribute declares, or a
default namespace on the root, is therefore no obstacle: exporters produce both,
and their ``<txn>`` elements are records like any others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

PIECE = 1 << 20


def pieces_of(text: str | None) -> Iterator[str]:
    """A text in pieces; null is an empty text."""
    text = text or ""
    return (text[at : at + PIECE] for at in range(0, len(text), PIECE))


def pieces_of_file(uri: str) -> Iterator[bytes]:
    """The bytes of a file in pieces, from any storage that ``pyarrow`` reaches."""
    from pyarrow import fs

    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    files, path = fs.FileSystem.from_uri(uri)
    with files.open_input_stream(path) as stream:
        while piece := stream.read(PIECE):
            yield piece


def is_well_formed(pieces: Iterable[str | bytes]) -> bool:
    """Whether the pieces together are one well-formed XML document."""
    parser = expat.ParserCreate()
    try:
        for piece in pieces:
            parser.Parse(piece, False)
        parser.Parse(b"", True)
    except (expat.ExpatError, LookupError, ValueError):  # a fault in the text, or an encoding that is not known
        return False
    return True


class _Records:
    """Builds the elements of one name, and nothing of what lies around them."""

    def __init__(self, tag: str):
        self.tag, self.count = tag, 0
        self.open: list[int] = []
        self.ready: list[tuple[int, Element]] = []
        self.builder = TreeBuilder()

    def start(self, name: str, attributes: dict[str, str]) -> None:
        if name == self.tag:
            self.count += 1
            self.open.append(self.count)
        if self.open:
            self.builder.start(name, attributes)

    def text(self, content: str) -> None:
        if self.open:
            self.builder.data(content)

    def end(self, name: str) -> None:
        if not self.open:
            return
        element = self.builder.end(name)
        if name == self.tag:
            self.ready.append((self.open.pop(), element))
            if not self.open:
                self.builder = TreeBuilder()


def records_in(pieces: Iterable[str | bytes], tag: str) -> Iterator[tuple[int, Element]]:
    """Elements of one name at any depth of a well-formed document, numbered from 1 in document order.

    Only the records of one piece are held at a time.
    """
    records, parser = _Records(tag), expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = records.start, records.end
    parser.CharacterDataHandler = records.text
    for piece in pieces:
        parser.Parse(piece, False)
        yield from records.ready
        records.ready.clear()
    parser.Parse(b"", True)
    yield from records.ready
