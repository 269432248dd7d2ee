"""The default PDF reader, for simple text PDFs.

It locates pages through a classic cross-reference table and extracts text from their uncompressed or
Flate-encoded content streams. Anything else is rejected, so that the file is quarantined rather than
parsed incorrectly; pass a full PDF library as the reader for such files.
"""

import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

# Maps a file's bytes to the text of each page, in order; None for a page without text.
PageReader = Callable[[bytes], list[str | None]]

_WHITE_SPACE = b"\x00\t\n\x0b\x0c\r "

# Content streams are decompressed and parsed in chunks of this size.
PIECE_BYTES = 4 * 2**20

# Strings in a composite font contain glyph IDs rather than character codes.
_COMPOSITE_FONT = re.compile(rb"/Subtype\s*/Type0\b|/Encoding\s*/Identity-[HV]\b")

# Maps the character after a backslash in a literal string to its unescaped bytes.
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}

_INDIRECT_REFERENCE = rb"(\d+)\s+\d+\s+R"
_TOKEN = re.compile(
    rb"%[^\r\n]*|<<|<[0-9A-Fa-f\s]*(?:>|\Z)|\(|/[^\s()<>\[\]/%]*|[A-Za-z'\"*]+"
)
_BRACKET = re.compile(rb"\\.|[()]", re.DOTALL)
_ESCAPE = re.compile(rb"\\([0-7]{1,3})|\\(?:\r\n?|\n)|\\(.)|(\r\n?)", re.DOTALL)


def read_simple_pdf(content: bytes) -> list[str | None]:
    """Extract each page's text, one string per line. Raises if the PDF is truncated or unsupported."""
    if not content.rstrip(_WHITE_SPACE).endswith(b"%%EOF"):
        raise ValueError("the PDF is cut: it does not end with %%EOF")
    xref_offset = int(
        _find_required(rb"startxref\s+(\d+)", content[content.rfind(b"startxref") :])
    )
    xref_table, _, trailer = content[xref_offset:].partition(b"trailer")
    if re.search(rb"/(Encrypt|Prev)\b", trailer):
        raise ValueError("the PDF is encrypted or was updated in place")
    objects = _parse_objects(content, xref_table)
    if any(
        _COMPOSITE_FONT.search(obj.partition(b"stream")[0]) for obj in objects.values()
    ):
        raise ValueError("the PDF uses a composite font")
    catalog = objects[int(_find_required(rb"/Root\s+" + _INDIRECT_REFERENCE, trailer))]
    page_tree = objects[
        int(_find_required(rb"/Pages\s+" + _INDIRECT_REFERENCE, catalog))
    ]
    page_refs = re.findall(
        _INDIRECT_REFERENCE, _find_required(rb"/Kids\s*\[([^\]]*)\]", page_tree)
    )
    return [_extract_page_text(objects[int(ref)], objects) for ref in page_refs]


def _find_required(pattern: bytes, source: bytes) -> bytes:
    if match := re.search(pattern, source):
        return match[1]
    raise ValueError(f"the PDF lacks an entry like {pattern.decode()}")


def _parse_objects(content: bytes, xref_table: bytes) -> dict[int, bytes]:
    """Return the bytes of each in-use object, keyed by object number."""
    lines = [line.split() for line in xref_table.splitlines() if line.strip()]
    if lines[:1] != [[b"xref"]]:
        raise ValueError("the PDF has no classic cross-reference table")
    starts, object_number = [], 0
    for line in lines[1:]:
        if len(line) == 2:
            object_number = int(line[0])
            continue
        if line[2] == b"n":
            starts.append((int(line[0]), object_number))
        object_number += 1
    starts.sort()
    ends = [offset for offset, _ in starts[1:]] + [len(content)]
    return {
        object_number: content[offset:end]
        for (offset, object_number), end in zip(starts, ends)
    }


def _extract_page_text(page: bytes, objects: dict[int, bytes]) -> str | None:
    if not re.search(rb"/Type\s*/Page\b", page):
        raise ValueError("the PDF's page list is nested or damaged")
    contents = re.search(
        rb"/Contents\s*(\[[^\]]*\]|" + _INDIRECT_REFERENCE + rb")", page
    )
    stream_refs = re.findall(_INDIRECT_REFERENCE, contents[1]) if contents else []
    streams = (
        chain(_decode_stream(objects[int(ref)], objects), [b"\n"])
        for ref in stream_refs
    )
    strings = list(_iter_text_operands(chain.from_iterable(streams)))
    return b"\n".join(strings).decode("cp1252", errors="replace") if strings else None


def _decode_stream(stream_object: bytes, objects: dict[int, bytes]) -> Iterator[bytes]:
    header, data = re.split(rb"stream\r?\n", stream_object, maxsplit=1)
    if length_ref := re.search(rb"/Length\s+" + _INDIRECT_REFERENCE, header):
        length = int(_find_required(rb"obj\s+(\d+)", objects[int(length_ref[1])]))
    else:
        length = int(_find_required(rb"/Length\s+(\d+)", header))
    if not data[length:].lstrip(_WHITE_SPACE).startswith(b"endstream"):
        raise ValueError("a content stream is not of its stated length")
    if b"/Filter" not in header:
        yield data[:length]
        return
    if not re.search(rb"/Filter\s*(/FlateDecode\b|\[\s*/FlateDecode\s*\])", header):
        raise ValueError("a content stream has a filter other than Flate")
    decompressor = zlib.decompressobj()
    remaining = data[:length]
    while not decompressor.eof and (
        chunk := decompressor.decompress(remaining, PIECE_BYTES)
    ):
        yield chunk
        remaining = decompressor.unconsumed_tail
    if not decompressor.eof:
        raise ValueError("a content stream is cut")


def _tokenize(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Tokenize a newline-terminated content stream, buffering tokens that may span chunks."""
    partial_token = b""
    for chunk in chunks:
        buffer = partial_token + chunk
        partial_token = b""
        position = 0
        while token := _TOKEN.search(buffer, position):
            position = (
                _find_string_end(buffer, token.end())
                if token[0] == b"("
                else token.end()
            )
            if position == len(buffer):
                partial_token = buffer[token.start() :]
            else:
                yield buffer[token.start() : position]
    if partial_token:
        raise ValueError("a string in a content stream is not closed")


def _iter_text_operands(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Yield the operands of the text-showing operators, concatenating the parts of kerned strings."""
    operands = []
    for token in _tokenize(chunks):
        if token.startswith((b"(", b"<")) and token != b"<<":
            operands.append(token)
        elif not token.startswith(b"%"):
            if operands and token in (b"Tj", b"TJ", b"'", b'"'):
                yield b"".join(map(_decode_string, operands))
            operands = []


def _decode_string(token: bytes) -> bytes:
    if token.startswith(b"("):
        return _ESCAPE.sub(_unescape, token[1:-1])
    digits = b"".join(token[1:-1].split()).decode()
    if 0 in (value := bytes.fromhex(digits + "0" * (len(digits) % 2))):
        raise ValueError("the PDF shows the glyph numbers of a composite font")
    return value


def _find_string_end(buffer: bytes, start: int) -> int:
    """Return the offset after a literal string's closing parenthesis, or the buffer length if unclosed."""
    depth = 1
    for match in _BRACKET.finditer(buffer, start):
        depth += (match[0] == b"(") - (match[0] == b")")
        if depth == 0:
            return match.end()
    return len(buffer)


def _unescape(escape: re.Match) -> bytes:
    octal, character, line_end = escape.groups()
    if octal:
        return bytes([int(octal, 8) % 256])
    if character:
        return _ESCAPES.get(character, character)
    return b"\n" if line_end else b""
