"""Builders for minimal synthetic PDFs used in tests."""

import zlib


def build_content_stream(*lines):
    """Build a PDF content stream that renders the given lines of text."""
    escaped = (
        line.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")
        for line in lines
    )
    return (
        "BT /F1 4 Tf " + " ".join(f"({line}) Tj T*" for line in escaped) + " ET"
    ).encode("cp1252")


def build_pdf(*content_streams, compress=False):
    """Build a PDF with one page per content stream. Page objects are stored in reverse order."""
    page_refs = b" ".join(
        b"%d 0 R" % (3 + 2 * i) for i in reversed(range(len(content_streams)))
    )
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [%s] >>" % page_refs,
    ]
    for stream in reversed(content_streams):
        data, filter_entry = (
            (zlib.compress(stream), b"/Filter /FlateDecode")
            if compress
            else (stream, b"")
        )
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (len(objects) + 2)
        )
        objects.append(
            b"<< /Length %d %s >>\nstream\n%s\nendstream"
            % (len(data), filter_entry, data)
        )
    body = b"%PDF-1.4\n%\xe2\xe3\n"
    xref_table = b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1)
    for object_number, object_bytes in enumerate(objects, start=1):
        xref_table += b"%010d 00000 n \n" % len(body)
        body += b"%d 0 obj\n%s\nendobj\n" % (object_number, object_bytes)
    return (
        body
        + xref_table
        + b"trailer\n<< /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % len(body)
    )
