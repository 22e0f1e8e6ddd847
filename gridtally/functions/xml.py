"""Regex-based access to XML elements and attributes, namespace prefixes ignored.

Usage-record documents are small and flat, so element text and attributes are
read with JVM-side regular expressions; no per-row Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_P = r"(?:[A-Za-z_][\w.-]*:)?"  # optional namespace prefix
_VALUE = r"\s*=\s*(?:\"([^\"]*)\"|'([^']*)')"  # an attribute's value, in either kind of quotes
_REFERENCE = "^&#(?:([0-9]{1,7})|x([0-9A-Fa-f]{1,6}));"


_CDATA = r"(?s)^<!\[CDATA\[(.*)\]\]>$"


def plain(body: Column) -> Column:
    """A document without comments and processing instructions, its CDATA sections written as escaped text.

    What looks like one of them inside another is left to that one.  Documents
    that hold none, nearly all, are passed on as they are.
    """
    pieces = F.regexp_extract_all(body, F.lit(r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|[^<]++|<"), F.lit(0))

    def piece(p: Column) -> Column:
        return F.when(p.startswith("<!--") | p.startswith("<?"), "").when(
            p.startswith("<![CDATA["), escape(F.regexp_extract(p, _CDATA, 1))).otherwise(p)

    return F.when(body.contains("<!") | body.contains("<?"), F.array_join(F.transform(pieces, piece), "")).otherwise(body)


def records(body: Column, name: str) -> Column:
    """Array of the ``<name>...</name>`` (or self-closed) fragments in a document."""
    pat = rf"(?s)<{_P}{name}(?:\s[^>]*)?(?:/>|>.*?</{_P}{name}\s*>)"
    return F.regexp_extract_all(body, F.lit(pat), 0)


def unescape(c: Column) -> Column:
    """Replace the five predefined XML entities and numeric character references."""
    out = c
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'")):
        out = F.replace(out, F.lit(ent), F.lit(ch))
    pieces = F.split(out, "(?=&#)")

    def plain(piece: Column) -> Column:
        digits = F.regexp_extract(piece, _REFERENCE, 1)
        code = F.when(digits != "", F.hex(digits.try_cast("bigint"))).otherwise(F.regexp_extract(piece, _REFERENCE, 2))
        char = F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")
        return F.when(piece.rlike(_REFERENCE), F.concat(char, F.regexp_replace(piece, _REFERENCE, ""))).otherwise(piece)

    return F.replace(F.array_join(F.transform(pieces, plain), ""), F.lit("&amp;"), F.lit("&"))


def escape(c: Column) -> Column:
    """Escape text for an XML element or attribute value."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def element_text(fragment: Column, name: str) -> Column:
    """Trimmed, unescaped text of the first ``name`` element; NULL when absent."""
    pat = rf"(?s)<{_P}{name}(?:\s[^>]*)?>([^<]*)</{_P}{name}\s*>"
    found = fragment.rlike(pat)
    return F.when(found, unescape(F.trim(F.regexp_extract(fragment, pat, 1))))


def element_present(fragment: Column, name: str) -> Column:
    return fragment.rlike(rf"<{_P}{name}[\s/>]")


def _quoted(text: Column, pattern: str) -> Column:
    """What ``_VALUE``, the only groups of ``pattern``, holds."""
    return F.concat(F.regexp_extract(text, pattern, 1), F.regexp_extract(text, pattern, 2))


def element_attr(fragment: Column, name: str, attr: str) -> Column:
    """Unescaped value of attribute ``attr`` of the first ``name`` element."""
    pat = rf"<{_P}{name}\s[^>]*?{_P}{attr}{_VALUE}"
    return F.when(fragment.rlike(pat), unescape(_quoted(fragment, pat)))


def elements_with_attr(fragment: Column, name: str, attr: str) -> Column:
    """Array of ``struct(attr, text)`` for every ``name`` element, in document order."""
    pat = rf"(?s)<{_P}{name}(?:\s[^>]*)?>[^<]*</{_P}{name}\s*>"
    items = F.regexp_extract_all(fragment, F.lit(pat), 0)
    attr_pat = rf"^<{_P}{name}\s[^>]*?{_P}{attr}{_VALUE}"
    text_pat = r"(?s)>([^<]*)<"
    return F.transform(
        items,
        lambda e: F.struct(
            F.when(e.rlike(attr_pat), unescape(_quoted(e, attr_pat))).alias("attr"),
            unescape(F.trim(F.regexp_extract(e, text_pat, 1))).alias("text"),
        ),
    )


def root_namespace(body: Column) -> Column:
    """Namespace URI bound to the root element's prefix (or the default one)."""
    doc = F.regexp_replace(body, r"(?s)^(?:\s++|<\?.*?\?>|<!--.*?-->)*+", "")
    prefix = F.regexp_extract(doc, r"^<(?:([A-Za-z_][\w.-]*):)?[A-Za-z_][\w.-]*", 1)
    start = F.regexp_extract(doc, r"^<[^>]*>", 0)
    decl = F.lit(r"\sxmlns(?::([A-Za-z_][\w.-]*))?" + _VALUE)
    prefixes = F.regexp_extract_all(start, decl, 1)
    uris = F.zip_with(F.regexp_extract_all(start, decl, 2), F.regexp_extract_all(start, decl, 3), lambda a, b: F.concat(a, b))
    pos = F.array_position(prefixes, prefix)
    return F.when(pos > 0, F.get(uris, (pos - 1).cast("int")))
