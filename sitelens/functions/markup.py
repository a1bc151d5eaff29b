"""Column expressions that read HTML without a DOM.

Pages are wide strings, so everything here is a built-in Spark SQL expression evaluated inside the
JVM next to the data.  Each function reads a page once, from tag to tag: a comment, a script, a
style or a tag with all its attributes is one match, so nothing inside an attribute's value is
taken for markup.  Only linear-time patterns are used: possessive groups and lazy ``.*?`` over
single characters, never a repeated group that backtracks, which would recurse once per character
and overflow the stack on long pages.
"""

from __future__ import annotations

import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitelens.functions.exprs import col, let, reusable

# The inside of a tag: a quoted attribute value is one unit, which may hold a ``>``.
_INSIDE_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
# A tag that is never closed reaches to the end of the page.
_TAG_END = r"(?:>|\z)"
_NAME_END = r"(?![^\s/>])"
# Comments, scripts and styles with their content, up to the end of the page if they are never
# closed: invisible to readers.  As all patterns for tags, this one follows a ``<``, which they share:
# so each other character of a page is looked at only once.
_NOISE = (
    r"!--.*?(?:-->|\z)|(script|style)" + _NAME_END + _INSIDE_TAG
    + _TAG_END + r".*?(?:</\1" + _NAME_END + _INSIDE_TAG + _TAG_END + r"|\z)"
)
# Enclose what is kept of a tag while the text around it is cleaned.
_OPEN, _CLOSE = "\u0001", "\u0002"
# Separates the entries of a list packed into one string literal.
_FIELD = "\u0002"
# Separates the name and the text of an entry.
_VALUE = "\u0003"

# Named character references, taken from the HTML5 table shipped with Python.
_NAMED = html.entities.html5
# Names that browsers also accept without a closing semicolon.
_LEGACY_NAMES = sorted((k for k in _NAMED if not k.endswith(";")), key=lambda k: (-len(k), k))


def _codepoint_to_string(cp: Column) -> Column:
    """Turn an integer code point into a one-character string (via UTF-32)."""
    return F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")


def _windows_1252_map() -> dict[int, str]:
    """Numeric references 0x80-0x9F name Windows-1252 characters in HTML."""
    out = {}
    for cp in range(0x80, 0xA0):
        try:
            out[cp] = bytes([cp]).decode("cp1252")
        except UnicodeDecodeError:
            continue
    out[0x00] = "\ufffd"
    out[0x0D] = "\r"
    return out


def _invalid_char_class() -> str:
    """Control and non-character code points that HTML decodes to nothing."""
    ranges = [(0x01, 0x08), (0x0B, 0x0B), (0x0E, 0x1F), (0x7F, 0x9F), (0xFDD0, 0xFDEF)]
    ranges += [(plane * 0x10000 + 0xFFFE, plane * 0x10000 + 0xFFFF) for plane in range(17)]
    return "^[" + "".join(r"\x{%X}-\x{%X}" % r for r in ranges) + "]$"


_INVALID_CHAR = _invalid_char_class()


def _cp1252_map() -> Column:
    remap = _windows_1252_map()
    keys = sorted(remap)
    return F.map_from_arrays(
        F.split(F.lit(",".join(str(k) for k in keys)), ",").cast("array<bigint>"),
        F.split(F.lit(_FIELD.join(remap[k] for k in keys)), _FIELD, -1),
    )


def _numeric_reference(digits: Column, radix: int, remap: Column) -> Column:
    """Decode the digits of ``&#...;`` / ``&#x...;`` to its character."""
    cp = F.conv(digits, radix, 10).cast("long")
    char = _codepoint_to_string(cp)
    special = F.try_element_at(remap, cp)
    return (
        F.when((F.length(digits) > 8) | (cp > 0x10FFFF) | cp.between(0xD800, 0xDFFF), F.lit("\ufffd"))
        .when(special.isNotNull(), special)
        .when(char.rlike(_INVALID_CHAR), F.lit(""))
        .otherwise(char)
    )


def _named_text(name: Column) -> Column:
    """Text of the HTML5 reference ``name``, or null.

    Spark searches a map from its start, so there is one map per first letter.  Each travels as one
    string literal that Spark splits once while folding constants, which keeps plan building cheap.
    """
    by_letter: dict[str, list[str]] = {}
    for key in sorted(_NAMED):
        by_letter.setdefault(key[0], []).append(key + _VALUE + _NAMED[key])
    maps = [F.str_to_map(F.lit(_FIELD.join(entries)), F.lit(_FIELD), F.lit(_VALUE)) for entries in by_letter.values()]
    letters = F.split(F.lit(",".join(by_letter)), ",")
    return F.try_element_at(F.try_element_at(F.map_from_arrays(letters, F.array(*maps)), F.substring(name, 1, 1)), name)


def decode_entities(text: Column) -> Column:
    """Decode HTML character references (all named and numeric ones).

    The text is split at ``&``; each piece after the first starts with a
    candidate reference that is looked up or decoded, and the pieces are joined
    again.  Texts without ``&`` are returned unchanged without any work.
    """
    remap = _cp1252_map()

    def body(t: Column) -> Column:
        parts = F.split(t, "&", -1)
        decoded = F.transform(F.slice(parts, 2, 1 << 30), lambda p: _decode_piece_lambda(p, remap))
        joined = F.array_join(F.concat(F.slice(parts, 1, 1), decoded), "")
        return F.when(F.instr(t, "&") > 0, joined).otherwise(t)

    return let(text, body)


def _decode_piece_lambda(piece: Column, remap: Column) -> Column:
    dec = F.regexp_extract(piece, r"^#0*([0-9]+);?", 1)
    hexa = F.regexp_extract(piece, r"^#[xX]0*([0-9a-fA-F]+);?", 1)
    numeric_len = F.length(F.regexp_extract(piece, r"^#(?:[0-9]+|[xX][0-9a-fA-F]+);?", 0))
    name = F.regexp_extract(piece, r"^[^\t\n\f <&#;]{1,32};?", 0)
    full = _named_text(name)
    legacy = F.regexp_extract(piece, "^(" + "|".join(_LEGACY_NAMES) + ")", 1)

    def rest(n: Column) -> Column:
        return F.substring(piece, n + 1, 1 << 30)

    return (
        F.when(F.length(dec) > 0, F.concat(_numeric_reference(dec, 10, remap), rest(numeric_len)))
        .when(F.length(hexa) > 0, F.concat(_numeric_reference(hexa, 16, remap), rest(numeric_len)))
        .when(F.length(name) == 0, F.concat(F.lit("&"), piece))
        .when(full.isNotNull(), F.concat(full, rest(F.length(name))))
        .when(
            (F.length(legacy) > 0) & (F.length(legacy) < F.length(name)),
            F.concat(_named_text(legacy), rest(F.length(legacy))),
        )
        .otherwise(F.concat(F.lit("&"), piece))
    )


def _marked(html_col: Column, kept: str) -> Column:
    """Remove comments, scripts, styles and tags, but leave what ``kept`` matches of a tag, enclosed."""
    tag = "(" + kept + ")" + _INSIDE_TAG + _TAG_END + "|[A-Za-z/!?]" + _INSIDE_TAG + _TAG_END
    marked = F.regexp_replace(html_col, "(?is)<(?:" + _NOISE + "|" + tag + ")", _OPEN + "$2" + _CLOSE)
    return F.replace(marked, F.lit(_OPEN + _CLOSE), F.lit(""))


def collapse_space(text: Column) -> Column:
    """Runs of Unicode white space become one space; the ends are trimmed."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


@reusable
def visible_text(html_col: Column | str, sep: str = " ") -> Column:
    """Visible text of a page: its text nodes that are not blank, joined by ``sep``.

    Tags divide the text into nodes.  References are decoded, and runs of white space in a node
    become one space.
    """
    s = collapse_space(decode_entities(_marked(col(html_col), "[A-Za-z/!?]")))
    tag = _OPEN + "." + _CLOSE
    s = F.btrim(F.regexp_replace(s, f"(?=[ {_OPEN}]) ?{tag}(?: ?{tag})*+ ?", _OPEN), F.lit(" " + _OPEN))
    return F.replace(s, F.lit(_OPEN), F.lit(sep))


def attribute_values(tag: Column, name: str) -> Column:
    """Quoted values of the attribute ``name`` in a tag, with their quotes.

    Other attributes are read over, so their values are not searched.
    """
    other = r"""=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
    wanted = r"""(?i)(?<=[\s"'/])""" + name + r"""\s*+=\s*+("[^"]*+"|'[^']*+')"""
    return F.filter(F.regexp_extract_all(tag, F.lit(wanted + "|" + other), 1), lambda v: v != "")


def _unquoted(value: Column) -> Column:
    return F.substring(value, F.lit(2), F.length(value) - 2)


_ELEMENT = "title|h[1-6]|time"
# An opening tag followed by the closing one before the next tag of that name.  Only the opening
# tag is consumed, so that elements inside others are found as well.
_ELEMENT_PATTERN = (
    f"(?is){_OPEN}({_ELEMENT})([^{_CLOSE}]*+){_CLOSE}"
    rf"(?=((?:[^{_OPEN}]++|{_OPEN}(?!/?\1(?![^\s/{_CLOSE}])))*+){_OPEN}/\1)"
)


@reusable
def elements(html_col: Column | str) -> Column:
    """Array of ``struct(tag, text, datetime)``: titles, headings and times in document order.

    An element that is not closed before the next one of its name is left out.
    """
    def zipped_of(marked: Column) -> Column:
        tags, attrs, inners = (F.regexp_extract_all(marked, F.lit(_ELEMENT_PATTERN), i) for i in (1, 2, 3))
        return F.arrays_zip(tags.alias("tag"), attrs.alias("attrs"), inners.alias("inner"))

    def one(z: Column) -> Column:
        inner = F.regexp_replace(z["inner"], f"{_OPEN}[^{_CLOSE}]*+{_CLOSE}", "")
        datetime = collapse_space(_unquoted(F.get(attribute_values(z["attrs"], "datetime"), 0)))
        return F.struct(
            F.lower(z["tag"]).alias("tag"),
            collapse_space(decode_entities(inner)).alias("text"),
            F.when(F.lower(z["tag"]) == "time", datetime).alias("datetime"),
        )

    kept = f"/?(?:{_ELEMENT})" + _NAME_END + _INSIDE_TAG
    return F.transform(let(_marked(col(html_col), kept), zipped_of), one)


@reusable
def hrefs(html_col: Column | str) -> Column:
    """Array of decoded href values in document order; empty and ``/`` skipped."""
    tags = F.regexp_extract_all(col(html_col), F.lit("(?is)<(?:" + _NOISE + "|([A-Za-z]" + _INSIDE_TAG + _TAG_END + "))"), 2)
    quoted = F.flatten(F.transform(F.filter(tags, lambda t: t.rlike("(?i)href")), lambda t: attribute_values(t, "href")))
    values = F.transform(quoted, lambda q: decode_entities(_unquoted(q)))
    return F.filter(values, lambda v: (v != "") & (v != "/"))
