"""HTML to the plain text a reader sees, as one chain of Spark column expressions.

Order matters:

1. one pass from left to right removes comments, and script and style elements with their
   contents;
2. in the same pass, block-level elements and ``<br>`` become a space, any other tag disappears, so
   ``#<span>news</span>`` reads ``#news``;
3. character references are decoded once (``&amp;amp;`` reads ``&amp;``);
4. every run of white space, no-break space included, becomes one space; ends trimmed.

A ``<`` that starts no tag stays literal, quoted attribute values may hold ``>``,
and a tag, comment or script left open runs to the end of the document.
"""

from __future__ import annotations

import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rest of a tag after its name.  A quote delimits a value only right after '='; a quoted
# value may hold '>', and one left open runs to the end.  Possessive, so a long text after a
# stray '<' needs neither stack nor backtracking.
_ATTRS = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\z)|'[^']*+(?:'|\z))?+)*+"""
_TAG_END = r"(?:>|\z)"
_NAME_END = r"(?=[\s/>]|\z)"

_COMMENT = r"<!--.*?(?:-->|\z)"
_SCRIPT_OR_STYLE = (r"<(script|style)" + _NAME_END + _ATTRS + _TAG_END
                    + r".*?(?:</\1" + _NAME_END + r"[^>]*+" + _TAG_END + r"|\z)")
_DECLARATION = r"<[!?][^>]*+" + _TAG_END
_TAG = r"</?[a-z][^\s/>]*+" + _ATTRS + _TAG_END

# Elements that start a new block of text in a browser (HTML block-level and table
# elements, list items, headings) plus the line break.
BLOCK_ELEMENTS = (
    "address article aside blockquote body br caption center col colgroup dd details "
    "dialog dir div dl dt fieldset figcaption figure footer form frame frameset h1 h2 h3 "
    "h4 h5 h6 head header hgroup hr html iframe legend li main menu nav noframes ol "
    "optgroup option p pre section select summary table tbody td textarea tfoot th thead "
    "title tr ul"
).split()

_BLOCK_TAG = r"(?i)\A</?(?:" + "|".join(BLOCK_ELEMENTS) + ")" + _NAME_END
# Pieces of a page from left to right; whatever starts first decides how the rest reads.
_PIECE = "(?is)" + "|".join([_COMMENT, _SCRIPT_OR_STYLE, _DECLARATION, _TAG, "[^<]++", "<"])

# References that are read without a closing ';' too, longest first.
_OPEN_NAMES = sorted((n for n in html.entities.html5 if not n.endswith(";")), key=len, reverse=True)
_OPEN_REFERENCE = r"\A&(?:" + "|".join(_OPEN_NAMES) + ")"
_REFERENCE = r"&(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z][A-Za-z0-9]*+;?)"
# Tokens that rebuild the text when joined: a reference, a run without '&', or a lone '&'.
_TOKEN = _REFERENCE + "|[^&]++|&"

_WHITESPACE = r"[ \t\r\n\f\u00a0]+"

_named_references: Column | None = None


def _named_reference_map() -> Column:
    """Map literal from '&name;' or '&name' to its text, for every HTML5 named reference."""
    global _named_references
    if _named_references is None:
        pairs = sorted((f"&{name}", text) for name, text in html.entities.html5.items())
        _named_references = F.create_map(*[F.lit(x) for pair in pairs for x in pair])
    return _named_references


def _code_point_text(code: Column) -> Column:
    """The character of a numeric reference; invalid code points read U+FFFD."""
    valid = (code >= 1) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    utf32 = F.unhex(F.lpad(F.hex(code), 8, "0"))
    return F.when(valid, F.decode(utf32, "UTF-32")).otherwise(F.lit("\ufffd"))


def _number(digits: Column) -> Column:
    """Value of hexadecimal digits; 0 (no character) if there are too many."""
    short = F.regexp_replace(digits, "^0+(?=.)", "")
    return F.when(F.length(short) <= 8, F.conv(short, 16, 10).cast("bigint")).otherwise(F.lit(0))


def _decode_name(token: Column) -> Column:
    """A known name, or else the longest known name that the token starts with."""
    start = F.regexp_extract(token, _OPEN_REFERENCE, 0)
    names = _named_reference_map()
    return F.coalesce(
        F.try_element_at(names, token),
        F.when(start != "", F.concat(F.try_element_at(names, start),
                                     F.substring(token, F.length(start) + 1, F.length(token)))),
        token)


def _decode_token(token: Column) -> Column:
    """A token that is a character reference becomes its text; others stay."""
    digits = F.regexp_extract(token, r"^&#[xX]?([0-9a-fA-F]+);?$", 1)
    common = F.when(token == "&amp;", "&").when(token == "&lt;", "<").when(token == "&gt;", ">") \
        .when(token == "&quot;", '"').when(token == "&#39;", "'").when(token == "&nbsp;", "\u00a0")
    return F.when(~token.startswith("&") | (token == "&"), token).otherwise(F.coalesce(
        common,
        F.when(token.rlike(r"^&#[0-9]"),
               _code_point_text(F.coalesce(digits.try_cast("bigint"), F.lit(0))))
        .when(token.rlike(r"^&#[xX]"), _code_point_text(_number(digits)))
        .otherwise(_decode_name(token))))


def decode_references(text: Column) -> Column:
    """Decode named and numeric character references exactly once.

    The text is cut into tokens, every reference a token of its own; each token is looked
    up on its own and the tokens are joined again.  Texts without '&' stay as they are.
    """
    def decoded(t: Column) -> Column:
        tokens = F.regexp_extract_all(t, F.lit(_TOKEN), 0)
        return F.when(F.contains(t, F.lit("&")),
                      F.array_join(F.transform(tokens, _decode_token), "")).otherwise(t)
    # The one-element array keeps the expression behind ``text`` from running twice.
    return F.transform(F.array(text), decoded)[0]


def strip_markup(text: Column) -> Column:
    """Remove comments, scripts, styles and tags in one pass; block tags leave a space."""
    def visible(piece: Column) -> Column:
        return F.when(~piece.startswith("<") | (piece == "<"), piece) \
            .when(piece.rlike(_BLOCK_TAG), " ").otherwise("")
    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_PIECE), 0), visible), "")


def collapse_whitespace(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, _WHITESPACE, " "))


def html_to_text(html_col: Column) -> Column:
    """Visible text of an HTML fragment or page; null stays null."""
    return collapse_whitespace(decode_references(strip_markup(html_col)))
