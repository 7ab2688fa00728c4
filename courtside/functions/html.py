"""Text extraction from saved HTML pages with Spark's regular-expression functions.

The pages are produced by one site template, so a full HTML parser is not needed: the
patterns below assume double-quoted attributes and closed ``td``, ``tr`` and ``a`` tags,
which the saved pages follow. Every function returns a Column and runs inside the JVM.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

TR_PATTERN = r"(?is)<tr\b[^>]*>.*?</tr>"
TD_PATTERN = r"(?is)<td\b[^>]*>.*?</td>"
TD_ATTRS = r"(?is)^<td\b([^>]*)>"
TD_INNER = r"(?is)^<td\b[^>]*>(.*)</td>$"
LEFT_CLASS = r"(?is)\bclass\s*=\s*\"(?:[^\"]*\s)?td-left(?:\s[^\"]*)?\""
TEAM_LINK = r"(?is)<a\b[^>]*\bhref\s*=\s*\"[^\"]*team\.php\?team=[^\"]+\"[^>]*>(.*?)</a>"
SEASON_IN_URL = r"[?&]y=([0-9]+)"

# Named character references, the usual ones first as maps are searched from their start; a
# non-breaking space counts as a space.
USUAL_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'", "nbsp": " "}
NAMED_ENTITIES = USUAL_ENTITIES | {name[:-1]: text for name, text in html5.items() if name.endswith(";") and name[:-1] not in USUAL_ENTITIES}
# Browsers read the numbers 128 to 159 as Windows-1252, which leaves five of them as they are.
WINDOWS_CHARACTERS = "".join(bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160))


def _entity_map() -> Column:
    """All named references as one literal, which the planner turns into a map once."""
    text = "\x01".join(f"{name}\x02{value}" for name, value in NAMED_ENTITIES.items())
    return F.str_to_map(F.lit(text), F.lit("\x01"), F.lit("\x02"))


def _code_point(n: Column) -> Column:
    """The character with Unicode code point ``n`` (as UTF-32 bytes decoded); U+FFFD if there is none."""
    valid = n.between(1, 0x10FFFF) & ~n.between(0xD800, 0xDFFF)
    own = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, n).otherwise(0xFFFD)), 8, "0")), "UTF-32")
    return F.when(n.between(128, 159), F.substring(F.lit(WINDOWS_CHARACTERS), (n - 127).cast("int"), F.lit(1))).otherwise(own)


def decode_entities(text: Column) -> Column:
    """Decode named (``&amp;``), decimal (``&#233;``) and hex (``&#xE9;``) references.

    The text is split on '&'; each piece after the first starts with a reference or is
    put back unchanged. Every reference is decoded exactly once, so ``&amp;lt;`` becomes
    ``&lt;``.
    """
    pieces = F.split(text, "&")
    emap = _entity_map()

    def piece(p: Column, i: Column) -> Column:
        name = F.regexp_extract(p, r"^([A-Za-z][A-Za-z0-9]*);", 1)
        dec = F.regexp_extract(p, r"^#([0-9]{1,7});", 1)
        hexa = F.regexp_extract(p, r"^#[xX]([0-9a-fA-F]{1,6});", 1)
        rest_named = F.regexp_replace(p, r"^[A-Za-z][A-Za-z0-9]*;", "")
        rest_num = F.regexp_replace(p, r"^#[xX]?[0-9a-fA-F]+;", "")
        named = F.element_at(emap, name)
        return (F.when(i == 0, p)
                .when((name != "") & named.isNotNull(), F.concat(named, rest_named))
                .when(dec != "", F.concat(_code_point(dec.cast("bigint")), rest_num))
                .when(hexa != "", F.concat(_code_point(F.conv(hexa, 16, 10).cast("bigint")), rest_num))
                .otherwise(F.concat(F.lit("&"), p)))

    decoded = F.array_join(F.transform(pieces, piece), "")
    return F.when(text.contains("&"), decoded).otherwise(text)


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware), keeping inner spacing."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def inner_text(fragment: Column) -> Column:
    """Text of an HTML fragment: tags removed, entities decoded, outer space trimmed."""
    return strip_space(decode_entities(F.regexp_replace(fragment, r"(?s)<[^>]*>", "")))


def season_from_url(url: Column) -> Column:
    """The season number after 'y=' in a page URL; null when absent."""
    return F.regexp_extract(url, SEASON_IN_URL, 1).try_cast("int")


def td_cells(html: Column) -> Column:
    """Array of whole ``<td ...>...</td>`` elements in document order."""
    return F.regexp_extract_all(html, F.lit(TD_PATTERN), 0)


def tr_rows(html: Column) -> Column:
    return F.regexp_extract_all(html, F.lit(TR_PATTERN), 0)


def cell_is_left(cell: Column) -> Column:
    return F.regexp_extract(cell, TD_ATTRS, 1).rlike(LEFT_CLASS)


def cell_text(cell: Column) -> Column:
    return inner_text(F.regexp_extract(cell, TD_INNER, 1))


def team_links(html: Column) -> Column:
    """Array of raw inner HTML of team links, in document order."""
    return F.regexp_extract_all(html, F.lit(TEAM_LINK), 1)
