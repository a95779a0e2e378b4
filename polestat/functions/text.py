"""Text cleaning column expressions for hand-kept tables.

Every function takes and returns a ``Column`` and is built only from Spark SQL
built-ins, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with Unicode character classes, so \s also matches no-break and
# other Unicode spaces.
_WS_RUN = r"(?U)\s+"

# The characters that pattern's \s matches (Unicode White_Space): tab to
# carriage return, blank, next line, no-break space, ogham space mark, en quad
# to hair space, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space. Edges are cut with a character-set
# trim over this set, which needs no regular expression.
WHITE_SPACE = ("\t\n\u000b\f\r \u0085\u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")

# Texts a spreadsheet export writes for a missing value.
MISSING_TEXTS = ["nan", "none", "<na>"]

# The plain decimal number accepted by every numeric parse: sign, digits with an
# optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c) -> Column:
    """Null → ""; white-space runs → one blank; trimmed; nan/none/<na> → ""."""
    t = strip_ws(F.regexp_replace(F.coalesce(_col(c), F.lit("")), _WS_RUN, " "))
    return F.when(F.lower(t).isin(*MISSING_TEXTS), F.lit("")).otherwise(t)


def is_blank(c) -> Column:
    """True for null or white-space-only text."""
    return F.coalesce(strip_ws(_col(c)) == "", F.lit(True))


def slugify(c) -> Column:
    """Lower-case, each run outside [a-z0-9] → '_', edge '_' removed, null → ''.

    Non-ASCII letters fall outside the class, so 'Häme' gives 'h_me'.
    """
    return F.btrim(F.regexp_replace(F.lower(F.coalesce(_col(c), F.lit(""))), "[^a-z0-9]+", "_"), F.lit("_"))


# Suffixes removed once from a unit slug to find the page of a pole variant.
SIMPLE_SLUG_SUFFIXES = ["_c", "_precise", "_group_a", "_group_b"]


def simple_slug(slug_col) -> Column:
    """Slug with one trailing variant suffix removed."""
    return F.regexp_replace(_col(slug_col), "(" + "|".join(SIMPLE_SLUG_SUFFIXES) + ")$", "")


def normalize_header(c) -> Column:
    """Header key: clean, lower, '˚'→'°', '_'→' ', runs outside [a-z0-9°+#] → ' ', trimmed."""
    t = F.lower(clean_text(c))
    t = F.translate(t, "˚_", "° ")
    t = F.regexp_replace(t, "[^a-z0-9°+#]+", " ")
    return F.trim(t)


def html_escape(c, null_text: str = "") -> Column:
    """Escape & < > \" ' for HTML; null gives ``null_text``."""
    t = _col(c)
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        t = F.replace(t, F.lit(a), F.lit(b))
    return F.coalesce(t, F.lit(null_text))


def html_unescape(c) -> Column:
    """Inverse of ``html_escape`` (``&amp;`` last)."""
    t = _col(c)
    for a, b in (("&#x27;", "'"), ("&quot;", '"'), ("&gt;", ">"), ("&lt;", "<"), ("&amp;", "&")):
        t = F.replace(t, F.lit(a), F.lit(b))
    return t


def normalize_grade(c) -> Column:
    """Grade text → A, B, C+, D or ''. Order matters: 'A/D' is A, 'C/D' is D."""
    g = F.replace(F.regexp_replace(F.upper(F.coalesce(_col(c), F.lit(""))), _WS_RUN, ""),
                  F.lit("−"), F.lit("-"))
    return (F.when(g.startswith("A"), "A")
            .when(g.startswith("B"), "B")
            .when(g.startswith("C") & ~g.contains("D"), "C+")
            .when(g.contains("D"), "D")
            .otherwise(""))


def plain_number(c) -> Column:
    """Trimmed text that is a plain decimal number → double, anything else null."""
    return stripped_number(strip_ws(c))


def stripped_number(c) -> Column:
    """``plain_number`` of a text without white space at its ends."""
    t = _col(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def whole_number(c) -> Column:
    """Plain number with no fractional part → bigint, else null."""
    d = plain_number(c)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


_RANGE = r"^([+-]?\d+(?:\.\d+)?)\s*--?\s*(\d+(?:\.\d+)?)$"
_ANY_NUMBER = r"-?\d+(?:\.\d+)?"


def number_text(c) -> Column:
    """Cleaned text of a hand-written number: decimal comma → point, the three dash signs → '-'."""
    return F.translate(clean_text(c), ",–—−", ".---")


def parse_number_text(t) -> Column:
    """Number of a text from ``number_text``.

    A plain number is taken as is; a range ``a--b`` / ``a-b`` gives its
    midpoint; else the only number in the text; else null. ``-5--3`` gives -1
    (the dash run is greedy). Each branch is null when it does not apply, so
    the first non-null one wins and every test runs once per value.
    """
    t = _col(t)
    direct = F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))
    a = F.regexp_extract(t, _RANGE, 1).try_cast("double")
    b = F.regexp_extract(t, _RANGE, 2).try_cast("double")
    mid = F.when(t.rlike(_RANGE), (a + b) / 2.0)
    nums = F.regexp_extract_all(t, F.lit(_ANY_NUMBER), 0)
    single = F.when(F.size(nums) == 1, F.element_at(nums, 1).try_cast("double"))
    return F.coalesce(direct, mid, single)


def clean_number(c) -> Column:
    """Parse a hand-written number (see ``number_text`` and ``parse_number_text``)."""
    return parse_number_text(number_text(c))


def clean_numbers(arr) -> Column:
    """``clean_number`` over every element of an array column.

    Two nested ``transform`` passes: the cleaned text is made once per element
    and then parsed, since expressions inside a lambda are not shared.
    """
    return F.transform(F.transform(_col(arr), lambda x: number_text(x)), lambda t: parse_number_text(t))


# The bytes 0x80 to 0x9F as control characters, and what the Windows code page has in their place (five are unused).
WINDOWS_CODES = [b for b in range(0x80, 0xA0) if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)]
LATIN_CONTROLS = "".join(map(chr, WINDOWS_CODES))
WINDOWS_CHARACTERS = bytes(WINDOWS_CODES).decode("cp1252")


def repaired_text(c) -> Column:
    """The text that a double-encoded one spells, or null for a sound one.

    UTF-8 read as a single-byte code gives 'Ã–' for 'Ö'. A text is taken for damaged if all its characters
    stand for bytes, some of them beyond ASCII, and these are valid UTF-8.
    """
    codes = F.translate(_col(c), WINDOWS_CHARACTERS, LATIN_CONTROLS)
    # Characters without a byte are taken out, so that encoding never fails; texts with such characters are sound.
    spelled = F.encode(F.regexp_replace(codes, r"[^\x00-\xff]", ""), "ISO-8859-1").cast("string")
    damaged = codes.rlike(r"[\x80-\xff]") & ~codes.rlike(r"[^\x00-\xff]") & F.is_valid_utf8(spelled)
    return F.when(damaged, spelled)
