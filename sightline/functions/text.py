"""Text expressions: accent removal and light normalisation."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Pairs (accented letter, base letter) built from Unicode decomposition.

    Every precomposed Latin letter in the Latin-1 Supplement, Latin
    Extended-A/B and Latin Extended Additional blocks whose canonical
    decomposition starts with an ASCII letter maps to that letter.  The
    Vietnamese stroked d is not a decomposition and is added by hand.
    """
    src, dst = [], []
    ranges = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]
    for lo, hi in ranges:
        for code in range(lo, hi + 1):
            ch = chr(code)
            base = unicodedata.normalize("NFD", ch)
            if len(base) > 1 and base[0].isascii() and base[0].isalpha():
                src.append(ch)
                dst.append(base[0])
    # Stroked d, upper and lower case.
    src += ["đ", "Đ"]
    dst += ["d", "D"]
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def strip_accents(c: Column) -> Column:
    """Replace each accented Latin letter by its base letter (đ → d)."""
    return F.translate(c, ACCENTED, UNACCENTED)


def strip_accents_py(text: str) -> str:
    """Python twin of :func:`strip_accents` for driver-side names (file names), which may hold decomposed letters."""
    return unicodedata.normalize("NFC", text).translate(str.maketrans(ACCENTED, UNACCENTED))


def normalize_text(c: Column) -> Column:
    """Trim, lower-case and drop punctuation (Unicode aware)."""
    return F.trim(F.regexp_replace(F.lower(F.trim(c)), r"(?U)[^\w\s]", ""))


# (pattern, replacement): a closing part in round brackets goes.
LABEL_RULES = ((r"\s*\([^()]*\)\s*$", ""),)


def clean_label(c: Column, rules: tuple[tuple[str, str], ...] = LABEL_RULES) -> Column:
    """A label after all replacement rules in turn: trimmed, first character in upper case, the rest in lower case."""
    for pattern, replacement in rules:
        c = F.regexp_replace(c, pattern, replacement)
    c = F.trim(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))
