"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of normalised text: every code point from
# U+0000 to U+0020 (the controls and the space), as the JVM's String.trim does.
# U+00A0 and other Unicode spaces are kept.
TRIM_CHARACTERS = "".join(chr(c) for c in range(0x21))

# The two letters whose full lower case is longer or depends on their neighbours.
_LOWERED_IN_CONTEXT = {"\u0130": "i", "\u03a3": "σ"}

# The first character that isn't stripped.
_FIRST_KEPT = chr(0x21)


def normalize(col: Column | str) -> Column:
    """Lower-case, then strip control characters and spaces from both ends.

    Letters are lowered one by one (simple case mapping): the dotted capital I becomes
    ``i`` and a capital sigma ``σ`` wherever it stands.  Null stays null and an empty string stays empty.  Applying it twice gives the
    same result as applying it once.
    """
    c = F.col(col) if isinstance(col, str) else col
    simple = c
    for letter, lowered in _LOWERED_IN_CONTEXT.items():
        simple = F.replace(simple, F.lit(letter), F.lit(lowered))
    # Most values have nothing to strip, which two comparisons show.
    clean = (c >= F.lit(_FIRST_KEPT)) & (F.substring(c, -1, 1) >= F.lit(_FIRST_KEPT))
    return F.when(clean, F.lower(simple)).otherwise(F.btrim(F.lower(simple), F.lit(TRIM_CHARACTERS)))


def is_normalized(col: Column | str) -> Column:
    """True where the value already equals its normalised form (null counts as normalised)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == normalize(c))
