"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware edge white space: spaces, tabs, newlines and other Unicode spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Alternating runs of letters and non-letters.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def strip_whitespace(c: Column) -> Column:
    """Remove all leading and trailing white space; inner text and case are kept."""
    return F.regexp_replace(c.cast("string"), _EDGE_SPACE, "")


def title_case(c: Column) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter; lower-case the rest.

    ``o'ashby zoë-kell`` becomes ``O'Ashby Zoë-Kell``. Plain ``initcap`` only
    splits on spaces, so the text is cut into letter and non-letter runs and
    each letter run is capitalised on its own.
    """
    runs = F.regexp_extract_all(c.cast("string"), F.lit(_LETTER_RUNS), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.when(c.isNotNull(), F.array_join(fixed, ""))


def clean_person_name(c: Column) -> Column:
    """Trim edge white space, then title-case."""
    return title_case(strip_whitespace(c))
