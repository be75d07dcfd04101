"""Canonical form of region names.

Feeds spell the same city with other case, surrounding blanks or decomposed
Unicode. The canonical form is the NFC normalization of the text, stripped of
leading and trailing white space and lower-cased by the Unicode default rules
(no locale). Everything runs in the JVM:

* NFC through ICU's ``Normalizer.compose`` (ICU ships with Spark), called with
  ``java_method``;
* trimming with ``btrim`` over the Unicode white-space characters;
* lower-casing under the ``UNICODE`` collation, which uses the root locale
  rather than the JVM's default one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the characters Python's str.isspace accepts): C0 controls
# tab to carriage return and the four separators 1C-1F, space, next line,
# no-break space, Ogham space, the spaces 2000-200A, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def canonical_region(region: Column) -> Column:
    """NFC, stripped of white space, lower-cased; null stays null."""
    nfc = F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), region, F.lit(False))
    stripped = F.btrim(nfc, F.lit(UNICODE_WHITESPACE))
    lowered = F.collate(F.lower(F.collate(stripped, "UNICODE")), "UTF8_BINARY")
    return F.when(region.isNotNull(), lowered)
