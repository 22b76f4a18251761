"""Province name normalisation used to match raw spellings to province codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# acute-accented capitals and their plain letters; N with tilde is a letter of its own
ACUTE = "ÁÉÍÓÚ"
PLAIN = "AEIOU"


def normalize_province_name(c: Column) -> Column:
    """Trim, upper-case, drop acute accents, keep the trimmed text before the first '/'."""
    s = F.translate(F.upper(F.trim(c)), ACUTE, PLAIN)
    return F.trim(F.substring_index(s, "/", 1))
