"""Column expressions and vocabularies shared by the models."""

from reelgap.functions.text import (clean, normalize_title, parse_long_date, recode,
                                    split_tokens, strict_long, strip_unit, trim_spaces)
from reelgap.functions.vocab import CATALOG_GENRE_MAP, TRENDING_GENRE_MAP

__all__ = ["clean", "normalize_title", "parse_long_date", "recode", "split_tokens",
           "strict_long", "strip_unit", "trim_spaces", "CATALOG_GENRE_MAP", "TRENDING_GENRE_MAP"]
