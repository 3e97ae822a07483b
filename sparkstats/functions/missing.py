"""What counts as a missing value: null, NaN, and whole-cell null tokens."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The project's sixteen null tokens (replaceable by the caller).
PROJECT_NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "null",
    "NULL",
    "None",
    "none",
    "#N/A",
    "#VALUE!",
    "#REF!",
    "#DIV/0!",
    "#NUM!",
    "#NAME?",
    "NaN",
    "nan",
)

# Tokens that are always treated as null, whatever the caller passes.
DEFAULT_NULL_TOKENS = ("#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>")


def null_tokens(project_tokens: Iterable[str] | None = None) -> tuple[str, ...]:
    """The full token list: the caller's list (or the project's) plus the fixed defaults."""
    base = PROJECT_NULL_TOKENS if project_tokens is None else tuple(project_tokens)
    return tuple(dict.fromkeys((*base, *DEFAULT_NULL_TOKENS)))


def token_to_null(c: Column, tokens: Iterable[str]) -> Column:
    """Null when the whole cell equals a token (exact, case-sensitive, untrimmed)."""
    return F.when(~c.isin(list(tokens)), c)


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def is_present(c: Column, dtype: str) -> Column:
    """Not null, and not NaN for floating columns."""
    if dtype in ("double", "float"):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()
