"""Snake-case column naming for tables delivered with CamelCase headers."""

from __future__ import annotations

import regex
from pyspark.sql import DataFrame

# Any upper-case letter, including accented ones.
_UPPER = regex.compile(r"\p{Lu}")


def snake_case(name: str) -> str:
    """Lower the first character; every later capital becomes '_' plus its lower case.

    The rule works letter by letter, so acronyms split: ``CustomerPONumber`` becomes
    ``customer_p_o_number``. All other characters are kept.
    """
    if not name:
        return name
    rest = _UPPER.sub(lambda m: "_" + m.group(0).lower(), name[1:])
    return name[0].lower() + rest


def snake_case_names(names: list[str]) -> list[str]:
    """Rename a list of column names, raising if two of them would collide."""
    renamed = [snake_case(n) for n in names]
    seen: dict[str, str] = {}
    for old, new in zip(names, renamed):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {old!r} would both be renamed to {new!r}"
            )
        seen[new] = old
    return renamed


def rename_snake_case(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to snake case in one projection."""
    return df.toDF(*snake_case_names(df.columns))
